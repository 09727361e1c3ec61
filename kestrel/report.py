"""Short reports of what a job found besides its result, through the standard ``logging`` module."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("kestrel")


def report(title: str, rows: DataFrame) -> list[dict]:
    """Log each row of a small summary (counts per status, say) and return them."""
    found = [row.asDict() for row in rows.collect()]
    for row in found:
        log.info("%s: %s", title, ", ".join(f"{k} {v}" for k, v in row.items()))
    return found
