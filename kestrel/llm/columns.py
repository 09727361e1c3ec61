"""Column helpers of the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of one text that a model learns from at most.
PIECE = 1 << 16


def free_name(wanted: str, taken: Iterable[str]) -> str:
    """A column name that no column has yet, in any letter case."""
    used = {c.lower() for c in taken}
    while wanted.lower() in used:
        wanted = f"_{wanted}"
    return wanted


def piece_of(text: str) -> Column:
    """The text, or a run of ``PIECE`` characters from a hashed place of a longer one."""
    spare = F.length(text) - PIECE
    return F.when(spare > 0, F.substr(text, (F.pmod(F.xxhash64(text), spare + 1) + 1).cast("int"), F.lit(PIECE))).otherwise(F.col(text))
