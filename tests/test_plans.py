"""Physical-plan properties: column pruning reaches the Parquet scan, filters are pushed,
and relational jobs stay in the JVM (no Python UDF in the plan)."""

import re

import pytest

from kestrel.plans import annotations, flights, listings, posts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_columns(plan: str) -> list[set[str]]:
    out = []
    for m in re.finditer(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan):
        out.append({c.split("#")[0] for c in m.group(1).split(",")})
    return out


def test_current_flights_scan_reads_only_needed_columns(spark, data_dir):
    scans = read_columns(plan_text(flights.top_routes(spark, data_dir)))
    assert scans and all("dep_delay" not in s and "tailnum" not in s for s in scans)
    assert all(s <= {"year", "month", "day", "carrier", "flight", "origin", "dest", "loaded_at"} for s in scans)


def test_listing_filter_is_pushed_to_scan(spark, data_dir):
    plan = plan_text(listings.cohort_contrast(spark, data_dir))
    assert "PushedFilters: [IsNotNull(salescloseprice)]" in plan


@pytest.mark.parametrize("job", [flights.origin_carrier_stats, listings.roof_pivot, annotations.parse, posts.tokens,
                                 posts.mention_graph])
def test_no_python_udf_in_relational_jobs(spark, data_dir, job):
    plan = plan_text(job(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
