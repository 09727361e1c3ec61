"""What jobs report besides their results, constant columns, and ids beyond 32 bits."""

import logging

from kestrel.operators import quality
from kestrel.plans import annotations, flights, listings


def reported(caplog, job, *args):
    with caplog.at_level(logging.INFO, logger="kestrel"):
        job(*args)
    return [r.getMessage() for r in caplog.records]


def test_jobs_report_their_counts(spark, data_dir, caplog):
    lines = reported(caplog, annotations.parse, spark, data_dir)
    assert len(lines) == 1 and "total_lines" in lines[0] and "comment_lines" in lines[0]
    caplog.clear()
    assert any(line.startswith("flight rows by status: status clean") for line in reported(caplog, flights.cast_quarantine, spark, data_dir))
    caplog.clear()
    shares = [float(line.rsplit(" ", 1)[1]) for line in reported(caplog, listings.price_forest, spark, data_dir)]
    assert len(shares) > 5 and shares == sorted(shares, reverse=True)


def test_constant_columns_have_no_correlation(spark):
    rows = [(0.1, float(i), None if i < 9 else 5.0, float(-i)) for i in range(10)]
    df = spark.createDataFrame(rows, "same double, n double, once double, minus double")
    r = {(p.col_a, p.col_b): p.correlation for p in quality.correlation_pairs(df, df.columns).collect()}
    assert abs(r.pop(("n", "minus")) + 1) < 1e-12
    assert set(r.values()) == {None}


def test_deliveries_with_repeated_rows_stay_apart(spark, data_dir, tmp_path):
    """Two deliveries that differ only in which row they repeat both survive, and a rerun changes nothing."""
    feed = flights.raw_feed(spark, data_dir).dropDuplicates(flights.IDENTITY).limit(3)
    one, two, three = feed.collect()
    path = str(tmp_path / "log")
    first, second = (spark.createDataFrame([one, other, other], feed.schema) for other in (two, three))
    names = {flights.merge_loads(spark, d, path) for d in (first, second, first)}
    assert len(names) == 2
    assert spark.read.parquet(path).count() == 6
    assert flights.current_table(spark, path).count() == 3
