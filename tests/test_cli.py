"""The command-line runner writes a job's result where asked."""

from kestrel.__main__ import main
from tests.oracle import assert_same, duck
from kestrel.plans import flights


def test_cli_writes_job_output(spark, data_dir, tmp_path):
    out = str(tmp_path / "routes")
    main(["plans.flights.top_routes", data_dir, "--out", out, "--format", "parquet"])
    assert_same(spark.read.parquet(out).select("rank", "origin", "dest", "n_flights"), duck(data_dir, flights.TOP_ROUTES_SQL))
