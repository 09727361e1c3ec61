"""Streaming rollups: a restart resumes from the checkpoint, and late loads update old days."""

import os

from pyspark.sql import functions as F

from kestrel.streaming import flights_daily, posts_hourly
from tests.oracle import assert_same, duck


def test_daily_delay_survives_restart_and_late_rows(spark, data_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(data_dir, "flights.parquet"))
    cut = feed.agg(F.percentile_approx("loaded_at", 0.6)).first()[0]
    src = tmp_path / "feed"
    # Two load files: the later one holds late rows and corrections of flights already seen.
    feed.where(F.col("loaded_at") <= cut).coalesce(1).write.parquet(str(src / "flights.parquet.1"))
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    glob = str(src / "flights.parquet*" / "*.parquet")
    flights_daily.start(spark, glob, state, ckpt).awaitTermination()
    feed.where(F.col("loaded_at") > cut).coalesce(1).write.parquet(str(src / "flights.parquet.2"))
    flights_daily.start(spark, glob, state, ckpt).awaitTermination()
    # Running again with nothing new changes nothing.
    flights_daily.start(spark, glob, state, ckpt).awaitTermination()
    got = spark.read.parquet(state + "/rollup").select("origin", "flight_date", "n_flights", "n_cancelled", "mean_dep_delay")
    assert_same(got, duck(data_dir, flights_daily.DAILY_DELAY_SQL))


def test_hourly_counts_exact_distinct_authors(spark, data_dir):
    assert_same(posts_hourly.stream_hourly(spark, data_dir), duck(data_dir, posts_hourly.HOURLY_SQL))
