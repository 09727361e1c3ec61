"""Work that must not grow faster than the data: rounds of graph searches, stream batches, file sizes."""

import math

import pytest
from pyspark.sql import functions as F
from kestrel.plans import calls, exchange, trips
from kestrel.streaming import flights_daily
from kestrel.plans.flights import FEED_SCHEMA, raw_feed

SMALLEST = "sf0.001"


def test_models_score_held_out_customers_once(spark, monkeypatch):
    features = calls.STRUCTURAL + calls.RELATIONAL
    rows = spark.range(400).select(F.col("id").alias("customer_id"), *[(F.xxhash64("id", F.lit(c)) % 100 / 100.0).alias(c) for c in features])
    rows = rows.withColumn("future", (F.col("churn_share") + F.col("degree") > 0.5).cast("int"))
    monkeypatch.setattr(calls, "feature_table", lambda *_: rows)
    plans, plain = [], calls.roc_auc
    monkeypatch.setattr(calls, "roc_auc", lambda df, *a: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or plain(df, *a))
    auc = {r["model"]: r["auc"] for r in calls.churn_model(spark, "").collect()}
    assert auc["all"] > 0.9
    assert len(plans) == 4 and not any("UDF" in p for p in plans)  # scores are read, not computed again


def test_waiting_files_are_one_batch(spark, tmp_path):
    import os

    feed = raw_feed(spark, f"{os.environ['TEST_DATA_DIR']}/{SMALLEST}").select(*FEED_SCHEMA.names)
    feed.repartition(3).write.parquet(str(tmp_path / "feed"))
    query = flights_daily.start(spark, str(tmp_path / "feed"), str(tmp_path / "state"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert {r["_batch"] for r in spark.read.parquet(str(tmp_path / "state" / "log")).select("_batch").distinct().collect()} == {0}


def test_csv_parts_grow_in_number_not_in_size(spark):
    import os

    folder = f"{os.environ['TEST_DATA_DIR']}/{SMALLEST}"
    rows = raw_feed(spark, folder).count()
    back = exchange.flights_csv_roundtrip(spark, folder, rows_per_part=rows // 7)
    assert len(back.inputFiles()) >= 7
    assert back.count() == rows


def test_station_triangles_share_one_pair_table(spark, tmp_path):
    """Trips are read once, for the pairs; loops, repeated trips and trips without an end keep their part."""
    rows = [(1, 1, 2), (1, 1, 2), (2, 2, 1), (3, 2, 3), (4, 3, 1), (5, 3, 4), (6, 5, 5), (7, None, 1), (8, 6, None)]
    spark.createDataFrame(rows, "trip_id long, from_station_id int, to_station_id int").write.parquet(f"{tmp_path}/bike_trips.parquet")
    found = trips.weighted_transitivity(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {
        (1, 2, 3, 1.0), (2, 2, 3, 1.0), (3, 3, 3, 2 / 6), (4, 1, 1, None), (5, 0, 0, None), (6, 0, 0, None), (None, 0, 0, None)}
    assert "parquet" not in found._jdf.queryExecution().optimizedPlan().toString()
