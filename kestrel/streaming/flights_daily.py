"""Per-origin daily flight counts and mean departure delay, kept current while the feed streams in.

Rows arriving up to months after their flight and later corrections of a flight update
the day they belong to: the day is recomputed from every load logged for it, keeping the
newest load per flight identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import relational
from kestrel.plans.flights import FEED_SCHEMA, IDENTITY, typed
from kestrel.session import scratch_path
from kestrel.streaming.rollups import read_rollup, run_rollup, table_glob


def daily_from_log(log: DataFrame) -> DataFrame:
    cur = typed(relational.latest_per_key(log.drop("flight_month"), IDENTITY, ["loaded_at"]))
    return cur.groupBy(F.date_format("flight_date", "yyyy-MM").alias("flight_month"), "origin", "flight_date").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col("dep_time").isNull()).alias("n_cancelled"),
        F.avg("dep_delay").alias("mean_dep_delay"))


def start(spark: SparkSession, source: str, state_dir: str, checkpoint_dir: str, files_per_batch: int | None = None):
    """Take in what has arrived at ``source``: as one batch, or as one for every ``files_per_batch`` files."""
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    stream = (spark.readStream.schema(FEED_SCHEMA).options(**limit).parquet(source)
              .withColumn("flight_month", F.format_string("%04d-%02d", "year", "month")))
    # Late rows reopen their month; a month is the unit recomputed and rewritten.
    return run_rollup(stream, "flight_month", state_dir, checkpoint_dir, daily_from_log)


def stream_daily_delay(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Consume the flight feed of ``data_dir`` as a stream and return the maintained daily table."""
    state = state_dir or scratch_path(spark, "flights_daily")
    q = start(spark, table_glob(data_dir, "flights"), state, f"{state}/_checkpoint")
    q.awaitTermination()
    return read_rollup(spark, state).select("origin", "flight_date", "n_flights", "n_cancelled", "mean_dep_delay")


DAILY_DELAY_SQL = """
WITH c AS (SELECT *, make_date(year, month, day) AS flight_date,
    CASE WHEN regexp_full_match(dep_delay, '-?[0-9]+') THEN TRY_CAST(dep_delay AS INTEGER) END AS dd
  FROM flights QUALIFY row_number() OVER (PARTITION BY year, month, day, carrier, flight, origin ORDER BY loaded_at DESC) = 1)
SELECT origin, flight_date, count(*) AS n_flights, count(*) FILTER (WHERE dep_time IS NULL) AS n_cancelled, avg(dd) AS mean_dep_delay
FROM c GROUP BY ALL
"""
