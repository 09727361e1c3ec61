"""Posts, labelled spam and exact distinct authors per posting hour, maintained as posts stream in.

Posts received late still count in the hour they were posted: the hour is recomputed from
all posts logged for it, so distinct authors stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import scratch_path
from kestrel.streaming.rollups import read_rollup, run_rollup, table_glob

# Declared schema of the post feed.
POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("screen_name", T.StringType()),
    T.StructField("posted_at", T.TimestampNTZType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()), T.StructField("is_spam", T.IntegerType()),
])


def hourly_from_log(log: DataFrame) -> DataFrame:
    rows = log.dropDuplicates(["post_id"])
    return rows.groupBy("post_day", F.date_trunc("hour", "posted_at").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("is_spam") == 1).alias("n_spam"),
        F.count_distinct("screen_name").alias("n_authors"))


def start(spark: SparkSession, source: str, state_dir: str, checkpoint_dir: str, files_per_batch: int | None = None):
    """Take in what has arrived at ``source``: as one batch, or as one for every ``files_per_batch`` files."""
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    stream = (spark.readStream.schema(POST_SCHEMA).options(**limit).parquet(source)
              .withColumn("post_day", F.to_date("posted_at")))
    return run_rollup(stream, "post_day", state_dir, checkpoint_dir, hourly_from_log)


def stream_hourly(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or scratch_path(spark, "posts_hourly")
    q = start(spark, table_glob(data_dir, "posts"), state, f"{state}/_checkpoint")
    q.awaitTermination()
    return read_rollup(spark, state).select("hour_start", "n_posts", "n_spam", "n_authors")


HOURLY_SQL = """
SELECT date_trunc('hour', posted_at) AS hour_start, count(*) AS n_posts, count(*) FILTER (WHERE is_spam = 1) AS n_spam,
  count(DISTINCT screen_name) AS n_authors FROM posts GROUP BY 1
"""
