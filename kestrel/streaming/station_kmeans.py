"""Streaming k-means of station positions: centres move with each micro-batch, older batches decay.

Per batch: assign the batch's points to the nearest current centre (the k centres are a
broadcast of k rows), sum them per centre, and blend with the decayed previous centres:
c' = (c * w * a + sum) / (w * a + m), w' = w * a + m.  Centres are written per batch id, so
a replayed batch rewrites its own centres and a restart resumes from the last committed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import hash_uniform
from kestrel.session import scratch_path
from kestrel.streaming.rollups import table_glob

CENTRE_SCHEMA = "cluster int, lat double, lon double, weight double, batch long"


def _latest_centres(spark: SparkSession, centres_dir: str, before: int) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        c = spark.read.schema(CENTRE_SCHEMA).parquet(centres_dir).where(F.col("batch") < before)
    except AnalysisException:
        return None
    last = c.agg(F.max("batch")).first()[0]
    return None if last is None else c.where(F.col("batch") == last)


def update(points: DataFrame, centres: DataFrame | None, k: int, decay: float, batch_id: int, seed: int) -> DataFrame:
    spark = points.sparkSession
    if centres is None:
        # First batch: the k points with the smallest hash are the starting centres.
        init = points.select("lat", "lon").distinct().withColumn("_u", hash_uniform(seed, "lat", "lon")).orderBy("_u").limit(k)
        init = init.select(F.col("lat"), F.col("lon"))
        rows = init.collect()
        centres = spark.createDataFrame([(i, r["lat"], r["lon"], 0.0, -1) for i, r in enumerate(rows)], CENTRE_SCHEMA)
    c = F.broadcast(centres.select("cluster", F.col("lat").alias("clat"), F.col("lon").alias("clon"), "weight"))
    d2 = F.pow(F.col("lat") - F.col("clat"), 2) + F.pow(F.col("lon") - F.col("clon"), 2)
    nearest = points.withColumn("_pid", F.monotonically_increasing_id()).crossJoin(c).groupBy("_pid").agg(
        F.min(F.struct(d2.alias("d"), F.col("cluster").alias("cluster"), F.col("lat").alias("lat"), F.col("lon").alias("lon"))).alias("n"))
    sums = nearest.groupBy(F.col("n.cluster").alias("cluster")).agg(
        F.sum("n.lat").alias("slat"), F.sum("n.lon").alias("slon"), F.count(F.lit(1)).cast("double").alias("m"))
    j = centres.join(sums, on="cluster", how="left").fillna(0.0, subset=["slat", "slon", "m"])
    w = F.col("weight") * decay
    tot = w + F.col("m")
    return j.select("cluster",
                    F.when(tot > 0, (F.col("lat") * w + F.col("slat")) / tot).otherwise(F.col("lat")).alias("lat"),
                    F.when(tot > 0, (F.col("lon") * w + F.col("slon")) / tot).otherwise(F.col("lon")).alias("lon"),
                    tot.alias("weight"), F.lit(batch_id).cast("long").alias("batch"))


def start(spark: SparkSession, source: str, state_dir: str, k: int = 8, decay: float = 0.5, seed: int = 42,
          files_per_batch: int = 1):
    schema = spark.read.parquet(source).schema
    centres_dir = f"{state_dir}/centres"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source).select(
        F.col("from_latitude").alias("lat"), F.col("from_longitude").alias("lon"))

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = _latest_centres(batch.sparkSession, centres_dir, batch_id)
        new = update(batch, prev, k, decay, batch_id, seed)
        (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(centres_dir))

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_dir}/_checkpoint")
            .trigger(availableNow=True).start())


def stream_station_kmeans(spark: SparkSession, data_dir: str, k: int = 8, decay: float = 0.5) -> DataFrame:
    """Run the streaming k-means over the trip feed and return the final centres."""
    state = scratch_path(spark, "station_kmeans")
    start(spark, table_glob(data_dir, "bike_trips"), state, k, decay).awaitTermination()
    c = spark.read.schema(CENTRE_SCHEMA).parquet(f"{state}/centres")
    last = c.agg(F.max("batch").alias("_b"))
    return c.join(F.broadcast(last), F.col("batch") == F.col("_b")).select("cluster", "lat", "lon", "weight", "batch")
