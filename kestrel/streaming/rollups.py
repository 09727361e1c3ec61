"""Incremental rollups that stay exact when rows arrive late or are corrected.

Pattern: every micro-batch is appended to a log partitioned by the rollup period and the
batch id, with dynamic partition overwrite, so replaying a batch after a failure rewrites
the same partitions instead of adding rows.  The periods the batch touched are then
recomputed from the log (a partition-pruned read) and overwritten in the result table.
The stream checkpoint records which batches are committed, so a restart neither skips nor
double-counts input, and late rows simply touch an older period again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_rollup(stream: DataFrame, period: str, state_dir: str, checkpoint_dir: str,
               recompute: Callable[[DataFrame], DataFrame], trigger_once: bool = True):
    """Drive ``stream`` into a log and a rollup table under ``state_dir``; returns the query.

    ``stream`` must carry the ``period`` column; ``recompute`` turns the log rows of some
    periods into the rollup rows of exactly those periods (still carrying ``period``).
    """
    log_dir, out_dir = f"{state_dir}/log", f"{state_dir}/rollup"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("_batch", F.lit(batch_id))
        # Rows of a period go together, so that files grow in number with periods, not with tasks times periods.
        (rows.hint("rebalance", period).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(period, "_batch").parquet(log_dir))
        # The periods of one batch are bounded by how late rows may arrive.
        touched = [r[0] for r in batch.select(period).distinct().collect()]
        if not touched:
            return
        log = spark.read.parquet(log_dir).where(F.col(period).isin(touched)).drop("_batch")
        (recompute(log).hint("rebalance", period).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(period).parquet(out_dir))

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def table_glob(data_dir: str, table: str) -> str:
    """Glob over a table's load files in ``data_dir``: ``<table>.parquet`` and any later
    ``<table>.parquet.<n>`` files dropped beside it, each picked up by a later micro-batch."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]*"


def read_rollup(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/rollup")
