"""Aircraft table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources import read_table


def size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat-count class by first-match rules, and a maker key that merges spellings of one maker."""
    p = read_table(spark, data_dir, "planes")
    cls = F.when(F.col("seats") < 20, "small").when(F.col("seats") < 150, "medium").otherwise("large")
    maker = F.upper(F.substring_index(F.col("manufacturer"), " ", 1))
    return p.select("tailnum", "seats", cls.alias("size_class"), maker.alias("maker_key"))


SIZE_CLASS_SQL = """
SELECT tailnum, seats, CASE WHEN seats < 20 THEN 'small' WHEN seats < 150 THEN 'medium' ELSE 'large' END AS size_class,
  upper(split_part(manufacturer, ' ', 1)) AS maker_key
FROM planes
"""
