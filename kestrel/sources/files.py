"""File sources and sinks.

Tables are Parquet files named ``<table>.parquet`` inside a data folder.  Delimited text,
JSON lines and plain text are read with a declared schema whenever one is given, so no
inference pass scans the input first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``; a declared schema skips footer merging."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    sep: str = ",",
    header: bool = True,
    null_token: str | None = None,
    comment: str | None = None,
) -> DataFrame:
    """Delimited text, one or many (possibly gzip) files; types are inferred only without a schema."""
    reader = spark.read.option("sep", sep).option("header", header)
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    if comment is not None:
        reader = reader.option("comment", comment)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.csv(paths)


def read_json(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.json(paths)


def read_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line, in a column named ``value``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).json(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True, sep: str = ",") -> str:
    df.write.mode(mode).option("header", header).option("sep", sep).csv(path)
    return path


def write_text(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> str:
    """Write a single string column; ``files`` merges partitions without a shuffle."""
    if files is not None:
        df = df.coalesce(files)
    df.write.mode(mode).text(path)
    return path
