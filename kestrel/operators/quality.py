"""Profiling and data-quality operators.  Each makes one pass over the table for all columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def null_profile(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 0.6) -> DataFrame:
    """NULL count and share per column, flagged for dropping when the share is above ``threshold``."""
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("nulls")) for i, c in enumerate(cols)
    ])).alias("r")
    out = agg.select("_n", rows).select("_n", "r.*")
    share = F.try_divide(F.col("nulls").cast("double"), F.col("_n").cast("double"))
    return out.select("column_name", F.col("nulls").cast("long"), share.alias("null_share"),
                      F.coalesce(share > F.lit(threshold), F.lit(False)).alias("dropped"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean, sample sd, min, max and population skewness per numeric column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.var_pop(x).alias(f"v{i}"),
            F.skewness(x).alias(f"k{i}"),
        ]
    agg = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("n"), F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("sd"),
            F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
            F.when(F.col(f"v{i}") > 0, F.col(f"k{i}")).alias("skewness"),
        )
        for i, c in enumerate(columns)
    ])).alias("r")
    return agg.select(rows).select("r.*")


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sample covariance and Pearson r for each pair (pairwise-complete rows); r is NULL if either side is constant there."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        # Rounding can leave a constant column some variance, so its range decides.
        varies = [F.min(F.when(both, c)) < F.max(F.when(both, c)) for c in (x, y)]
        spread = F.stddev_samp(F.when(both, x)) * F.stddev_samp(F.when(both, y))
        aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.count_if(both).alias("n"), F.covar_samp(x, y).alias("covariance"),
                             F.when(varies[0] & varies[1], F.try_divide(F.covar_samp(x, y), spread)).alias("correlation")).alias(f"p{k}"))
    return df.agg(*aggs).select(F.explode(F.array(*[f"p{k}" for k in range(len(pairs))])).alias("p")).select("p.*")


def impute(df: DataFrame, means: Sequence[str] = (), constants: dict | None = None) -> DataFrame:
    """Fill NULLs with the column mean (one aggregate for all columns) or with constants."""
    out = df
    if means:
        stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in means])
        out = out.crossJoin(F.broadcast(stats))
        for c in means:
            out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{c}"))).drop(f"_mean_{c}")
    if constants:
        out = out.fillna(constants)
    return out


def within_sigma(df: DataFrame, column: str, k: float = 3.0) -> DataFrame:
    """Rows whose value lies strictly inside mean +/- k sample standard deviations."""
    x = F.col(column).cast("double")
    s = df.agg(F.avg(x).alias("_mu"), F.stddev_samp(x).alias("_sd"))
    j = df.crossJoin(F.broadcast(s))
    return j.where((x > F.col("_mu") - k * F.col("_sd")) & (x < F.col("_mu") + k * F.col("_sd"))).drop("_mu", "_sd")


def count_filled(columns: Sequence[str]):
    """Number of non-NULL values among ``columns`` in a row."""
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))


def validate_schema(df: DataFrame, expected: Sequence[tuple[str, str]], expected_rows=None) -> DataFrame:
    """One row per check: row count, column count and each column's Spark type name."""
    spark = df.sparkSession
    actual_types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    checks = [("column_count", str(len(expected)), str(len(df.columns)))]
    for name, typ in expected:
        checks.append((f"type:{name}", typ, actual_types.get(name, "missing")))
    meta = spark.createDataFrame(checks, "check string, expected string, actual string")
    n = df.agg(F.count(F.lit(1)).cast("string").alias("actual"))
    exp_rows = expected_rows if expected_rows is not None else F.lit(None).cast("string")
    rows = n.select(F.lit("row_count").alias("check"), exp_rows.alias("expected"), "actual")
    out = rows.unionByName(meta)
    return out.withColumn("passed", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)))
