"""Relational building blocks: newest row per key, rankings, complete grids, join audits.

All of them are declarative plans.  Choices made for scale:

- "newest row per key" is a hash aggregate of ``max(struct(order..., rest...))``, which
  Spark combines map-side before the shuffle, so a hot key costs one partial row per task
  instead of a window over one huge partition;
- global top-k uses ``orderBy().limit()``, planned as a per-partition top-k and a merge;
- ties at a maximum compare against a one-row aggregate, a broadcast of proven size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (later fields break ties).

    Remaining columns break any further tie, so the result is deterministic; exact repeats
    collapse.  Column order of ``df`` is kept.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple, optionally with the group size."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    aggs = [F.min(packed).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in order + rest]
    if count_as:
        cols.append(F.col(count_as))
    return grouped.select(*cols)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must break every tie), numbered 1..k."""
    from pyspark.sql import Window

    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so a single-partition window over them is bounded.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rows_at_max(df: DataFrame, score: str) -> DataFrame:
    """Every row whose ``score`` equals the column maximum (all ties kept)."""
    top = df.agg(F.max(score).alias("_max"))
    return df.join(F.broadcast(top), F.col(score) == F.col("_max")).drop("_max")


def complete_grid(left: DataFrame, right: DataFrame, facts: DataFrame, keys: Sequence[str], value: str, fill=0) -> DataFrame:
    """Every combination of ``left`` x ``right`` keys with ``value`` from ``facts``, ``fill`` where absent.

    The grid is the product of two distinct-key tables; callers pass dimension tables whose
    sizes are bounded (category lists), never fact tables.
    """
    grid = left.crossJoin(right)
    return grid.join(facts, on=list(keys), how="left").fillna({value: fill})


def join_audit(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Row counts that show how a left join on ``key`` would behave, in one pass per side.

    Right-side key counts are aggregated first, so the audit never materialises the join.
    """
    rcounts = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_fan"))
    lk = left.select(key).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    j = lk.join(rcounts, on=key, how="left")
    return j.agg(
        F.sum("_rows").alias("left_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_fan").isNotNull(), F.col("_rows"))), F.lit(0)).alias("matched_rows"),
        F.count_if(F.col(key).isNotNull() & F.col("_fan").isNull()).alias("distinct_unmatched_keys"),
        F.coalesce(F.sum(F.col("_rows") * F.col("_fan")), F.lit(0)).alias("joined_rows"),
    ).select(
        F.coalesce("left_rows", F.lit(0)).cast("long").alias("left_rows"),
        F.col("null_keys").cast("long"),
        F.col("matched_rows").cast("long"),
        (F.coalesce("left_rows", F.lit(0)) - F.col("matched_rows")).cast("long").alias("unmatched_rows"),
        F.col("distinct_unmatched_keys").cast("long"),
        F.col("joined_rows").cast("long"),
    )


def keep_valid(df: DataFrame, allowed: DataFrame, key: str) -> DataFrame:
    """Rows whose key is in ``allowed``; a semi join never duplicates rows on repeated keys."""
    return df.join(allowed.select(key), on=key, how="left_semi")


def find_invalid(df: DataFrame, allowed: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not in ``allowed``."""
    return df.join(allowed.select(key), on=key, how="left_anti")


def filter_not_in(df: DataFrame, column: str, values: Sequence, keep_nulls: bool = True) -> DataFrame:
    """Drop rows whose value is listed; NULL values stay unless ``keep_nulls`` is false."""
    cond = ~F.col(column).isin(list(values))
    if keep_nulls:
        cond = F.col(column).isNull() | cond
    return df.where(cond)


def with_row_ids(df: DataFrame, after: Column | int | None = None, name: str = "row_id") -> DataFrame:
    """Unique, non-negative ids with gaps, starting above ``after`` (exclusive) if given.

    ``monotonically_increasing_id`` needs no shuffle and no single-partition window.
    """
    base = F.monotonically_increasing_id()
    if after is not None:
        start = after if isinstance(after, Column) else F.lit(after)
        base = base + start + F.lit(1)
    return df.withColumn(name, base)


def dense_index(df: DataFrame, column: str, name: str = "idx") -> DataFrame:
    """Map each distinct value of ``column`` onto 0..n-1 without a global single-task sort.

    Values are bucketed by hash; per-bucket counts (one small row per bucket) give each
    bucket an offset, and a window inside each bucket numbers its values.
    """
    from pyspark.sql import Window

    buckets = 256
    vals = df.select(column).where(F.col(column).isNotNull()).distinct()
    vals = vals.withColumn("_b", F.pmod(F.xxhash64(column), F.lit(buckets)))
    sizes = vals.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", F.coalesce("_off", F.lit(0)).alias("_off"))
    numbered = vals.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(column)))
    return numbered.join(F.broadcast(offsets), on="_b").select(
        column, (F.col("_off") + F.col("_r") - 1).cast("int").alias(name)
    )


def pairs_within(left: DataFrame, right: DataFrame, key: str, block: int = 2000) -> DataFrame:
    """Inner join of two forms of the same rows on ``key``, where no task gets all pairs of a frequent key.

    The rows of a key with more than ``block`` of them are cut into blocks by hash, and each pair
    of blocks is joined on its own.  Other keys stay whole.
    """
    cuts = left.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_cuts")).where(F.col("_cuts") > 1)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        rows = side.withColumn("_hash", F.xxhash64(*side.columns)).join(cuts, on=key, how="left").withColumn("_cuts", F.coalesce("_cuts", F.lit(1)))
        return rows.select(*side.columns, F.pmod("_hash", "_cuts").cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col("_cuts") - 1)).alias(other))

    return dealt(left, "_i", "_j").join(dealt(right, "_j", "_i"), on=[key, "_i", "_j"]).drop("_i", "_j")


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` holds at most ``max_rows`` rows.

    Above the bound the plain DataFrame is returned and Spark plans a shuffle join, so a
    dimension table that grows with the data never overwhelms executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lag_within_key(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], slice_by: Column) -> DataFrame:
    """Add ``prev_<col>`` = the previous row's value within ``key`` by ``order`` (NULL for the first).

    Skew-safe: rows are windowed per (key, slice), where ``slice_by`` is an expression that
    never decreases along ``order`` (a month of a timestamp, say), so a key holding a third
    of all rows is spread over many window partitions.  The first row of a slice takes its
    predecessor from the last row of the key's previous slice, found on a table with one
    row per (key, slice).  Slices are deterministic, so both uses of the input agree.
    """
    from pyspark.sql import Window

    order = list(order)
    sliced = df.withColumn("_slice", slice_by)
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    out = sliced
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    out = out.withColumn("_pos", F.row_number().over(w))
    ordkey = F.struct(*order)
    tails = sliced.groupBy(key, "_slice").agg(F.max(F.struct(ordkey.alias("_o"), *[F.col(c) for c in cols])).alias("_t"))
    # One row per (key, slice); a key's window here holds one row per slice, not per trip.
    ws = Window.partitionBy(key).orderBy("_slice")
    carry = tails.select(key, "_slice", *[F.lag(F.col(f"_t.{c}")).over(ws).alias(f"_carry_{c}") for c in cols])
    out = out.join(carry, on=[key, "_slice"], how="left")
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_pos") == 1, F.col(f"_carry_{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop("_slice", "_pos", *[f"_carry_{c}" for c in cols])

def mark_top_share(df: DataFrame, score: str, key: str, share: float, name: str) -> DataFrame:
    """Mark the rows with the highest scores: exactly ``share`` of all rows, rounded up; ties go to the smaller ``key``.

    Ranks are running totals over ranges of scores, so no task sorts all rows.
    """
    import math

    from kestrel.operators.stats import prefix_sum

    wanted = math.ceil(round(share * df.count(), 9))
    ordered = df.withColumn("_order", F.struct((-F.col(score)).alias("s"), F.col(key).alias("k"))).withColumn("_one", F.lit(1))
    return prefix_sum(ordered, "_order", "_one", "_rank").withColumn(name, F.col("_rank") <= wanted).drop("_order", "_one", "_rank")
