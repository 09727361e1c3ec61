"""Column expressions: safe parsing, reproducible randomness, distances, distributions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as text: an optional minus sign followed by digits.
INTEGER_TEXT = r"^-?[0-9]+\z"

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6378137.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(c: str | Column) -> Column:
    """Integer value of text; NULL for NULL, 'NA', empty, non-integer or out-of-range text."""
    x = col(c)
    return F.when(x.rlike(INTEGER_TEXT), x.try_cast("int"))


def is_bad_integer_text(c: str | Column) -> Column:
    """True when text is present, not the 'NA' token and not an integer."""
    x = col(c)
    return x.isNotNull() & (x != F.lit("NA")) & ~x.rlike(INTEGER_TEXT)


def hash_uniform(seed: int | str, *keys: str | Column) -> Column:
    """A uniform number in (0, 1) fixed by the seed and the row's key columns.

    It depends on nothing but the values, so a sample or split is the same under any
    partitioning or rerun: the first 13 hex digits of md5('seed:key...') scaled by 2^-52.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(col(k).cast("string"), F.lit("\u0000")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2**52))


def haversine_m(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF, via the complementary error function (Numerical Recipes erfc,
    fractional error below 1.2e-7), since Spark SQL has no erf."""
    x = z / F.lit(math.sqrt(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * F.abs(x))
    poly = F.lit(0.17087277)
    for coef in (-0.82215223, 1.48851587, -1.13520398, 0.27886807, -0.18628806,
                 0.09678418, 0.37409196, 1.00002368, -1.26551223):
        poly = F.lit(coef) + t * poly
    erfc_abs = t * F.exp(-x * x + poly)
    erfc = F.when(x >= 0, erfc_abs).otherwise(F.lit(2.0) - erfc_abs)
    return F.lit(1.0) - F.lit(0.5) * erfc


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def hash_fold(seed: int | str, k: int, *keys: str | Column) -> Column:
    """Fold number 0..k-1 fixed by the seed and the row key (same under any partitioning)."""
    return F.floor(hash_uniform(seed, *keys) * k).cast("int")


def arrow_udf(fn, return_type):
    """A Python function as a column function whose rows cross to Python in Arrow batches.

    Use only where no built-in expresses the logic: it leaves whole-stage code generation.
    """
    return F.udf(fn, return_type, useArrow=True)
