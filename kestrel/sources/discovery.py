"""Column types found from the values of text columns, each in one pass over all rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a value of each type looks like, from the narrowest on; anything else is 'string'.
PATTERNS = {
    "int": r"^-?[0-9]+\z",
    "bigint": r"^-?[0-9]+\z",
    "double": r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z",
}
# The wider types that hold every value of a type, too.
WIDER = {"int": ("bigint", "double"), "bigint": ("double",)}
MISSING = ("", "NA")


def is_missing(column: str) -> Column:
    return F.col(column).isNull() | F.col(column).isin(*MISSING)


def fits(column: str, kind: str) -> Column:
    x = F.col(column)
    looks = x.rlike(PATTERNS[kind])
    return looks if kind == "double" else looks & x.try_cast(kind).isNotNull()


def bits(kinds: Iterable[str]) -> int:
    """A set of types as bits, the narrowest type lowest."""
    return sum(1 << i for i, kind in enumerate(PATTERNS) if kind in kinds)


def fitting(column: str) -> Column:
    """The types that a value fits, as bits; NULL if it is missing.  Wider types than the first that fits aren't tried."""
    found = F.when(is_missing(column), None)
    for kind in PATTERNS:
        found = found.when(fits(column, kind), bits({kind, *WIDER.get(kind, ())}))
    return found.otherwise(0)


def column_types(text: DataFrame) -> DataFrame:
    """(column_name, type, missing): the narrowest type that fits every value of each text column.

    NULL, empty text and 'NA' are missing.  All values count, so one that fits no number makes its
    whole column text.  A column without values is 'string'.
    """
    aggs = []
    for name in text.columns:
        kind = F.lit("string")
        for option in reversed(PATTERNS):
            kind = F.when(F.bit_and(F.col(f"`{name}`")).bitwiseAND(bits({option})) != 0, option).otherwise(kind)
        aggs.append(F.struct(F.lit(name).alias("column_name"), kind.alias("type"), F.count_if(F.col(f"`{name}`").isNull()).alias("missing")).alias(name))
    return text.select(*[fitting(name).alias(name) for name in text.columns]).agg(*aggs).select(F.explode(F.array(*[F.col(f"`{c}`") for c in text.columns])).alias("c")).select("c.*")


def with_types(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """The text columns as columns of the given types, missing values as NULL."""
    return text.select(*[F.when(~is_missing(c), F.col(c)).cast(t).alias(c) for c, t in types.items()])
