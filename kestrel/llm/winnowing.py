"""Document fingerprints by winnowing, in Spark's own functions only.

Words are hashed and rolled into polynomial hashes of ``k`` words; of every window of ``w``
neighbouring grams the smallest hash is chosen, the rightmost on ties.  Two texts that share
``k + w - 1`` words in a row therefore share a chosen gram, and its position says where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM_WORDS = 4
WINDOW_GRAMS = 8
# Word hashes have 29 bits and gram hashes are taken modulo a prime below 2^30, so the sum of up
# to eight products stays within 64 bits.
WORD_HASH = (1 << 29) - 1
PRIME = (1 << 30) - 35
BASE = 1_000_003
# A choice holds a gram's hash above 30 bits that fall as its position rises: the smallest
# number has the smallest hash and, among equals, the rightmost.  No string has 2^30 words.
PLACE_BITS = 30
LAST_PLACE = (1 << PLACE_BITS) - 1


def _full(name: str, width: int) -> Column:
    """The entries of an array that have ``width - 1`` more behind them, or the first if none has."""
    n = F.size(name)
    return F.slice(name, F.lit(1), F.greatest(n - (width - 1), F.least(n, F.lit(1))))


def with_choices(df: DataFrame, text: str, name: str, k: int = GRAM_WORDS, w: int = WINDOW_GRAMS) -> DataFrame:
    """Add ``name``: the choices of the column ``text``, each once, in the order of their windows.

    Texts are lower-cased; words end at white space.  A text of fewer than ``k`` words is one
    gram, and one of fewer than ``w`` grams one window; one without words, or null, has none.
    """
    if not 1 <= k <= 8:
        raise ValueError("grams have one to eight words")
    words = F.split(F.translate(F.lower(F.coalesce(F.col(text), F.lit(""))), "\t\n\u000b\f\r", " " * 5), " ")
    hashes = F.transform(F.filter(words, lambda x: x != ""), lambda x: F.xxhash64(x).bitwiseAND(F.lit(WORD_HASH)))
    df = df.withColumn(name, hashes)

    def gram(first: Column, i: Column) -> Column:
        total = first * F.lit(pow(BASE, k - 1, PRIME))
        for j in range(1, k):
            total = total + F.coalesce(F.get(name, i + j), F.lit(0)) * F.lit(pow(BASE, k - 1 - j, PRIME))
        return F.shiftleft(total % PRIME, PLACE_BITS) + (F.lit(LAST_PLACE) - i)

    df = df.withColumn(name, F.transform(name, gram)).withColumn(name, _full(name, k))
    if w > 1:
        df = df.withColumn(name, F.transform(name, lambda x, i: F.least(x, *[F.get(name, i + j) for j in range(1, w)]))).withColumn(name, _full(name, w))
    return df.withColumn(name, F.array_distinct(name))


def hash_of(choice: Column) -> Column:
    return F.shiftright(choice, PLACE_BITS).cast("int")


def place_of(choice: Column) -> Column:
    """The word at which a chosen gram starts, from 0."""
    return (F.lit(LAST_PLACE) - choice.bitwiseAND(F.lit(LAST_PLACE))).cast("int")


def with_fingerprint(df: DataFrame, text: str, name: str, k: int = GRAM_WORDS, w: int = WINDOW_GRAMS) -> DataFrame:
    """Add ``name``: the different hashes chosen from the column ``text``."""
    return with_choices(df, text, name, k, w).withColumn(name, F.array_distinct(F.transform(name, hash_of)))


def likeness(a: str, b: str) -> Column:
    """Share of common hashes among all hashes of two fingerprints; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - common
    return F.when(union == 0, F.lit(1.0)).otherwise(common / union)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def with_next(docs: DataFrame, derive, columns: list[str]) -> DataFrame:
    """``derive(docs)`` with ``next_<column>`` of the following row by descending doc_id; the first row follows the last.

    Rows are windowed in slices of the id range, so no task orders the whole table; a slice's
    last row takes its successor from a table of each slice's first row.  Rows with one doc_id
    are ordered by their texts' hashes, and rows without one come last.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 20 * parts)).first()[0] or []
    cuts = F.array(*[F.lit(b).cast("long") for b in sorted({0, *bounds})])
    keyed = docs.withColumn("_order", F.xxhash64("text")).withColumn(
        "_slice", F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(F.filter(cuts, lambda c: c < F.col("doc_id")))))
    inside = Window.partitionBy("_slice").orderBy(F.desc("doc_id"), F.desc("_order"))
    packed = F.struct(*columns)
    rows = derive(keyed).withColumn("_next", F.lead(packed).over(inside))
    # At most one row for each slice from here on.
    top = keyed.groupBy("_slice").agg(F.max(F.struct("doc_id", "_order")).alias("_top"))
    top = top.select(F.col("_slice").alias("_s"), F.col("_top.doc_id").alias("_d"), F.col("_top._order").alias("_o"))
    first = keyed.join(F.broadcast(top), F.expr("_slice = _s AND _order = _o AND doc_id <=> _d")).dropDuplicates(["_slice"])
    heads = derive(first).select("_slice", packed.alias("_head"))
    down = Window.orderBy(F.desc("_slice"))
    all_heads = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = heads.select("_slice", F.coalesce(F.lead("_head").over(down), F.first("_head").over(all_heads)).alias("_head"))
    found = rows.join(after, on="_slice", how="left").withColumn("_next", F.coalesce("_next", "_head"))
    return found.select(*[c for c in rows.columns if not c.startswith("_")], *[F.col(f"_next.{c}").alias(f"next_{c}") for c in columns])


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How fingerprints react when half a text is replaced by the start of another.

    The last half of each text's characters (rounded down) gives way to the first as many of the
    next document's by descending doc_id.  Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited (likeness to the edited text) and near_next (to the next
    document).  A null text counts as empty.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = with_next(own, lambda rows: with_fingerprint(rows, "text", "own"), ["text", "own"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "own", "next_own", edited.alias("edited"))
    rows = with_fingerprint(rows, "edited", "changed")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next_own").alias("near_next"))
