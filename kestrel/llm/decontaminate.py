"""Benchmark items that occur in training texts, whole, edited or paraphrased.

Runs of five words are the seeds that join passages of the texts to items.  A filter of fixed size
over all items' seeds travels with the tasks, so only places that may hold one leave their text.
A passage is then aligned with an item by Smith-Waterman, which forgives changed, missing and added
words, from the rarest seed they share on: what an alignment explains isn't looked at again, so
stock phrases seldom cost one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import gram_codes, slices, texts_of, within_text, word_codes
from kestrel.operators.iterate import cut_lineage
from kestrel.session import scratch_path

SEED_WORDS = 5
MATCH, MISMATCH, GAP = 2, -1, -1
# Bits of the filter over the items' seeds: 8 MB.  More seeds let more places pass, but lose none.
FILTER_BITS = 1 << 26


def seeds_of(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all seeds of several texts; a text of fewer than five words is one seed."""
    grams = gram_codes(codes, SEED_WORDS)
    place = np.flatnonzero(within_text(bounds, SEED_WORDS)) if len(grams) else np.zeros(0, np.int64)
    seeds, places = [grams[place]], [place]
    for size in range(1, SEED_WORDS):
        short = bounds[:-1][np.diff(bounds) == size]
        if len(short):
            seeds.append(gram_codes(codes, size)[short] + np.uint64(size))
            places.append(short)
    return np.concatenate(seeds), np.concatenate(places)


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences: its score and the place in ``text`` where it ends."""
    slope = np.arange(1, len(text) + 1) * -GAP
    above, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(text == word, MATCH, MISMATCH), above[1:] + GAP)
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + slope) - slope, 0)
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top + 1
        above[1:] = row
    return best, end


def reach(size, least: float):
    """Words by which an alignment of ``least`` can be longer than its item: each costs a gap."""
    return np.ceil(size * MATCH * (1 - least)) + SEED_WORDS


def occurrences(item: np.ndarray, text: np.ndarray, seeds: list[tuple[int, int]], least: float) -> list[tuple[int, int, float]]:
    """Start, end and score of each place where a text holds an item.

    ``seeds`` are pairs of a shared seed's place in the text and the place where the item would
    begin, rarest seed first.  Places don't overlap.
    """
    found: list[tuple[int, int, float]] = []
    room = int(reach(len(item), least))
    for place, start in seeds:
        if any(a <= place < b for a, b, _ in found):
            continue
        low = max([0, start - room, *(b for _, b, _ in found if b <= place)])
        high = min([len(text), start + len(item) + room, *(a for a, _, _ in found if a > place)])
        words = text[low:high]
        if np.isin(item, words).sum() < least * len(item):  # even with all of them in order
            continue
        score, end = align(item, words)
        if score >= least * MATCH * len(item):
            length = align(item[::-1], words[:end][::-1])[1]
            found.append((low + end - length, low + end, score / (MATCH * len(item))))
    return sorted(found)


def _item_seeds(batches):
    for batch in batches:
        for part in slices(batch):
            codes, bounds = word_codes(texts_of(part["text"]))
            seeds, places = seeds_of(codes, bounds)
            at = np.searchsorted(bounds, places, side="right") - 1
            yield pa.RecordBatch.from_pydict({"item": part["item"].take(pa.array(at)), "seed": seeds.view(np.int64), "item_place": places - bounds[at]})


def _item_codes(batches):
    for batch in batches:
        for part in slices(batch):
            codes, bounds = word_codes(texts_of(part["text"]))
            yield pa.RecordBatch.from_pydict({"item": part["item"], "item_id": part["item_id"], "item_size": np.diff(bounds),
                                              "item_codes": pa.array([codes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit for each seed hash modulo ``FILTER_BITS``, eight to a byte."""
    bit = F.pmod("seed", F.lit(FILTER_BITS))
    words = seeds.groupBy(F.floor(bit / 32).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(seed, {FILTER_BITS}) % 32 as int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 32, "<u4")
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint8)


def find_passages(docs: DataFrame, bits: np.ndarray, room: int) -> DataFrame:
    """Stretches of texts around places that may hold a seed: doc_id, first (word), codes, seeds, places (counted from ``first``)."""

    def passages(batches):
        for batch in batches:
            for part in slices(batch):
                codes, bounds = word_codes(texts_of(part["text"]))
                seeds, places = seeds_of(codes, bounds)
                bit = seeds % np.uint64(FILTER_BITS)
                known = np.flatnonzero(bits[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                if not len(known):
                    continue
                known = known[np.argsort(places[known], kind="stable")]
                seeds, places = seeds[known], places[known]
                text = np.searchsorted(bounds, places, side="right") - 1
                cuts = np.flatnonzero((np.diff(text) > 0) | (np.diff(places) > room)) + 1
                starts, ends = np.append(0, cuts), np.append(cuts, len(places))
                owner = text[starts]
                low = np.maximum(places[starts] - room, bounds[owner])
                high = np.minimum(places[ends - 1] + SEED_WORDS + room, bounds[owner + 1])
                offsets = pa.array(np.append(starts, len(places)).astype(np.int32))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"].take(pa.array(owner)), "first": low - bounds[owner], "codes": pa.array([codes[a:b].tobytes() for a, b in zip(low, high)], pa.binary()),
                    "seeds": pa.ListArray.from_arrays(offsets, pa.array(seeds.view(np.int64))),
                    "places": pa.ListArray.from_arrays(offsets, pa.array(places - np.repeat(low, ends - starts)))})

    return docs.mapInArrow(passages, "doc_id long, first long, codes binary, seeds array<long>, places array<long>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """One row per place where a text holds a benchmark item: doc_id, item_id, start, end, score.

    ``start`` and ``end`` count words; ``score`` is the alignment's share of the item's full
    score, ``least`` or more.  A copy must have a run of five words left.  Items of fewer words are
    found only where they are a whole text, since every other text may hold them by chance.  Null
    and empty texts match nothing; repeated rows of either table change nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    seeds = cut_lineage(items.mapInArrow(_item_seeds, "item long, seed long, item_place long"))
    words = cut_lineage(items.mapInArrow(_item_codes, "item long, item_id long, item_size long, item_codes binary"))
    longest = words.agg(F.max("item_size")).first()[0] or 0
    path = scratch_path(spark, "seeded-passages")
    find_passages(docs, seed_filter(seeds), int(longest + reach(longest, least))).withColumn("passage", F.monotonically_increasing_id()).write.parquet(path)
    passages = spark.read.parquet(path)

    hits = passages.select("passage", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select("passage", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    used = seeds.join(hits.groupBy("seed").agg(F.count(F.lit(1)).alias("uses")), on="seed")
    # One seed, the rarest, for each place where an item may begin.
    begins = hits.join(used, on="seed").groupBy("passage", "item", (F.col("place") - F.col("item_place")).alias("start")).agg(F.min(F.struct("uses", "place")).alias("rarest"))
    pairs = begins.groupBy("passage", "item").agg(F.sort_array(F.collect_list(F.struct("rarest.uses", "rarest.place", "start"))).alias("begins")).join(words, on="item")
    joined = pairs.join(passages.select("passage", "doc_id", "first", "codes"), on="passage")
    # Only the words that the item can reach go on.
    room = F.ceil(F.col("item_size") * (MATCH * (1 - least))) + SEED_WORDS
    low = F.greatest(F.array_min(F.transform("begins", lambda b: b["start"])) - room, F.lit(0))
    high = F.array_max(F.transform("begins", lambda b: b["start"])) + F.col("item_size") + room
    cut = joined.withColumn("low", low).withColumn("codes", F.substring("codes", (8 * F.col("low") + 1).cast("int"), (8 * (high - F.col("low"))).cast("int")))

    def aligned(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                item, text = np.frombuffer(r["item_codes"], np.uint64), np.frombuffer(r["codes"], np.uint64)
                starts = [(b["place"] - r["low"], b["start"] - r["low"]) for b in r["begins"]]
                rows += [(r["doc_id"], r["item_id"], a + r["low"] + r["first"], b + r["low"] + r["first"], score) for a, b, score in occurrences(item, text, starts, least)]
            if rows:
                types = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "item_id", "start", "end", "score"])

    return cut.select("doc_id", "first", "low", "codes", "item_id", "item_codes", "begins").mapInArrow(
        aligned, "doc_id long, item_id long, start long, end long, score double").distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """The documents that hold no benchmark item; rows without a doc_id stay."""
    return docs.join(find_leaks(docs, benchmark, least).select("doc_id").distinct(), on="doc_id", how="left_anti").select(*docs.columns)
