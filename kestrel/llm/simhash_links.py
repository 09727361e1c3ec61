"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A fingerprint has 64 bits.  Two that differ in at most three bits agree wholly in one of four
16-bit segments; of the other 48 bits, cut in two halves, one half then differs in one bit at
most.  That half is matched by the perfect (23, 12) Golay code, which assigns every 23-bit word
to a codeword at most three bits away: if two words differ in one bit, the codeword of either
is among those reached from the other by changing no bit or one.  So each fingerprint is
stored under its own codeword and looked up under its few nearby ones, eight keys of 28 bits
against about forty, and every pair found is checked by its exact bit distance.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import texts_of
from kestrel.operators.graph.components import connected_components
from kestrel.operators.iterate import cut_lineage
from kestrel.session import scratch_path

# Generator polynomial of the (23, 12) Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011
MOST_BITS = 3


def simhash(text: str, words: int = 3) -> int:
    """64-bit fingerprint of a text's shingles of ``words`` words, repeats counted.

    A-Z become a-z; words end at ASCII white space.  A bit is set if it is set in more than
    half of the shingles' XXH64 hashes (seed 42).  A text of fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words, len(parts))
    hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[: len(parts) - k + 1].tolist(), ends[k - 1 :].tolist())]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        rows = np.array(hashes[at : at + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and ``fp``, the fingerprint as a signed 64-bit integer; a null text counts as empty."""

    def hashed(batches):
        for batch in batches:
            fps = np.fromiter((simhash(t.as_py(), words) for t in texts_of(batch["text"])), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fp": pa.array(fps.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(hashed, "doc_id long, fp long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Syndromes: remainders of 23-bit words by the generator polynomial."""
    out = words.astype(np.uint32)
    for bit in range(22, 10, -1):
        out = np.where(out >> np.uint32(bit) & np.uint32(1), out ^ np.uint32(GOLAY << (bit - 11)), out)
    return out


@cache
def _errors() -> np.ndarray:
    """The one pattern of at most three changed bits for each of the 2,048 syndromes."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.uint32)
    out = np.zeros(1 << 11, np.uint32)
    out[_remainder(patterns)] = patterns
    return out


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12 data bits of the codeword nearest to each 23-bit word."""
    return (words ^ _errors()[_remainder(words)]) >> np.uint32(11)


def segment_keys(fps: np.ndarray, near: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of fingerprints: the eight stored keys, or with ``near`` all looked-up keys."""
    rows, keys = [], []
    flips = np.concatenate([[0], 1 << np.arange(23)]).astype(np.uint32) if near else np.zeros(1, np.uint32)
    segments = [(fps >> np.uint64(16 * s)) & np.uint64(0xFFFF) for s in range(4)]
    for s in range(4):
        a, b, c = (segments[(s + i) % 4] for i in (1, 2, 3))
        halves = (a << np.uint64(8) | b >> np.uint64(8), (b & np.uint64(0xFF)) << np.uint64(16) | c)
        for h, half in enumerate(halves):
            words = (half & np.uint64((1 << 23) - 1)).astype(np.uint32)
            index = np.sort(codeword_index(words[:, None] ^ flips), axis=1)
            first = np.ones(index.shape, bool)
            first[:, 1:] = index[:, 1:] != index[:, :-1]
            row, column = np.nonzero(first)
            rows.append(row)
            keys.append(np.uint64((2 * s + h) << 28) | segments[s][row] << np.uint64(12) | index[row, column].astype(np.uint64))
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(fps: DataFrame, near: bool) -> DataFrame:
    def keyed(batches):
        for batch in batches:
            own = batch["fp"].to_numpy()
            rows, keys = segment_keys(own.view(np.uint64), near)
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "fp": own[rows]})

    return fps.select("fp").mapInArrow(keyed, "key long, fp long")


def links(fps: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs a < b of distinct fingerprints (column ``fp``, no repeats) that differ in at most ``most_bits`` bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the segment keys find pairs of up to {MOST_BITS} differing bits, not {most_bits}")
    stored = _keyed(fps, near=False).withColumnRenamed("fp", "b")
    looked_up = _keyed(fps, near=True).withColumnRenamed("fp", "a")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    return looked_up.join(stored, (looked_up["key"] == stored["key"]) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fp and component_id, the smallest doc_id reached over links of at most ``most_bits`` bits.

    Equal fingerprints are joined before any pair is formed, so a group of copies costs one
    fingerprint however large it is.  A document whose doc_id is null keeps its row and takes the
    smallest id of its component, or null if there is none.  Empty and null texts share
    fingerprint 0.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, words).write.parquet(path)
    all_fps = spark.read.parquet(path)
    distinct = all_fps.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    pairs = links(distinct, most_bits)
    linked = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    roots = connected_components(pairs, linked).select(F.col("id").alias("fp"), "component")
    named = distinct.join(roots, on="fp", how="left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = named.join(smallest, on="component").select("fp", "component_id")
    return all_fps.join(names, on="fp").select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame, words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest doc_id stays.

    Rows that share a doc_id are one document; of those that are equal in all columns one stays.
    Rows without a doc_id stay.
    """
    found = near_duplicates(docs, words, most_bits)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    kept = docs.join(dropped, on="doc_id", how="left_anti").select(*docs.columns)
    repeated = cut_lineage(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND doc_id IS NOT NULL").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, on="doc_id", how="left_semi").select(*docs.columns).distinct()
    return kept.join(repeated, on="doc_id", how="left_anti").select(*docs.columns).unionByName(once)
