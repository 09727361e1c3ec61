"""Packing of token sequences into training rows of one length: shortest pack first.

Texts are cut where they fill a whole row; what is left of each is placed by the histogram of
the remaining lengths.  Going from long to short, pieces join the fullest open packs they fit
into last: the pack holding the least takes the next piece.  The histogram has at most one
bin for each length, so the driver plans patterns of lengths and how often each occurs,
never documents; pieces then find their place by their rank among pieces of their length.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.batches import short_batches, slices, texts_of
from kestrel.llm.tokens import encoder, with_end
from kestrel.session import scratch_path


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Encode whole texts, add ``end_id`` and cut them every ``length`` ids.

    One row per piece: doc_id, start (ids of the document before it), length, doc_tokens, ids
    (little-endian unsigned 32-bit integers).  A null text is empty and gives the end id alone.
    """

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                ids, bounds = with_end(*encoder(tokenizer).encode(texts_of(part["text"])), end_id)
                n = np.diff(bounds)
                pieces = -(-n // length)
                doc = np.repeat(np.arange(len(n)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                size = np.minimum(length, n[doc] - start)
                data, at = ids.tobytes(), (bounds[doc] + start) * 4
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"].take(pa.array(doc)), "start": pa.array(start), "length": pa.array(size), "doc_tokens": pa.array(n[doc]),
                    "ids": pa.array([data[a:b] for a, b in zip(at.tolist(), (at + 4 * size).tolist())], pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def plan_patterns(histogram: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, count, first sequence, offset).

    The ``count`` pieces from ``first rank`` on take ``offset`` in as many consecutive sequences.
    Packs are counted, not listed: a pattern splits only where fewer pieces than packs remain.
    """
    open_packs: list[tuple[int, int, int]] = []  # tokens held, first sequence, number of packs
    slots, sequences = [], 0
    for size in sorted(histogram, reverse=True):
        left, rank = histogram[size], 0
        while left:
            if open_packs and open_packs[0][0] + size <= length:
                held, first, packs = heapq.heappop(open_packs)
                taken = min(packs, left)
                if taken < packs:
                    heapq.heappush(open_packs, (held, first + taken, packs - taken))
            else:
                held, first, taken = 0, sequences, left
                sequences += left
            slots.append((size, rank, taken, first, held))
            if held + size < length:
                heapq.heappush(open_packs, (held + size, first, taken))
            rank, left = rank + taken, left - taken
    return slots


def with_rank(pieces: DataFrame) -> DataFrame:
    """Add ``rank``: 0, 1, ... among the pieces of equal length.

    A length that most pieces share is spread over hash buckets; each is numbered alone and
    starts after the counts of the buckets before it.
    """
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start", "ids_crc32")
    numbered = dealt.withColumn("rank", F.row_number().over(own) - 1)
    return numbered.join(offsets, on=["length", "_bucket"]).withColumn("rank", F.col("rank") + F.col("_before")).drop("_bucket", "_before")


def pack_pieces(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` ids (columns doc_id, start, length, ids_crc32).

    Offsets in a sequence run from 0 without gaps.  ``pieces`` is read more than once, so it
    should be a written table.  Equal pieces are placed like any others.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = plan_patterns(histogram, length)
    schema = "length long, _first long, _count long, _sequence long, offset long"
    plan = spark.createDataFrame(slots, schema)
    # A piece's slot is the last one of its length that starts at or below its rank; there are few slots a length.
    by_length = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("_first", "_sequence", "offset"))).alias("_slots"))
    slot = F.element_at(F.filter("_slots", lambda s: s["_first"] <= F.col("rank")), -1)
    placed = with_rank(pieces).join(F.broadcast(by_length), on="length").withColumn("_slot", slot)
    return placed.select(*pieces.columns, (F.col("_slot._sequence") + F.col("rank") - F.col("_slot._first")).alias("sequence_id"), F.col("_slot.offset").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Tokenize, cut and pack all documents; one row per piece, with its ids and its place.

    Columns: doc_id, start, length, doc_tokens, ids, sequence_id, offset.  The ids of a
    sequence's pieces, joined in the order of ``offset``, are the sequence.
    """
    path = scratch_path(docs.sparkSession, "pieces")
    with short_batches(docs.sparkSession):
        cut_pieces(docs, tokenizer, end_id, length).withColumn("ids_crc32", F.crc32("ids")).write.option("compression", "zstd").parquet(path)
    return pack_pieces(docs.sparkSession.read.parquet(path), length).drop("ids_crc32")
