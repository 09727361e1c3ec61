"""Random relabellings of a graph's vertices, all held as one bit each on every vertex."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.iterate import cut_lineage
from kestrel.operators.relational import dense_index

MIXING_STEPS = 6


def shuffled_places(numbers: np.ndarray, total: int, reps: int, seed: int) -> np.ndarray:
    """Where each number of 0..total-1 stands in each of ``reps`` random orders: an array (numbers, reps).

    Each order is a keyed one-to-one mapping of the numbers (halves mixed in turn, repeated while
    the result lies outside), so a place follows from the number alone and nothing is sorted.
    """
    half = np.uint64(max(4, (total.bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(0, 1 << 63, size=(MIXING_STEPS, reps), dtype=np.uint64)
    place = np.repeat(numbers.astype(np.uint64), reps)
    order = np.tile(np.arange(reps), len(numbers))
    outside = np.arange(place.size)
    while outside.size:
        a, b = place[outside] >> half, place[outside] & low
        for key in keys:
            mixed = (b + key[order[outside]]) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            a, b = b, a ^ ((mixed >> np.uint64(32)) & low)
        place[outside] = (a << half) | b
        outside = outside[place[outside] >= total]
    return place.reshape(len(numbers), reps).astype(np.int64)


def relabelled_edges(und: DataFrame, vertices: DataFrame, labelled: int, reps: int, seed: int = 42) -> DataFrame:
    """(rep, both, ends): for each relabelling, the edges with two labelled ends and the labelled ends of all edges.

    Every relabelling labels exactly ``labelled`` vertices.  An edge meets the bits of its two ends
    once for all relabellings, and each task adds up its own edges before the shuffle.
    """
    numbered = dense_index(vertices, "id", "number")
    total = numbered.count()

    @F.pandas_udf("binary")
    def marks(number: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(number), 512):
            places = shuffled_places(number.iloc[start:start + 512].to_numpy(), total, reps, seed)
            out.extend(row.tobytes() for row in np.packbits(places < labelled, axis=1))
        return pd.Series(out, dtype=object)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, ends = np.zeros(reps, np.int64), np.zeros(reps, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.iloc[start:start + 2048]
                a, b = (np.frombuffer(b"".join(part[c]), np.uint8).reshape(len(part), -1) for c in ("ma", "mb"))
                both += np.unpackbits(a & b, axis=1, count=reps).sum(axis=0, dtype=np.int64)
                ends += sum(np.unpackbits(m, axis=1, count=reps).sum(axis=0, dtype=np.int64) for m in (a, b))
        yield pd.DataFrame({"rep": np.arange(reps), "both": both, "ends": ends})

    marked = cut_lineage(numbered.select("id", marks("number").alias("marks")))
    end = lambda name: marked.select(F.col("id").alias(name), F.col("marks").alias(f"m{name}"))
    pairs = und.join(end("a"), on="a").join(end("b"), on="b").select("ma", "mb")
    return pairs.mapInPandas(count, "rep int, both long, ends long").groupBy("rep").agg(F.sum("both").alias("both"), F.sum("ends").alias("ends"))
