"""Exact top-k search by inner product over an impact-ordered index.

The vectors lie in blocks.  In a block, each dimension has a posting list of all vectors, cut into
segments of equal or neighbouring component values.  What a segment can add to a score is its
impact.  A query takes the segments of all dimensions together by descending impact and adds them
up for each vector.  What a vector may still gain is bounded by the next impact for each dimension
that hasn't reached it, so the search of a block ends as soon as only few vectors can belong to the
result; these are scored exactly.  The result so far raises the bar for the next block.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import shared_files
from kestrel.session import scratch_path

BLOCK_ROWS = 1 << 16
# Segments of a dimension at most; more values than that share segments.
LEVELS = 128
QUERIES_AT_ONCE = 256
# Shares of a block's postings after which the vectors that can still belong to a result are counted.
ROUNDS = np.arange(1, 8) / 8
# Sums of doubles are exact below this, and sums of single floats below the other.
EXACT = 1 << 53
EXACT_SINGLE = 1 << 24
# For each result wanted, so many of the most promising vectors are scored to raise the bar.
PROBES = 32


class Block:
    """The postings of some vectors: their places by dimension and value, and where segments start."""

    PARTS = ("ids", "vectors", "places", "starts", "dim", "low", "high")

    def __init__(self, *parts: np.ndarray):
        self.ids, self.vectors, self.places, self.starts, self.dim, self.low, self.high = parts
        self.singles = self.vectors.astype(np.float32)
        self.largest = np.maximum(self.vectors.max(axis=0).astype(np.float64), -self.vectors.min(axis=0).astype(np.float64))

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Block:
        n, dims = vectors.shape
        least = vectors.min(axis=0)
        width = (vectors.max(axis=0) - least) // LEVELS + 1
        key = ((vectors - least) // width + np.arange(dims) * LEVELS).T.ravel()
        order = np.argsort(key, kind="stable")
        used, starts = np.unique(key[order], return_index=True)
        dim = used // LEVELS
        low = least[dim] + used % LEVELS * width[dim]
        return cls(ids, vectors, (order % n).astype(np.uint16), np.append(starts, n * dims), dim, low, low + width[dim] - 1)

    def write(self, folder: str) -> str:
        """Store the block in a new file and return its URI."""
        uri = shared_files.new_file(folder, ".postings")
        with shared_files.write_stream(uri) as out:
            for name in self.PARTS:
                data = io.BytesIO()
                np.save(data, getattr(self, name))
                out.write(data.getvalue())
        return uri

    @classmethod
    def read(cls, uri: str) -> Block:
        with shared_files.read_stream(uri) as stream:
            data = io.BytesIO(stream.read())
        return cls(*[np.load(data) for _ in cls.PARTS])

    def scores(self, places: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; single floats multiply several times faster and serve where no sum is too large for them."""
        if np.abs(query.astype(np.float64)) @ self.largest < EXACT_SINGLE:
            return (self.singles[places] @ query.astype(np.float32)).astype(np.int64)
        return self.vectors[places] @ query

    def search(self, query: np.ndarray, own: int, k: int, bar: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all vectors that can be among the ``k`` best and reach ``bar``; ``own`` is left out."""
        n, dims = self.vectors.shape
        impact = np.maximum(query[self.dim] * self.low, query[self.dim] * self.high)
        order = np.argsort(-impact, kind="stable")
        impact, starts, sizes = impact[order], self.starts[order], np.diff(self.starts)[order]
        added = np.cumsum(sizes)
        # One more with every posting: the high bits of a sum count the dimensions in it.
        one = 1 << (2 * dims * int(np.abs(impact).max())).bit_length()
        # Rounds end with whole segments.
        stops = np.unique(np.searchsorted(added, ROUNDS * n * dims) + 1)
        stops = stops[stops < len(order)] if one * dims < EXACT else stops[:0]
        sums, at = np.zeros(n), 0
        for stop in stops.tolist():
            places = np.concatenate([self.places[a : a + size] for a, size in zip(starts[at:stop].tolist(), sizes[at:stop].tolist())])
            sums += np.bincount(places, np.repeat((impact[at:stop] + one).astype(np.float64), sizes[at:stop]), n)
            at = stop
            seen = np.rint(sums / one)
            known = sums - seen * one
            most = known + (dims - seen) * float(impact[stop])
            if n > k:
                # The result can't fall below the k-th score of the vectors that look best so far.
                rest = max(0, n - PROBES * k)
                some = np.argpartition(known, rest)[rest:]
                some = some[np.unique(self.ids[some], return_index=True)[1]]
                some = some[self.ids[some] != own]
                if len(some) >= k:
                    kth = int(np.partition(self.scores(some, query), len(some) - k)[len(some) - k])
                    bar = kth if bar is None else max(bar, kth)
            possible = np.arange(n) if bar is None else np.flatnonzero(most >= bar)
            if len(possible) * dims <= n * dims - added[stop - 1]:  # less work to score these alone
                break
        else:
            possible = np.arange(n)
        possible = possible[self.ids[possible] != own]
        return self.ids[possible], self.scores(possible, query)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties by the smaller id; vectors equal in both count once."""
    if len(scores) > 4 * k:
        # Sorting the highest scores is enough, unless copies among them leave too few.
        high = scores >= np.partition(scores, -4 * k)[-4 * k]
        found = _sorted_once(ids[high], scores[high])
        if len(found[0]) >= k:
            return found[0][:k], found[1][:k]
    ids, scores = _sorted_once(ids, scores)
    return ids[:k], scores[:k]


def _sorted_once(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    fresh = np.append(True, (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1]))[: len(ids)]
    return ids[fresh], scores[fresh]


def _matrix(vectors: pa.Array, dims: int = 1) -> np.ndarray:
    """Vectors as rows of equal length, ``dims`` at least; missing components are zero."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), max(dims, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of many batches in tables of ``rows``; the last may be shorter."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            room = rows - sum(b.num_rows for b in held)
            held.append(batch.slice(0, room))
            batch = batch.slice(room)
            if sum(b.num_rows for b in held) == rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def build_index(vectors: DataFrame) -> list[str]:
    """Write the index of ``vectors`` (id long, vector array<long>) and return the URIs of its blocks, one for 65,536 vectors or so."""
    folder = scratch_path(vectors.sparkSession, "postings")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches, BLOCK_ROWS):
            block = Block.of(table["id"].chunk(0).to_numpy(), _matrix(table["vector"].chunk(0)))
            yield pa.RecordBatch.from_pydict({"uri": [block.write(folder)]})

    # Fewer and fuller blocks than the table may have partitions.
    full = vectors.coalesce(1 + vectors.count() // BLOCK_ROWS)
    return sorted(row["uri"] for row in full.mapInArrow(written, "uri string").collect())


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank (from 1), id, score.

    Both tables have columns ``id`` (long) and ``vector`` (array<long>).  Ties go to the smaller id;
    a vector with the query's own id is no candidate.  Fewer candidates give fewer rows.  Rows with a
    null id, vector or component take no part, missing components count as zero, and vectors equal
    in id and score count once.  A query row given twice has its result twice.  Scores must fit in
    64 bits.
    """
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    columns = [F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")]
    uris = build_index(vectors.where(usable).select(columns))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches, QUERIES_AT_ONCE):
            ids, wanted = table["id"].chunk(0).to_numpy(), _matrix(table["vector"].chunk(0))
            results = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
            for uri in uris:
                block = Block.read(uri)
                dims = block.vectors.shape[1]
                fitted = np.pad(wanted, ((0, 0), (0, max(0, dims - wanted.shape[1]))))[:, :dims]
                for i, (own, query) in enumerate(zip(ids.tolist(), fitted)):
                    known, scores = results[i]
                    more, more_scores = block.search(query, own, k, int(scores[-1]) if len(scores) == k else None)
                    results[i] = best(np.append(known, more), np.append(scores, more_scores), k)
            sizes = [len(known) for known, _ in results]
            yield pa.RecordBatch.from_pydict({
                "query_id": pa.array(np.repeat(ids, sizes)), "rank": pa.array(np.concatenate([np.arange(1, n + 1) for n in sizes]).astype(np.int32)),
                "id": pa.array(np.concatenate([known for known, _ in results])), "score": pa.array(np.concatenate([scores for _, scores in results]))})

    queries = queries.where(usable).select(columns)
    return queries.repartition(1 + queries.count() // QUERIES_AT_ONCE).mapInArrow(found, "query_id long, rank int, id long, score long")
