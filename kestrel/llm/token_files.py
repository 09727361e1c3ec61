"""Token-id files in patched frame-of-reference blocks.

A file holds the ids of many documents end to end, in blocks of 512.  A block stores its
smallest id once and the distances from it in a width that fits nine tenths of them; the
high bits of the others stand in an exception list behind it.  A footer indexes where each
block starts and how many ids each document has, so any document can be read alone.

    block     smallest id, width, number of exceptions, number of ids; whole bytes of the
              distances, then their remaining bits plane by plane; exception places and high bits
    footer    an Arrow stream with the documents, one with the block starts, their lengths
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import shared_files
from kestrel.llm.batches import SLICE_BYTES, slices, texts_of
from kestrel.llm.tokens import encoder, with_end
from kestrel.session import scratch_path

BLOCK = 512
HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2"), ("ids", "<u2")])
IDS_AT_ONCE = 1 << 20


def encode_blocks(ids: np.ndarray, percentile: float = 90.0) -> list[bytes]:
    """The blocks of an id sequence; only the last may be short."""
    count, blocks = len(ids), -(-len(ids) // BLOCK)
    if not blocks:
        return []
    table = np.pad(ids, (0, blocks * BLOCK - count), mode="edge").astype(np.uint32).reshape(blocks, BLOCK)
    least = table.min(axis=1)
    far = table - least[:, None]
    rank = min(BLOCK - 1, int(np.ceil(BLOCK * percentile / 100)) - 1)
    cut = np.partition(far, rank, axis=1)[:, rank]
    width = np.ceil(np.log2(cut.astype(np.float64) + 1)).astype(np.uint8)
    head = np.zeros(blocks, HEAD)
    head["least"], head["width"], head["ids"] = least, width, BLOCK
    head["ids"][-1] = count - (blocks - 1) * BLOCK
    out: list[bytes] = [b""] * blocks
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        part = far[rows]
        columns = [(part >> np.uint32(8 * b)).astype(np.uint8) for b in range(w // 8)]
        columns += [np.packbits((part >> np.uint32(b) & np.uint32(1)).astype(np.uint8), axis=1) for b in range(w - w % 8, w)]
        packed = np.concatenate(columns, axis=1) if columns else np.zeros((len(rows), 0), np.uint8)
        high = part.astype(np.uint64) >> np.uint64(w)
        row, place = np.nonzero(high)
        high, ends = high[row, place].astype("<u4"), np.searchsorted(row, np.arange(len(rows) + 1))
        head["exceptions"][rows] = np.diff(ends)
        place = place.astype("<u2")
        for k, r in enumerate(rows.tolist()):
            a, b = ends[k], ends[k + 1]
            out[r] = b"".join((head[r].tobytes(), packed[k].tobytes(), place[a:b].tobytes(), high[a:b].tobytes()))
    return out


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks; ``starts`` are their places in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    head = raw[starts[:, None] + np.arange(HEAD.itemsize)].copy().view(HEAD)[:, 0]
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(head["width"]).tolist():
        rows = np.flatnonzero(head["width"] == w)
        size = w // 8 * BLOCK + w % 8 * BLOCK // 8
        at = starts[rows] + HEAD.itemsize
        packed = raw[at[:, None] + np.arange(size)]
        far = np.zeros((len(rows), BLOCK), np.uint32)
        for b in range(w // 8):
            far |= packed[:, b * BLOCK : (b + 1) * BLOCK].astype(np.uint32) << np.uint32(8 * b)
        for k, b in enumerate(range(w - w % 8, w)):
            plane = packed[:, w // 8 * BLOCK + k * BLOCK // 8 :][:, : BLOCK // 8]
            far |= np.unpackbits(plane, axis=1).astype(np.uint32) << np.uint32(b)
        n = head["exceptions"][rows].astype(np.int64)
        row = np.repeat(np.arange(len(rows)), n)
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        base = at[row] + size
        place = raw[(base + 2 * k)[:, None] + np.arange(2)].copy().view("<u2")[:, 0]
        high = raw[(base + 2 * n[row] + 4 * k)[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
        far[row, place] |= high.astype(np.uint32) << np.uint32(w)
        out[rows] = far + head["least"][rows, None]
    return out.reshape(-1)[: (len(starts) - 1) * BLOCK + int(head["ids"][-1])]


class TokenFileWriter:
    """Writes one file: documents in order, blocks as soon as they are full."""

    def __init__(self, uri: str):
        self.out = shared_files.write_stream(uri)
        self.rest, self.place, self.ids = np.zeros(0, np.uint32), 0, 0
        self.starts: list[int] = []
        self.documents: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        self.documents.append(pa.record_batch({"doc_id": doc_ids, "n_tokens": pa.array(np.diff(bounds))}))
        self.ids += len(ids)
        ids = np.concatenate([self.rest, ids])
        full = len(ids) // BLOCK * BLOCK
        self._write(encode_blocks(ids[:full]))
        self.rest = ids[full:]

    def _write(self, blocks: list[bytes]) -> None:
        for block in blocks:
            self.starts.append(self.place)
            self.place += len(block)
        self.out.write(b"".join(blocks))

    def close(self) -> None:
        self._write(encode_blocks(self.rest))
        footer = [_stream(self.documents), _stream([pa.record_batch({"start": pa.array([*self.starts, self.place], pa.int64())})])]
        for part in footer:
            self.out.write(part)
        self.out.write(struct.pack("<QQ", *map(len, footer)))
        self.out.close()


def _stream(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def read_file(uri: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token ids and bounds of consecutive documents, about a million ids at a time."""
    with shared_files.read_at(uri) as file:
        end = file.size()
        sizes = struct.unpack("<QQ", file.read_at(16, end - 16))
        foot = file.read_at(sum(sizes), end - 16 - sum(sizes))
        documents = pa.ipc.open_stream(foot[: sizes[0]]).read_all().combine_chunks()
        starts = pa.ipc.open_stream(foot[sizes[0] :]).read_all()["start"].to_numpy()
        bounds = np.concatenate([[0], np.cumsum(documents["n_tokens"].to_numpy())]).astype(np.int64)
        first = 0
        while first < documents.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + IDS_AT_ONCE, side="right")) - 1)
            a, b = bounds[first], bounds[last]
            ids = np.zeros(0, np.uint32)
            if b > a:
                low, high = a // BLOCK, -(-b // BLOCK)
                ids = decode_blocks(file.read_at(starts[high] - starts[low], starts[low]), starts[low:high] - starts[low])
                ids = ids[a - low * BLOCK : b - low * BLOCK]
            yield documents["doc_id"].slice(first, last - first).combine_chunks(), ids, bounds[first : last + 1] - a
            first = last


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode every whole text and write the ids in ascending ``doc_id`` order; one row per file.

    Columns: file, start (ids in all files before it), n_tokens, n_documents.  A null text is
    empty; null ids come first; rows with one id stand in the order of their texts' hashes.
    An empty table gives no file.  The driver sees one row per file, never ids.
    """

    def write(batches):
        out = None
        n = 0
        for batch in batches:
            for part in slices(batch, size=2 * SLICE_BYTES):
                if out is None:
                    uri = shared_files.new_file(folder, ".ids")
                    out = TokenFileWriter(uri)
                out.add(part["doc_id"], *with_end(*encoder(tokenizer).encode(texts_of(part["text"])), end_id))
                n += part.num_rows
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [uri], "n_tokens": [out.ids], "n_documents": [n]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    files = sorted(ordered.mapInArrow(write, "part long, file string, n_tokens long, n_documents long").collect())
    rows, start = [], 0
    for f in files:
        rows.append((f.file, start, f.n_tokens, f.n_documents))
        start += f.n_tokens
    return docs.sparkSession.createDataFrame(rows, "file string, start long, n_tokens long, n_documents long")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers.  One task reads one file.
    """

    def read(batches):
        for batch in batches:
            for uri, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                for doc_ids, ids, bounds in read_file(uri):
                    data = ids.astype("<u4").tobytes()
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": doc_ids, "start": pa.array(start + bounds[:-1]), "n_tokens": pa.array(np.diff(bounds)),
                        "ids": pa.array([data[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary())})
                    start += int(bounds[-1])

    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_store(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write token files into the session's shared folder and read every document back from them."""
    return read_token_files(write_token_files(docs, tokenizer, end_id, scratch_path(docs.sparkSession, "token-files")))
