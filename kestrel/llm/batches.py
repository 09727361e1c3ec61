"""Arrow batches of texts inside Spark tasks: bounded slices and word codes.

Python tasks get texts in Arrow batches.  These helpers cut a batch into slices of bounded
size, and turn words into 64-bit codes while hashing each distinct word of a slice only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20


@contextmanager
def short_batches(spark: SparkSession, rows: int = 2000):
    """Within the block, Python tasks get fewer rows at once: for long texts beside other large state."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def texts_of(column: pa.Array) -> pa.Array:
    """The text column with nulls as empty texts, copied out of its batch.

    Arrow's ``ascii_lower`` returns wrong bytes for a slice that does not start its array.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    return texts.take(pa.array(np.arange(len(texts))))


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of about ``size`` text bytes; a longer text is a slice of its own."""
    if batch.num_rows == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()  # workers outlive their task


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in order, dictionary-encoded, and each text's first word index (plus the end).

    Words are maximal runs of anything but ASCII white space; A-Z become a-z if ``lower``.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    kept = pc.not_equal(words, "")  # white space at either end leaves an empty word
    if pc.all(kept).as_py() is False:
        seen = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False))])
        words, bounds = words.filter(kept), seen[bounds]
    return words.dictionary_encode(), bounds


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word, and each text's first word index (plus the end)."""
    words, bounds = split_words(texts)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    return codes[words.indices.to_numpy()], bounds


def gram_codes(codes: np.ndarray, k: int) -> np.ndarray:
    """The code of the ``k`` words from each word on; the last ``k - 1`` entries have no full gram and are cut."""
    n = len(codes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = codes[:n].copy()
    for j in range(1, k):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += codes[j : j + n]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def within_text(bounds: np.ndarray, k: int) -> np.ndarray:
    """True for each gram start whose ``k`` words lie in one text."""
    n = max(0, int(bounds[-1]) - k + 1)
    ok = np.ones(n, bool)
    for end in np.unique(bounds[1:-1]):
        ok[max(0, end - k + 1) : end] = False
    return ok
