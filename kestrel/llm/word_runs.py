"""Stretches of a text that repeat a few words over and over.

The words of many texts form one string in which equal words of different texts differ, so no
match leaves its text.  Its suffixes are sorted by doubling, and the array of common prefix
lengths gives every group of suffixes that share a longest prefix of some length d.  Within such a
group two suffixes d words apart mean that a square of period d ends where the repetition ends.
Only the smaller side of each split of a group is looked at, which keeps the work to n log n.
Turning a square to the left finds the start of its run; the squares of one run are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import slices, split_words, texts_of

LEAST_WORDS = 6
LEAST_REPEATS = 4
# Suffixes looked at together.
PIECE = 1 << 22


def sort_suffixes(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Suffix array of numbered words, its common prefix lengths, and the ranks by the first 1, 2, 4, ... words.

    ``texts`` numbers the text of each word, ascending.  The last ranks are those of whole
    suffixes.  Every rank array has one entry more, for the end of the string.
    """
    n = len(words)
    order = np.argsort((words & 0xFFFF).astype(np.uint16), kind="stable")
    if n and words.max() > 0xFFFF:
        order = order[np.argsort((words >> 16)[order], kind="stable")]
    place = np.arange(n)
    # Places come in ascending order within a word, so those of one text stand together.
    fresh = np.ones(n, bool)
    fresh[1:] = (words[order[1:]] != words[order[:-1]]) | (texts[order[1:]] != texts[order[:-1]])
    split = np.zeros(n, np.int8)  # doublings after which a suffix differs from the one before it
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, place, 0))
    ranks, step, open_ = [rank], 1, place
    while True:
        alone = fresh & np.append(fresh[1:], True)
        open_, fresh = open_[~alone], fresh[~alone]
        if not len(open_):
            break
        at = order[open_]
        key = rank[at].astype(np.int64) << 32 | (rank[at + step] + 1)
        by = np.argsort(key, kind="stable")
        key = key[by]
        order[open_] = at[by]
        parted = np.ones(len(open_), bool)
        parted[1:] = key[1:] != key[:-1]
        split[open_[parted & ~fresh]] = len(ranks)
        fresh = parted
        rank = rank.copy()
        rank[order[open_]] = np.maximum.accumulate(np.where(fresh, open_, 0))
        ranks.append(rank)
        step *= 2
    common = np.where(split > 0, 1 << np.maximum(split.astype(np.int64) - 1, 0), 0)
    for level in range(len(ranks) - 2, -1, -1):
        k = np.flatnonzero(split > level + 1)
        same = ranks[level][order[k] + common[k]] == ranks[level][order[k - 1] + common[k]]
        common[k[same]] += 1 << level
    return order, common, ranks


def nearest_smaller(values: np.ndarray, of: np.ndarray, equal: bool) -> np.ndarray:
    """Place of the last value before each place ``of`` that is smaller (or equal); the first value must be the least of all."""
    before = np.arange(-1, len(values) - 1)
    while len(of):
        candidate = before[of]
        passed = values[candidate] > values[of] if equal else values[candidate] >= values[of]
        of, candidate = of[passed], candidate[passed]
        before[of] = before[candidate]
    return before


def find_runs(words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in several texts, by start and period.

    A run is a stretch that no neighbouring word extends in its period, of ``least_words`` words
    and ``least_repeats`` periods (2 at least) or more.  ``bounds`` are the texts' first words
    (plus the end); places count from the first text's start.
    """
    n, none = len(words), np.zeros(0, np.int64)
    sizes = np.diff(bounds)
    if n < 2:
        return none, none, none
    order, common, ranks = sort_suffixes(words, np.repeat(np.arange(len(sizes)), sizes))
    text_words = np.repeat(sizes, sizes)
    # Splits of groups: a left part from the group's start, a right part up to the next split.
    k = np.flatnonzero(common)
    k = k[common[k] * least_repeats <= text_words[order[k]]]
    padded = np.append(common, 0)
    left = nearest_smaller(padded, k, equal=False)[k]
    right = n - nearest_smaller(padded[::-1].copy(), n - k, equal=True)[n - k]
    use_left = k - left <= right - k
    size = np.minimum(k - left, right - k)
    begin = np.where(use_left, left, k)
    low, high = np.where(use_left, k, left), np.where(use_left, right, k)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    done = np.concatenate([[0], np.cumsum(size)])
    a = 0
    while a < len(k):
        b = max(a + 1, int(np.searchsorted(done, done[a] + PIECE, side="right")) - 1)
        split = np.repeat(np.arange(a, b), size[a:b])
        at = order[begin[split] + np.arange(done[a], done[b]) - done[split]]
        period = common[k[split]]
        for other in (at + period, at - period):
            inside = (other >= 0) & (other < n)
            rank = np.where(inside, ranks[-1][np.where(inside, other, 0)], -1)
            hit = (rank >= low[split]) & (rank < high[split])
            found.append((np.minimum(at, other)[hit], period[hit]))
        a = b
    start, period = (np.concatenate(x) for x in zip(*found)) if found else (none, none)
    end = start + 2 * period
    for level in range(len(ranks) - 2, -1, -1):
        earlier = start - (1 << level)
        ok = earlier >= 0
        same = ok & (ranks[level][np.where(ok, earlier, 0)] == ranks[level][np.where(ok, earlier + period, 1)])
        start = np.where(same, earlier, start)
    long = end - start >= np.maximum(least_words, least_repeats * period)
    start, end, period = start[long], end[long], period[long]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    # The squares of one run agree in both ends; multiples of its period go.
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[first], end[first], period[first]
    by = np.lexsort((period, start))
    return start[by], end[by], period[by]


def _with_runs(part: pa.RecordBatch, least_words: int, least_repeats: int) -> pa.RecordBatch:
    words, bounds = split_words(texts_of(part["text"]), lower=False)
    start, end, period = find_runs(words.indices.to_numpy().astype(np.int64), bounds, least_words, least_repeats)
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    kept = np.cumsum(repeated)[:-1] == 0
    text = np.searchsorted(bounds, start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - bounds[text], end - start, period)], ["start", "length", "period"])
    text_ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
    left = np.concatenate([[0], np.cumsum(kept)])[bounds]
    lists = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(kept)).cast(pa.string()))
    return pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "runs": pa.ListArray.from_arrays(pa.array(text_ends), runs),
                                       "collapsed": pc.binary_join(lists, " ")})


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Runs of every text and the text with one period left of each: doc_id, runs, collapsed.

    ``runs`` holds start, length and period in words, by start and then period.  Words are what
    stands between ASCII white space, compared as written; ``collapsed`` joins those that are kept
    by one space.  Null and empty texts have no run and collapse to an empty text.  Each input row
    gives one row, repeated rows too; further columns are left out.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _with_runs(part, least_words, least_repeats)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(found, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
