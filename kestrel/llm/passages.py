"""Passages that occur in several documents, also with small edits.

Seeds are runs of five words.  Of every twelve neighbouring runs a text keeps the one with the
smallest hash, so 16 shared words in a row always share a seed.  Every seed belongs to the first
document that has it, and later ones are matched with that document: a passage in n documents
gives n - 1 matches, not a match for each pair.  Where neighbouring seeds lead to different
documents, each may hold only a part of a passage; there, runs of two, four and six seeds are
matched as well, each with the first document that has the whole run.  Matches of two documents
are chained in order with a cost for gaps, and a chain becomes a passage if aligning the words
between its seeds leaves enough of them equal.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.batches import gram_codes, slices, texts_of, within_text, word_codes
from kestrel.llm.columns import free_name
from kestrel.session import scratch_path, short_lived_shuffles

SEED_WORDS = 5
WINDOW_SEEDS = 12
LEAST_WORDS = 50
LEAST_SIMILARITY = 0.8
GAP_COST = 0.05
# Words between two seeds of one chain at most; more would not leave a passage similar enough.
LONGEST_GAP = 40
# Words beyond both ends of a chain that are aligned, and that are looked at for equal words before.
MARGIN = 24
REACH = LEAST_WORDS + MARGIN
# Added to a seed's hash for each time it has come before in one stretch of repeats.
REPEAT_STEP = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def seeds_of(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes of several texts and the places where they start."""
    grams = gram_codes(codes, SEED_WORDS)
    if not len(grams):
        return grams, np.zeros(0, np.int64)
    inside = within_text(bounds, SEED_WORDS)
    worst = np.uint64(0xFFFFFFFFFFFFFFFF)
    ranked = np.where(inside, grams, worst)
    window = min(WINDOW_SEEDS, len(ranked))
    views = np.lib.stride_tricks.sliding_window_view(ranked, window)
    chosen = np.zeros(len(ranked), bool)
    for at in range(0, len(views), 1 << 18):
        part = views[at : at + (1 << 18)]
        chosen[np.arange(at, at + len(part)) + part.argmin(axis=1)] = True
    place = np.flatnonzero(chosen & inside)
    return grams[place] + REPEAT_STEP * _repeats(grams[place], place, bounds), place


def _repeats(grams: np.ndarray, place: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each seed has come before in its text without a break of ``LEAST_WORDS``.

    The n-th seed of a word or line repeated over and over thus meets the n-th one elsewhere, so
    such stretches rise in both texts like any other.
    """
    order = np.argsort(grams, kind="stable")
    text = np.searchsorted(bounds, place, side="right")[order]
    goes_on = np.concatenate([[False], (np.diff(grams[order]) == 0) & (np.diff(text) == 0) & (np.diff(place[order]) < LEAST_WORDS)])[: len(order)]
    at = np.arange(len(order))
    out = np.zeros(len(order), np.uint64)
    out[order] = at - np.maximum.accumulate(np.where(goes_on, 0, at))
    return out


def _scan(docs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Word codes of every document (16 bits a word) and its seeds, both as written tables."""
    schema = "doc_id long, codes binary, seeds array<long>, places array<int>"

    def scanned(batches):
        for batch in batches:
            for part in slices(batch):
                codes, bounds = word_codes(texts_of(part["text"]))
                grams, place = seeds_of(codes, bounds)
                ends = np.searchsorted(place, bounds)
                short = (codes >> np.uint64(48)).astype("<u2").tobytes()
                own = place - np.repeat(bounds[:-1], np.diff(ends))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, t)) for v, t in ((grams.view(np.int64), pa.int64()), (own, pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([short[2 * a : 2 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary()), *lists], ["doc_id", "codes", "seeds", "places"])

    spark = docs.sparkSession
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL").mapInArrow(scanned, schema).write.parquet(path)
    table = spark.read.parquet(path)
    seeds = table.select("doc_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("doc_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    return table.select("doc_id", "codes"), seeds


def with_first(seeds: DataFrame) -> DataFrame:
    """The seeds that several documents have, each with its place in the first of them."""
    spread = seeds.groupBy("seed").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")).where("last > source_id").drop("last")
    shared = seeds.join(spread, on="seed")
    first = shared.where("doc_id = source_id").groupBy("seed").agg(F.min("place").alias("source_place"))
    return shared.join(first, on="seed")


def seed_runs(shared: DataFrame) -> DataFrame:
    """Runs of two, four and six seeds around each break, as seeds at the place of the last one before it.

    A break is where two neighbouring seeds don't follow each other in one first document.  That
    depends on the seeds alone, so every document with the same words has the same runs.
    """
    near = Window.partitionBy("doc_id").orderBy("place", "seed")
    seed = {k: F.lead("seed", k).over(near) for k in range(-2, 4)}
    step = F.lead("source_place").over(near) - F.col("source_place")
    follows = (F.lead("source_id").over(near) == F.col("source_id")) & step.between(1, LONGEST_GAP)
    close = F.lead("place").over(near) - F.col("place") <= LONGEST_GAP
    runs = [F.when(seed[1 - half].isNotNull() & seed[half].isNotNull(), F.xxhash64(*[seed[k] for k in range(1 - half, half + 1)])) for half in (1, 2, 3)]
    marked = shared.select("doc_id", "place", (close & ~follows).alias("breaks"), F.array(*runs).alias("runs"))
    return marked.where("breaks").select("doc_id", "place", F.explode("runs").alias("seed")).where("seed IS NOT NULL")


def matches(seeds: DataFrame) -> DataFrame:
    """Later occurrences of seeds and runs of seeds, with their place in the first document that has them."""
    path = scratch_path(seeds.sparkSession, "passage-shared")
    with short_lived_shuffles(seeds.sparkSession):
        with_first(seeds).write.parquet(path)
    shared = seeds.sparkSession.read.parquet(path)
    both = shared.select("doc_id", "source_id", "place", "source_place").unionByName(
        with_first(seed_runs(shared)).select("doc_id", "source_id", "place", "source_place"))
    return both.where("doc_id > source_id")


def merged(found: DataFrame) -> DataFrame:
    """Join overlapping passages of two documents that keep to the same distance between both texts."""
    pair = Window.partitionBy("doc_id", "source_id").orderBy("start", "end", "source_start")
    shift = F.col("start") - F.col("source_start")
    goes_on = (F.col("start") < F.max("end").over(pair.rowsBetween(Window.unboundedPreceding, -1))) & (F.abs(shift - F.lag(shift).over(pair)) <= MARGIN)
    size = F.col("end") - F.col("start")
    groups = found.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_group", F.sum("_new").over(pair)).groupBy("doc_id", "source_id", "_group").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("source_start").alias("source_start"), F.max("source_end").alias("source_end"),
        (F.sum(F.col("similarity") * size) / F.sum(size)).alias("similarity"))
    return groups.select("doc_id", "start", "end", "source_id", "source_start", "source_end", "similarity")


def chains(place: np.ndarray, source: np.ndarray) -> list[np.ndarray]:
    """Split matches, sorted by place, into chains that rise in both texts; each is a list of match numbers.

    A match extends the best earlier chain that ends before it in both texts.  The best one is
    the largest prefix maximum of a Fenwick tree over source places, where every chain is kept
    with its score and the gap cost up to its end.
    """
    ranks = np.unique(source, return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(place) + 2)
    before = np.full(len(place), -1)
    score = np.zeros(len(place))
    done = 0
    for k in range(len(place)):
        while place[done] < place[k]:  # matches at one place don't follow each other
            entry, r = (score[done] + GAP_COST * (place[done] + source[done]), done), ranks[done]
            while r < len(tree):
                if tree[r] < entry:
                    tree[r] = entry
                r += r & -r
            done += 1
        best, r = (-np.inf, -1), ranks[k] - 1
        while r > 0:
            if best < tree[r]:
                best = tree[r]
            r -= r & -r
        gain = best[0] - GAP_COST * (place[k] + source[k])
        score[k] = SEED_WORDS + max(0.0, gain)
        j = best[1]
        if gain > 0 and place[k] - place[j] <= LONGEST_GAP and source[k] - source[j] <= LONGEST_GAP:
            before[k] = j
    used = np.zeros(len(place), bool)
    out = []
    for k in np.argsort(-score, kind="stable").tolist():
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(k)
            k = before[k]
        if chain:
            out.append(np.array(chain[::-1]))
    return out


def common_words(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal words in the longest common subsequence of two short word lists."""
    if len(a) == len(b) and (same := a == b).all():
        return np.flatnonzero(same), np.flatnonzero(same)
    table = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i in range(len(a)):
        table[i + 1, 1:] = np.maximum.accumulate(np.maximum(table[i, 1:], table[i, :-1] + (b == a[i])))
    i, j, x, y = len(a), len(b), [], []
    while i and j:
        if a[i - 1] == b[j - 1] and table[i, j] == table[i - 1, j - 1] + 1:
            i, j = i - 1, j - 1
            x.append(i)
            y.append(j)
        elif table[i - 1, j] >= table[i, j - 1]:
            i -= 1
        else:
            j -= 1
    return np.array(x[::-1], int), np.array(y[::-1], int)


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal words at the start of two word lists."""
    n = min(len(a), len(b))
    other = np.flatnonzero(a[:n] != b[:n])
    return int(other[0]) if len(other) else n


def align(words: np.ndarray, source: np.ndarray, places: np.ndarray, source_places: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """The passages along a chain of seeds of two word lists: start and end in both, and the share of equal words.

    The outer seeds first grow by the equal words next to them, since words there may have their
    seeds in another document.  The words between seeds, and up to ``MARGIN`` words beyond the
    outer ones, are aligned by their longest common subsequence; stretches where most words agree
    are then cut out of it, and those long and similar enough are passages.
    """
    back = equal_words(words[: places[0]][::-1], source[: source_places[0]][::-1])
    ahead = equal_words(words[places[-1] + SEED_WORDS :], source[source_places[-1] + SEED_WORDS :])
    runs = [[p, s, SEED_WORDS] for p, s in zip(places.tolist(), source_places.tolist())]
    runs[0] = [runs[0][0] - back, runs[0][1] - back, runs[0][2] + back]
    runs[-1][2] += ahead
    x, y = [], []
    at, source_at = max(0, runs[0][0] - MARGIN), max(0, runs[0][1] - MARGIN)
    end, source_end = runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]
    outside = ((words[at : runs[0][0]], source[source_at : runs[0][1]]), (words[end : end + MARGIN], source[source_end : source_end + MARGIN]))
    possible = end - runs[0][0] + sum(int((a[:, None] == b).any(axis=1).sum()) for a, b in outside)
    if possible < LEAST_WORDS * LEAST_SIMILARITY:
        return []
    for p, s, size in runs:
        known = max(0, at - p, source_at - s)  # a seed may overlap the one before it
        if known >= size:
            continue
        p, s, size = p + known, s + known, size - known
        i, j = common_words(words[at:p], source[source_at:s])
        x += [at + i, np.arange(p, p + size)]
        y += [source_at + j, np.arange(s, s + size)]
        at, source_at = p + size, s + size
    i, j = common_words(words[at : at + MARGIN], source[source_at : source_at + MARGIN])
    x.append(at + i)
    y.append(source_at + j)
    x, y = np.concatenate(x), np.concatenate(y)
    out, rest = [], [(0, len(x))]
    while rest:
        low, high = rest.pop()
        if high - low < LEAST_WORDS * LEAST_SIMILARITY:
            continue
        first, last = best_stretch(x[low:high], y[low:high])
        first, last = low + first, low + last
        rest += [(low, first), (last + 1, high)]
        size = max(x[last] - x[first], y[last] - y[first]) + 1
        similarity = (last + 1 - first) / size
        if x[last] + 1 - x[first] >= LEAST_WORDS and similarity >= LEAST_SIMILARITY:
            out.append((int(x[first]), int(x[last]) + 1, int(y[first]), int(y[last]) + 1, float(similarity)))
    return sorted(out)


def best_stretch(x: np.ndarray, y: np.ndarray) -> tuple[int, int]:
    """First and last of the equal words with the largest surplus over four times the unequal ones between them."""
    gain = np.ones(len(x))
    gain[1:] -= 4 * (np.maximum(np.diff(x), np.diff(y)) - 1)
    total = np.concatenate([[0], np.cumsum(gain)])
    base = np.append(total[0], total[1:-1] + gain[1:] - 1)  # a stretch pays for no gap before its start
    last = int((total[1:] - np.minimum.accumulate(base)).argmax())
    return int(base[: last + 1].argmin()), last


def _chained(batches):
    """Matches sorted by document and source, chained; a group may reach over several batches."""
    names = ["doc_id", "source_id", "place", "source_place"]
    rest = None

    def passages(table: np.ndarray):
        if not len(table):
            return
        table = table[np.append(True, (np.diff(table, axis=0) != 0).any(axis=1))]  # a seed and its runs can give one match
        cuts = np.flatnonzero((np.diff(table[:, :2], axis=0) != 0).any(axis=1)) + 1
        rows = []
        for part in np.split(table, cuts):
            for chain in chains(part[:, 2], part[:, 3]):
                x, y = part[chain, 2], part[chain, 3]
                rows.append((part[0, 0], part[0, 1], x[0], x[-1], y[0], y[-1], x - x[0], y - y[0]))
        types = [pa.int64()] * 6 + [pa.list_(pa.int32())] * 2
        columns = ["doc_id", "source_id", "first", "last", "source_first", "source_last", "places", "source_places"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    for batch in batches:
        table = np.stack([batch[c].to_numpy().astype(np.int64) for c in names], axis=1)
        table = table if rest is None else np.concatenate([rest, table])
        if not len(table):
            continue
        whole = np.flatnonzero((table[:, :2] != table[-1, :2]).any(axis=1))
        cut = int(whole[-1]) + 1 if len(whole) else 0
        yield from passages(table[:cut])
        rest = table[cut:]
    if rest is not None:
        yield from passages(rest)


def _aligned(batches):
    names = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "similarity"]
    types = [pa.int64()] * 6 + [pa.float64()]
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            words, source = np.frombuffer(r["codes"], "<u2"), np.frombuffer(r["source_codes"], "<u2")
            x, y = (np.array(r[c]) + r[f] - r[low] for c, f, low in (("places", "first", "low"), ("source_places", "source_first", "source_low")))
            for start, end, source_start, source_end, similarity in align(words, source, x, y):
                rows.append((r["doc_id"], start + r["low"], end + r["low"], r["source_id"], source_start + r["source_low"], source_end + r["source_low"], similarity))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, with at least four fifths of the words equal.

    One row per passage and earlier document: doc_id, start, end, source_id, source_start,
    source_end (words from 0, end exclusive) and similarity.  Documents are ordered by doc_id; those without one, and
    rows that repeat an id with its text, match nothing of their own id.  Null texts have no passages.
    A word or line repeated over and over is shared as far as the earlier document repeats it.
    """
    codes, seeds = _scan(docs, scratch_path(docs.sparkSession, "passage-seeds"))
    schema = "doc_id long, source_id long, first long, last long, source_first long, source_last long, places array<int>, source_places array<int>"
    chained = matches(seeds).repartition("doc_id", "source_id").sortWithinPartitions("doc_id", "source_id", "place", "source_place").mapInArrow(_chained, schema)
    # Written, so the seeds' shuffle files are gone before word codes are moved.
    path = scratch_path(docs.sparkSession, "passage-chains")
    with short_lived_shuffles(docs.sparkSession):
        chained.write.parquet(path)
    low = docs.sparkSession.read.parquet(path).withColumn("low", F.greatest(F.col("first") - REACH, F.lit(0))).withColumn(
        "source_low", F.greatest(F.col("source_first") - REACH, F.lit(0)))

    def cut(column: str, start: str, last: str):
        return F.substring(column, (2 * F.col(start) + 1).cast("int"), (2 * (F.col(last) - F.col(start) + SEED_WORDS + REACH)).cast("int"))

    own = low.join(codes, on="doc_id").withColumn("codes", cut("codes", "low", "last"))
    source = codes.select(F.col("doc_id").alias("source_id"), F.col("codes").alias("source_codes"))
    both = own.join(source, on="source_id").withColumn("source_codes", cut("source_codes", "source_low", "source_last"))
    return merged(both.mapInArrow(_aligned, "doc_id long, start long, end long, source_id long, source_start long, source_end long, similarity double"))


def without_passages(docs: DataFrame, passages: DataFrame, text: str = "text", size: str = "n_chars") -> DataFrame:
    """The documents without the words of their ``passages`` (doc_id, start, end); ``size`` is counted anew where words go.

    The earliest document of a passage has none and keeps it.  A document that is nothing but repeats stays with an empty text.
    Rows that share a doc_id stay whole, as a passage can't tell them apart.
    """
    found = free_name("spans", docs.columns)
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(found)).join(shared, on="doc_id", how="left_anti")

    @F.udf("string", useArrow=True)
    def rest(value: str | None, spans: list | None) -> str | None:
        if value is None or not spans:
            return value
        words = [m.span() for m in WORD.finditer(value)]
        out, at = [], 0
        for span in spans:
            start, end = span["start"], span["end"]
            out.append(value[at : max(at, words[start][0])])
            at = max(at, words[end][0] if end < len(words) else len(value))
        return "".join([*out, value[at:]])

    marked = docs.join(spans, on="doc_id", how="left").withColumn(text, rest(text, found))
    length = F.when(F.col(found).isNull(), F.col(size)).otherwise(F.length(text)).cast(docs.schema[size].dataType)
    return marked.withColumn(size, length).select(*docs.columns)
