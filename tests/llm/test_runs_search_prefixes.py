"""Word runs, impact search and conversation prefixes against brute force, on small made-up rows."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import impact_search, jobs, prefix_tree, word_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words, least_words, least_repeats):
    """Every maximal stretch with its smallest period, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            if words[i] != words[i + period]:
                i += 1
                continue
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least_words, least_repeats * period):
                found.setdefault((start, i + period), period)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least_words, least_repeats", [(6, 4), (2, 2), (3, 3)])
def test_runs_equal_brute_force(least_words, least_repeats):
    rng = random.Random(least_words)
    for _ in range(300):
        texts = []
        for _ in range(rng.randrange(1, 5)):
            words = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(40))]
            cut, period = rng.randrange(len(words) + 1), rng.randrange(1, 6)
            texts.append(words[:cut] + (words[cut : cut + period] * 9)[: len(words) - cut])
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        start, end, period = word_runs.find_runs(np.array(sum(texts, []), np.int64), bounds, least_words, least_repeats)
        expected = [(int(b) + s, n, p) for b, t in zip(bounds, texts) for s, n, p in runs_of(t, least_words, least_repeats)]
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == expected


def test_many_words_sort_like_few():
    words = np.arange(200_000) % 90_000  # more than 16 bits
    order, common, _ = word_runs.sort_suffixes(words, np.zeros(len(words), np.int64))
    assert sorted(order.tolist()) == list(range(len(words)))
    assert common.max() == 110_000


def test_collapsed_texts(spark):
    long = " ".join(["ja", "nein"] * 15_000)
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "x  a b a b\ta b a b c", "A a A a A a", long, "a a a a a a", "word " * 3]
    rows = [(i, t, "runs", "collapsed") for i, t in enumerate(texts)] + [(4, texts[4], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    got = word_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = WORD.findall(texts[row.doc_id] or "")
        runs = [(0, 30_000, 2)] if row.doc_id == 7 else runs_of(words, 6, 4)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0


def check_search(vectors, rows, k):
    """Compare every query's result with a full sort."""
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found[r.query_id].append((r.id, r.score))
    usable = {i: v for i, v in vectors if i is not None and v is not None and None not in v}
    for own, query in usable.items():
        scores = [(i, sum(a * b for a, b in zip(query, v))) for i, v in usable.items() if i != own]
        assert found[own] == sorted(scores, key=lambda x: (-x[1], x[0]))[:k]


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    vectors = [(i, [round(rng.gauss(0, 9)) for _ in range(8)]) for i in range(400)]
    vectors += [(1000 + i, vectors[3][1]) for i in range(60)]  # one common vector
    vectors += [(2000, None), (2001, [1, None]), (None, [5] * 8), (2002, []), (2003, [3]), (2004, [0] * 8), (2005, [10**7] * 8)]
    table = spark.createDataFrame(vectors, "id long, vector array<long>")
    check_search(vectors, impact_search.top_scores(table, table, k=20).collect(), 20)
    monkeypatch.setattr(impact_search, "BLOCK_ROWS", 50)
    check_search(vectors, impact_search.top_scores(table.union(table.limit(100)), table, k=7).collect(), 7)
    few = table.where("id < 3")
    check_search(vectors[:3], impact_search.top_scores(few, few, k=20).collect(), 20)
    assert impact_search.top_scores(table.limit(0), table, k=3).count() == 0
    assert impact_search.top_scores(table, table.limit(0), k=3).count() == 0


def test_search_ends_early_only_on_proof():
    rng = np.random.default_rng(2)
    vectors = np.rint(rng.normal(0, 8, (3000, 64))).astype(np.int64)
    block = impact_search.Block.of(np.arange(3000), vectors)
    counts = []
    for i in range(40):
        ids, scores = block.search(vectors[i], i, 10, None)
        counts.append(len(ids))
        full = impact_search.best(np.delete(np.arange(3000), i), np.delete(vectors @ vectors[i], i), 10)
        assert [x.tolist() for x in impact_search.best(ids, scores, 10)] == [x.tolist() for x in full]
    assert np.mean(counts) < 2000


def test_search_reads_few_postings(monkeypatch):
    """Scoring promising vectors early gives a bar that ends the reading before half of the postings."""
    vectors = np.rint(np.random.default_rng(2).normal(0, 8, (20_000, 64))).astype(np.int64)
    block = impact_search.Block.of(np.arange(len(vectors)), vectors)
    read, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda places, *rest: read.append(len(places)) or count(places, *rest))
    for i in range(20):
        block.search(vectors[i], i, 10, None)
    assert sum(read) < 20 * vectors.size * 0.45


@pytest.mark.parametrize("scale", [1, 1_000, 100_003])
def test_scores_are_exact_at_any_size(scale):
    vectors = np.rint(np.random.default_rng(3).normal(0, 8, (500, 16))).astype(np.int64) * scale + 1
    block = impact_search.Block.of(np.arange(500), vectors)
    for query in vectors[:20]:
        assert block.scores(np.arange(500), query).tolist() == [sum(a * b for a, b in zip(v, query.tolist())) for v in vectors.tolist()]


def test_best_counts_copies_once():
    ids, scores = np.append(np.full(90, 7), np.arange(10, 40)), np.append(np.full(90, 50), np.arange(30) // 2)
    found = impact_search.best(ids, scores, 4)
    assert [x.tolist() for x in found] == [[7, 38, 39, 36], [50, 14, 14, 13]]
    assert [x.tolist() for x in impact_search.best(ids[:90], scores[:90], 4)] == [[7], [50]]


def test_embedding_job(spark, tmp_path):
    rows = [(i, [i / 64, -0.01, 1.0]) for i in range(45)] + [(60, [float("nan"), 0.0, 0.0]), (80, [float("inf"), 0.0, 0.0]), (100, None), (120, [None, 1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.nearest_vectors(spark, str(tmp_path)).collect()
    assert {r.query_id for r in got} == {0, 20, 40} and len(got) == 60
    assert [r.vec_id for r in got if r.query_id == 20] == list(range(44, 24, -1))
    assert [r.vec_id for r in got if r.query_id == 0] == list(range(1, 21))  # ties
    assert next(r.score for r in got if r.query_id == 20) == 20 * 44 + 1 + 64 * 64


def tree_of(convs):
    """Members of every beginning, and its children, leaves and saved words, by plain dictionaries."""
    members = defaultdict(list)
    for conv, turns in sorted(convs):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * (len(WORD.findall(node[-1][1])) if node else 0)
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n]) for n, m in members.items())


@pytest.mark.parametrize("shard_turns", [1 << 20, 7, 1])
def test_prefixes_equal_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
    rng = random.Random(4)
    # Made-up chat turns.
    said = [(r, t) for r in ("user", "assistant", "") for t in ("", "yes", "go on please", "what  is\nthis")]
    convs = [(i, [said[min(rng.randrange(12), rng.randrange(12))] for _ in range(rng.randrange(1, 6))]) for i in range(150)]
    convs += [(200 + i, convs[0][1]) for i in range(80)] + [(500, [said[1]] * 300)]
    rows = [(c, k or None, r or None, t or None, "path") for c, turns in convs for k, (r, t) in enumerate(turns)] + [(None, 1, "user", "x", "path")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    nodes = prefix_tree.prefix_nodes(prefix_tree.turn_paths(turns)).collect()
    assert len({bytes(r.key) for r in nodes}) == len(nodes)
    got = [(r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_words) for r in nodes]
    assert sorted(got) == tree_of(convs)


def test_conversations_without_turns(spark):
    paths = spark.createDataFrame([(7, []), (3, [])], "conv_id long, path array<struct<key: binary, words: long>>")
    (root,) = prefix_tree.prefix_nodes(paths).collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_children, root.n_leaves, root.saved_words) == (3, 0, None, 2, 0, 1, 0)
    assert prefix_tree.prefix_nodes(paths.limit(0)).count() == 0
    assert paths.select(F.hex(prefix_tree.end_key("path")).alias("k")).distinct().collect()[0].k == "00" * 16
