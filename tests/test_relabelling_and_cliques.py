"""Maximal cliques, random relabellings and frequent join keys, against brute force and theory."""

import random
from itertools import combinations

import numpy as np
import pytest

from kestrel.operators import relational
from kestrel.operators.graph import cliques, relabel
from kestrel.plans import calls


def largest_by_brute_force(n, edges):
    joined = set(edges)
    sets = [set(c) for k in range(2, n + 1) for c in combinations(range(n), k) if all(p in joined for p in combinations(c, 2))]
    return {tuple(sorted(c)) for c in sets if not any(c < d for d in sets)}


@pytest.mark.parametrize("share", [0.4, 0.7])
def test_maximal_cliques_equal_brute_force(spark, share):
    rng = random.Random(3)
    edges = [e for e in combinations(range(11), 2) if rng.random() < share]
    found = cliques.maximal_cliques(spark.createDataFrame(edges, "a long, b long"), 2).collect()
    assert sorted(tuple(r.members) for r in found) == sorted(largest_by_brute_force(11, edges))
    assert all(r.size == len(r.members) for r in found)


def test_a_clique_of_thirty_is_one_row_and_no_edges_are_none(spark):
    edges = [*combinations(range(30), 2), (29, 30)]
    und = spark.createDataFrame(edges, "a long, b long")
    assert [r.members for r in cliques.maximal_cliques(und).collect()] == [list(range(30))]
    assert cliques.maximal_cliques(und.limit(0)).count() == 0


@pytest.mark.parametrize("total", [1, 5, 700])
def test_shuffled_places_are_orders(total):
    places = relabel.shuffled_places(np.arange(total), total, 40, seed=1)
    assert (np.sort(places, axis=0) == np.arange(total)[:, None]).all()
    if total == 700:
        assert abs(places[:350].mean() - 349.5) < 5 and len({tuple(p) for p in places.T}) == 40


def test_relabelled_edges_label_the_right_number(spark):
    # A ring: every vertex has two edge ends.
    ring = spark.createDataFrame([(k, (k + 1) % 100) for k in range(100)], "a long, b long")
    rows = relabel.relabelled_edges(ring, spark.range(100), 30, 200).collect()
    assert len(rows) == 200 and {r.ends for r in rows} == {60}
    assert np.mean([r.both for r in rows]) == pytest.approx(100 * 0.3 * 29 / 99, abs=0.6)


def test_churn_assortativity_against_chance(spark, data_dir):
    row = calls.assortativity_test(spark, data_dir).first()
    assert row.observed == pytest.approx(calls.assortativity(spark, data_dir).first()["churn_assortativity"])
    sd = calls.call_graph(spark, data_dir)[1].count() ** -0.5
    assert abs(row.null_lo + 1.96 * sd) <= 0.3 * sd and abs(row.null_hi - 1.96 * sd) <= 0.3 * sd
    assert 0 <= row.p_value <= 1


def test_frequent_keys_join_in_blocks(spark):
    rows = spark.createDataFrame([(0, k) for k in range(95)] + [(1, 5), (1, 6), (None, 7)], "k int, x int")
    got = relational.pairs_within(rows, rows.withColumnRenamed("x", "y"), "k", block=10)
    want = rows.join(rows.withColumnRenamed("x", "y"), on="k")
    assert got.count() == 95 * 95 + 4 and got.exceptAll(want).count() == 0
