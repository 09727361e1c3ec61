"""Jobs without an exact SQL statement, checked against brute force or their defining laws."""

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.operators import relational
from kestrel.operators.graph import structure
from kestrel.plans import calls, copurchase, flights
from tests.conftest import data_root


def brute_triads(n, edges):
    adj = set(edges)
    counts = {}
    for x, y, z in itertools.combinations(range(n), 3):
        def link(p, q):
            return (p, q) in adj, (q, p) in adj
        dy = [link(x, y), link(x, z), link(y, z)]
        m = sum(1 for a, b in dy if a and b)
        a = sum(1 for a_, b_ in dy if a_ != b_)
        counts.setdefault((m, a), 0)
        counts[(m, a)] += 1
    return counts


def test_triad_census_against_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 12
    edges = sorted({(int(a), int(b)) for a, b in rng.integers(0, n, size=(40, 2)) if a != b})
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    got = {r["triad_type"]: int(r["count"]) for r in structure.triad_census(e, v).collect()}
    assert sum(got.values()) == n * (n - 1) * (n - 2) // 6
    brute = brute_triads(n, edges)
    # Compare the mutual/asymmetric/null profile (the first digits of the type codes).
    prof = {}
    for t, c in got.items():
        key = (int(t[0]), int(t[1]))
        prof[key] = prof.get(key, 0) + c
    assert {k: v_ for k, v_ in prof.items() if v_} == brute


def test_lag_within_key_matches_pandas_with_hot_key(spark):
    rows = []
    rng = np.random.default_rng(1)
    for i in range(600):
        key = 1 if i % 3 else int(rng.integers(2, 9))  # key 1 holds two thirds of the rows
        rows.append((key, int(rng.integers(0, 10**6)), i, float(i)))
    rows.append((5, None, 9999, None))  # an odd row: NULL order value
    df = spark.createDataFrame(rows, "k long, t long, id long, x double")
    got = relational.lag_within_key(df, "k", ["t", "id"], ["x"], F.coalesce(F.floor(F.col("t") / 100000), F.lit(-1)))
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "x"]).sort_values(["k", "t", "id"], na_position="first")
    pdf["prev"] = pdf.groupby("k")["x"].shift(1)
    exp = dict(zip(pdf["id"], pdf["prev"]))
    for r in got.collect():
        e = exp[r["id"]]
        assert (r["prev_x"] is None and (e is None or math.isnan(e))) or r["prev_x"] == e


def test_ks_statistic_against_brute_force(spark, data_dir):
    got = flights.ks_test(spark, data_dir).first()
    x = flights.current_flights(spark, data_dir).where("dep_delay is not null").select("dep_delay").toPandas()["dep_delay"].to_numpy(float)
    mu, sd = x.mean(), x.std()
    xs = np.sort(np.unique(x))
    n = len(x)
    cdf = np.array([0.5 * (1 + math.erf((v - mu) / (sd * math.sqrt(2)))) for v in xs])
    hi = np.searchsorted(np.sort(x), xs, side="right") / n
    lo = np.searchsorted(np.sort(x), xs, side="left") / n
    assert got["n"] == n
    assert got["d_statistic"] == pytest.approx(max(np.abs(hi - cdf).max(), np.abs(lo - cdf).max()), abs=1e-6)


def test_bootstrap_interval_near_normal_theory(spark, data_dir):
    out = flights.bootstrap_ci(spark, data_dir).toPandas()
    cur = flights.current_flights(spark, data_dir).where("arr_delay is not null").toPandas()
    for _, r in out.iterrows():
        x = cur.loc[cur.carrier == r.carrier, "arr_delay"].to_numpy(float)
        se = x.std(ddof=1) / math.sqrt(len(x))
        assert r["mean"] == pytest.approx(x.mean())
        assert abs(r["lo"] - (x.mean() - 1.96 * se)) <= 0.3 * se
        assert abs(r["hi"] - (x.mean() + 1.96 * se)) <= 0.3 * se


def test_permutation_interval_near_normal_theory(spark, data_dir):
    r = flights.permutation_test(spark, data_dir).first()
    x = flights.current_flights(spark, data_dir).where("dep_delay is not null").select("dep_delay").toPandas()["dep_delay"].to_numpy(float)
    se = x.std() * math.sqrt(1 / r["n1"] + 1 / r["n2"])
    assert abs(r["null_lo"] + 1.96 * se) <= 0.3 * se and abs(r["null_hi"] - 1.96 * se) <= 0.3 * se


def test_sample_is_reproducible_and_sized(spark, data_dir):
    a = flights.sample(spark, data_dir, seed=7)
    b = flights.sample(spark, data_dir, seed=7)
    n = flights.distinct_rows(spark, data_dir).count()
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    assert abs(a.count() - 0.01 * n) <= 5 * math.sqrt(0.01 * 0.99 * n)
    assert flights.sample(spark, data_dir, seed=8).exceptAll(a).count() > 0


def test_personalized_pagerank_sums_to_one(spark, data_dir):
    pr = calls.personalized_pagerank(spark, data_dir)
    assert pr.agg(F.sum("pagerank")).first()[0] == pytest.approx(1.0, abs=1e-8)


def test_component_and_degree_invariants(spark, data_dir):
    comp = copurchase.components_job(spark, data_dir).toPandas()
    assert (comp.groupby("component").size() == comp.groupby("component")["size"].first()).all()
    assert (comp["component"] <= comp["product_id"]).all()


def test_merge_loads_keeps_rows_of_any_delivery(spark, data_dir, tmp_path):
    feed = flights.raw_feed(spark, data_dir)
    path = str(tmp_path / "table")
    # The last days of each month first, then the others, then everything once more, twice.
    for part in (feed.where("day(loaded_at) > 15"), feed.where("day(loaded_at) <= 15"), feed, feed):
        flights.merge_loads(spark, part, path)
    got = flights.current_table(spark, path).select(*flights.TYPED_COLUMNS)
    exp = flights.current_flights(spark, data_dir).select(*flights.TYPED_COLUMNS)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_required_folders_are_written(spark, data_dir, tmp_path):
    from kestrel.plans import annotations

    rows = flights.cast_quarantine(spark, data_dir, str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "q")).count() == rows.count()
    kept = annotations.parse(spark, data_dir, str(tmp_path / "a"))
    assert spark.read.json(str(tmp_path / "a/parsed")).count() == kept.count()
    assert spark.read.json(str(tmp_path / "a/review")).count() > 0


def test_integers_end_with_the_text(spark):
    from kestrel.functions.columns import int_from_text

    df = spark.createDataFrame([("640",), ("640\r",), ("640\n",), ("-1",), ("NA",)], "v string")
    assert [r[0] for r in df.select(int_from_text("v")).collect()] == [640, None, None, -1, None]


def test_unknown_futures_stay_unknown(spark):
    table = calls.feature_table(spark, os.path.join(data_root(), "odd")).toPandas()
    source = calls.subscribers(spark, os.path.join(data_root(), "odd")).where("churn = 0 AND future IS NULL").count()
    assert table["future"].isna().sum() == source > 0
    assert table.drop(columns="future").notna().all().all()


def test_weighted_transitivity_against_brute_force(spark, data_dir):
    from kestrel.plans import trips

    t = trips.trips(spark, data_dir).select("from_station_id", "to_station_id").toPandas()
    t = t[t.from_station_id != t.to_station_id]
    w = {}
    for a, b in zip(t.from_station_id, t.to_station_id):
        key = (min(a, b), max(a, b))
        w[key] = w.get(key, 0) + 1
    nb = {}
    for (a, b), c in w.items():
        nb.setdefault(a, {})[b] = c
        nb.setdefault(b, {})[a] = c
    got = {r["station_id"]: r["weighted_transitivity"] for r in trips.weighted_transitivity(spark, data_dir).collect()}
    for i, adj in nb.items():
        k, s = len(adj), sum(adj.values())
        if k < 2:
            assert got[i] is None
            continue
        num = sum((adj[j] + adj[h]) / 2 for j in adj for h in adj if j != h and h in nb.get(j, {}))
        assert got[i] == pytest.approx(num / (s * (k - 1)))


def test_spam_counts_keep_every_term(spark):
    from pyspark.ml import Pipeline

    from kestrel.plans import posts

    terms = 300_000
    texts = spark.range(terms).select(F.concat(F.lit("x"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    model = Pipeline(stages=posts._text_stages(counts_only=True)).fit(texts)
    assert len(model.stages[-1].vocabulary) == terms
