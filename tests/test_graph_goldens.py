"""Graph algorithms on a ten-vertex graph whose metrics are known in closed form."""

import math

import pytest

from kestrel.operators.graph import build, cliques, components, structure

# Undirected edges of the ten-vertex example; vertices A..J map to ids 1..10.
EDGES = "AB AC AD AE BC BD CD CG DE DF DG EF FG FI GI GH HI HJ IJ".split()
IDS = {c: i + 1 for i, c in enumerate("ABCDEFGHIJ")}
TRIANGLES = dict(zip("ABCDEFGHIJ", [4, 3, 4, 7, 2, 3, 4, 2, 3, 1]))
SUM_DIST = dict(zip("ABCDEFGHIJ", [18, 19, 15, 13, 17, 14, 13, 18, 16, 23]))
BETWEENNESS = dict(zip("ABCDEFGHIJ", [1, 0, 3.316667, 8.1, 0.916667, 5.366667, 11.466667, 2.066667, 5.766667, 0]))
EIGEN = dict(zip("ABCDEFGHIJ", [0.707877, 0.594580, 0.750789, 1, 0.581798, 0.697935, 0.802154, 0.366187, 0.502101, 0.209978]))
PAGERANK = dict(zip("ABCDEFGHIJ", [0.102383, 0.079172, 0.101649, 0.146933, 0.079536, 0.103358, 0.127324, 0.086759, 0.109942, 0.062944]))
PAGERANK_A = dict(zip("ABCDEFGHIJ", [0.255289, 0.103635, 0.121569, 0.166256, 0.093668, 0.074666, 0.084730, 0.032852, 0.047857, 0.019477]))
BALL2 = dict(zip("ABCDEFGHIJ", [7, 7, 9, 9, 8, 10, 10, 7, 8, 5]))
CLIQUES = {"ABCD", "ADE", "CDG", "DEF", "DFG", "FGI", "GHI", "HIJ"}


@pytest.fixture(scope="module")
def graph(spark):
    rows = [(IDS[e[0]], IDS[e[1]]) for e in EDGES]
    und = spark.createDataFrame(rows, "a long, b long")
    v = spark.createDataFrame([(i,) for i in IDS.values()], "id long")
    return v, und


def by_letter(df, col):
    inv = {i: c for c, i in IDS.items()}
    return {inv[r["id"]]: r[col] for r in df.collect()}


def test_triangles_and_global_transitivity(graph):
    v, und = graph
    c = structure.clustering(und, v)
    assert by_letter(c, "triangles") == TRIANGLES
    assert c.first()["global_transitivity"] == pytest.approx(33 / 59)


def test_maximal_cliques(graph):
    _, und = graph
    inv = {i: c for c, i in IDS.items()}
    got = {"".join(sorted(inv[x] for x in r["members"])) for r in cliques.maximal_cliques(und, 3).collect()}
    assert got == CLIQUES


def test_components_and_modularity(graph, spark):
    v, und = graph
    lonely = v.unionByName(spark.createDataFrame([(99,)], "id long"))
    comp = {r["id"]: r["component"] for r in components.connected_components(und, lonely).collect()}
    assert comp[99] == 99 and all(comp[i] == 1 for i in IDS.values())
    memb = spark.createDataFrame([(i, 0 if c in "ABCDEF" else 1) for c, i in IDS.items()], "id long, community long")
    assert structure.modularity(und, memb).first()["modularity"] == pytest.approx(0.254848, abs=1e-6)


def test_greedy_communities_stop_when_no_merge_helps(graph):
    v, und = graph
    memb = components.greedy_modularity(und, v)
    q = structure.modularity(und, memb).first()["modularity"]
    assert q > 0.2
    m = und.count()
    deg = {r["id"]: r["degree"] for r in structure.undirected_degree(und).collect()}
    comm = {r["id"]: r["community"] for r in memb.collect()}
    tot, between = {}, {}
    for i, c in comm.items():
        tot[c] = tot.get(c, 0) + deg[i]
    for r in und.collect():
        ca, cb = comm[r["a"]], comm[r["b"]]
        if ca != cb:
            key = (min(ca, cb), max(ca, cb))
            between[key] = between.get(key, 0) + 1
    for (ca, cb), e in between.items():
        assert 2 * (e / (2 * m) - tot[ca] * tot[cb] / (2 * m) ** 2) <= 1e-12
    assert not math.isnan(q)


def test_graph_utilities(graph, spark):
    v, und = graph
    both = build.both_directions(und)
    d = IDS["D"]
    nb = {r["neighbor"] for r in build.neighbors(both, spark.createDataFrame([(d,)], "id long"), "out").collect()}
    assert nb == {IDS[c] for c in "ABCEFG"}
    keep = spark.createDataFrame([(IDS[c],) for c in "ABCD"], "id long")
    assert build.induced_subgraph(both, keep).count() == 12  # K4 in both directions
    assert build.incident_edges(both, keep.where(f"id = {IDS['J']}"), "all").count() == 0
    held = cliques.clique_neighborhood(und, 3, d).select("members").distinct().count()
    assert held == TRIANGLES["D"]
    assert cliques.cliques_of_size(und, 4).count() == 1


def test_community_summary(graph, spark):
    v, und = graph
    memb = spark.createDataFrame([(i, 0 if c in "ABCDEF" else 1) for c, i in IDS.items()], "id long, community long")
    rows = {r["community"]: (r["size"], r["modularity"]) for r in structure.community_summary(und, memb).collect()}
    assert rows[0][0] == 6 and rows[1][0] == 4
    assert rows[0][1] == pytest.approx(0.254848, abs=1e-6)


def test_edge_cuts_reach_groups_with_a_quarter_of_edges_between_them(spark):
    from itertools import combinations

    groups = [range(4), range(4, 8)]
    edges = [e for g in groups for e in combinations(g, 2)] + [(k, k + 4) for k in range(4)]
    found = components.edge_betweenness_split(spark.createDataFrame(edges, "a long, b long"), spark.range(8)).collect()
    assert {r.id: r.community for r in found} == {k: k // 4 * 4 for k in range(8)}
