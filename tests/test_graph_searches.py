"""Graph searches and communities against brute force and their laws, on small made-up graphs."""

import heapq
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.operators.graph import build, reach
from kestrel.plans import exchange, flights, posts, trips
from kestrel.sources import discovery, read_table


def modularity_laws(pairs, community):
    """Modularity, and the most that moving one vertex or merging two joined communities would add."""
    m, near, size = len(pairs), defaultdict(list), defaultdict(int)
    for a, b in pairs:
        near[a].append(b)
        near[b].append(a)
    for v in near:
        size[community[v]] += len(near[v])
    moves, joined = [0.0], defaultdict(int)
    for v in near:
        links = defaultdict(int)
        for u in near[v]:
            links[community[u]] += 1
        own, k = community[v], len(near[v])
        moves += [(links[c] - links[own]) / m - k * (size[c] - size[own] + k) / (2 * m * m) for c in links if c != own]
    for a, b in pairs:
        if community[a] != community[b]:
            joined[frozenset((community[a], community[b]))] += 1
    merges = [n / m - size[min(c)] * size[max(c)] / (2 * m * m) for c, n in joined.items()]
    inside = sum(community[a] == community[b] for a, b in pairs)
    return inside / m - sum((k / (2 * m)) ** 2 for k in size.values()), max(moves), max([0.0, *merges])


def check_communities(pairs, found):
    community = dict(found)
    quality, move, merge = modularity_laws(pairs, community)
    assert move <= 1e-9 and merge <= 1e-9
    members = defaultdict(list)
    for v, c in found:
        members[c].append(v)
    assert all(c == min(m) for c, m in members.items())
    return quality, members


def test_repost_communities(spark, data_dir):
    rows = posts.repost_communities(spark, data_dir).collect()
    pairs = [tuple(r) for r in build.undirected_simple(posts.repost_graph(spark, data_dir)).collect()]
    quality, members = check_communities(pairs, [(r.account, r.community) for r in rows])
    assert quality >= 0.25 and all(r.members == len(members[r.community]) for r in rows)


def steps_from(start, near):
    found, queue = {start: 0}, [start]
    for v in queue:
        for u in near[v]:
            if u not in found:
                found[u] = found[v] + 1
                queue.append(u)
    return found


def test_distance_sums_equal_single_searches(spark):
    rng = random.Random(3)
    pairs = {(rng.randrange(90), rng.randrange(90)) for _ in range(170)} | {(200 + i, 201 + i) for i in range(9)}
    near = defaultdict(list)
    for a, b in pairs:
        near[a].append(b)
    ids = sorted({v for p in pairs for v in p} | {500})
    got = reach.distance_sums(spark.createDataFrame(sorted(pairs), "src long, dst long").where("src != dst"), spark.createDataFrame([(i,) for i in ids], "id long"))
    expected = {i: steps_from(i, near).values() for i in ids}
    assert {r.id: (r.reached, r.sum_dist, r.farthest) for r in got.collect()} == {i: (len(d) - 1, sum(d), max(d)) for i, d in expected.items()}


def test_mean_distance_by_type(spark, data_dir):
    graphs, stations = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for t, a, b in trips.trips(spark, data_dir).select("usertype", "from_station_id", "to_station_id").distinct().collect():
        stations[t] |= {a, b}
        graphs[t][a].add(b)
    rows = trips.mean_distance_by_type(spark, data_dir).collect()
    assert {r.usertype for r in rows} == set(stations)
    for r in rows:
        found = [d for s in stations[r.usertype] for d in steps_from(s, graphs[r.usertype]).values() if d]
        assert (r.n_stations, r.n_pairs) == (len(stations[r.usertype]), len(found))
        assert r.mean_distance == pytest.approx(sum(found) / len(found))


def cheapest(routes):
    """Least (length, edges) between all pairs, by Dijkstra's search."""
    near = defaultdict(list)
    for (a, b), n in routes.items():
        near[a].append((b, n))
    best = {}
    for start in {a for a, _ in routes}:
        heap, done = [(0, 0, start)], {}
        while heap:
            length, legs, v = heapq.heappop(heap)
            if v not in done:
                done[v] = (length, legs)
                for u, n in near[v]:
                    heapq.heappush(heap, (length + n, legs + 1, u))
        best |= {(start, v): x for v, x in done.items() if v != start}
    return best


def check_ways(routes, rows):
    expected = cheapest(routes)
    assert len(rows) == len(expected)
    for src, dst, length, legs, path in rows:
        assert (length, legs) == expected[src, dst] and (path[0], path[-1], len(path)) == (src, dst, legs + 1)
        assert sum(routes[p] for p in zip(path, path[1:])) == length


def test_shortest_ways(spark, data_dir):
    rng = random.Random(8)
    routes = {(a, b): rng.randrange(1, 9) for a, b in {(rng.randrange(25), rng.randrange(25)) for _ in range(70)} if a != b}
    check_ways(routes, reach.shortest_ways(spark.createDataFrame([(*p, n) for p, n in routes.items()], "src long, dst long, length long")).collect())
    flown = flights.raw_feed(spark, data_dir).where("origin != dest AND distance > 0").groupBy("origin", "dest").agg(F.min("distance").alias("n")).collect()
    check_ways({(r.origin, r.dest): r.n for r in flown}, flights.shortest_connections(spark, data_dir).collect())


def test_several_centres_have_networks_of_their_own(spark):
    links = spark.createDataFrame([("a", "x", 1), ("b", "x", 2), ("b", "y", 1), ("c", "y", 1), ("d", "a", 5), ("e", "d", 1), ("x", "b", 1)], "src string, dst string, weight long")
    centres = posts.most_followed(links)
    assert {r.id for r in centres.collect()} == {"x", "y"}
    got = {(r.centre, r.src, r.dst, r.src_steps, r.dst_steps) for r in reach.ego_networks(links, centres, 2).collect()}
    assert got == {("x", "a", "x", 1, 0), ("x", "b", "x", 1, 0), ("x", "d", "a", 2, 1), ("x", "x", "b", 0, 1),
                   ("y", "b", "y", 1, 0), ("y", "c", "y", 1, 0), ("y", "x", "b", 2, 1), ("y", "b", "x", 1, 2)}


def test_types_found_from_text(spark, data_dir):
    columns = {
        "int": ["1", "-20", "NA", None], "bigint": ["1", "3000000000", "", "4"], "double": ["1", "2.5", "1e9", "99999999999999999999"],
        "timestamp": ["2024-01-02 03:04:05", "2024-01-02T03:04:05.123456", None, "NA"], "string": ["1", "2", "3", " 4"], "empty": [None, "", "NA", ""]}
    text = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    found = {r.column_name: (r.type, r.missing) for r in discovery.column_types(text).collect()}
    assert found == {"int": ("int", 2), "bigint": ("bigint", 1), "double": ("double", 0), "timestamp": ("timestamp", 2), "string": ("string", 0), "empty": ("string", 4)}
    feed = {r.column_name: r.type for r in exchange.discover_types(spark, data_dir).collect()}
    assert feed["dep_delay"] == feed["year"] == "int" and feed["loaded_at"] == "timestamp" and feed["carrier"] == "string"


def test_loading_a_delivery_counts_rows_as_it_writes_them(spark, tmp_path, monkeypatch):
    """The report agrees with the stored table, which isn't read for it; odd and repeated rows are loaded too."""
    rows = [(1, "a", "5"), (1, "a", "5"), (None, None, "NA"), (None, None, None), (3_000_000_000, " x", "7.5")]
    spark.createDataFrame(rows, "id long, name string, size string").write.parquet(f"{tmp_path}/flights.parquet")
    reports, plans = [], []
    monkeypatch.setattr(exchange, "report", lambda title, found: plans.append(found.inputFiles()) or reports.append(found.first().asDict()))
    found = exchange.discover_types(spark, str(tmp_path), f"{tmp_path}/typed").collect()
    assert {tuple(r) for r in found} == {("id", "bigint", 2), ("name", "string", 2), ("size", "double", 2)}
    assert reports == [{"rows loaded": 5}] and spark.read.parquet(f"{tmp_path}/typed").count() == 5
    assert plans == [[]]
