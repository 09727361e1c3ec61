"""Searches from many vertices at once: distance sums over several graphs, ego networks, weighted ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.iterate import cut_lineage
from kestrel.operators.relational import dense_index


def distance_levels(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """(id, block, bits, d): the vertices first reached from ``id`` after d edges, 64 to a row.

    ``numbers`` (id, idx) counts the vertices from 0; bit i of block b is vertex 64 b + i.  A vertex passes what it
    reaches on to those with an edge to it, so one join a round serves all sources, and a vertex
    costs a row for 64 others instead of one for each.  Graphs without common vertices can share
    one search.
    """
    e = cut_lineage(edges.select(F.col("src").alias("from"), F.col("dst").alias("id")))
    new = cut_lineage(numbers.select("id", F.floor(F.col("idx") / 64).alias("block"), F.expr("shiftleft(1L, idx % 64)").alias("bits"), F.lit(0).alias("d")))
    levels, known, d = new, new.select("id", "block", F.col("bits").alias("known")), 0
    while not new.isEmpty():
        d += 1
        passed = new.join(e, on="id").groupBy(F.col("from").alias("id"), "block").agg(F.bit_or("bits").alias("bits"))
        fresh = F.expr("bits & ~coalesce(known, 0L)")
        new = cut_lineage(passed.join(known, on=["id", "block"], how="left").select("id", "block", fresh.alias("bits"), F.lit(d).alias("d")).where("bits != 0"))
        known = cut_lineage(known.unionByName(new.select("id", "block", F.col("bits").alias("known"))).groupBy("id", "block").agg(F.bit_or("known").alias("known")))
        levels = levels.unionByName(new)
    return levels.where("d > 0")


def distance_sums(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, reached, sum_dist, farthest): how many others each vertex reaches, the sum of their distances and the greatest one."""
    n = F.bit_count("bits").cast("long")
    sums = distance_levels(edges, dense_index(vertices, "id")).groupBy("id").agg(F.sum(n).alias("reached"), F.sum(n * F.col("d")).alias("sum_dist"), F.max("d").alias("farthest"))
    return vertices.select("id").join(sums, on="id", how="left").fillna(0)


def longest_distance(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """One row: diameter, n_pairs, total (sum of all distances) and the first pair (src, dst) at the longest distance; NULL without pairs."""
    numbers = cut_lineage(dense_index(vertices, "id"))
    levels = distance_levels(edges, numbers)
    n = F.bit_count("bits").cast("long")
    stats = levels.agg(F.max("d").alias("diameter"), F.sum(n).alias("n_pairs"), F.sum(n * F.col("d")).alias("total"), F.min(F.struct((-F.col("d")).alias("d"), "id")).alias("far"))
    ends = levels.join(F.broadcast(stats.select(F.col("far.id").alias("id"), F.col("diameter").alias("d"))), on=["id", "d"])
    place = F.explode(F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("bits", i) == 1))
    pair = ends.select("block", "id", place.alias("i")).select(F.col("id").alias("src"), (64 * F.col("block") + F.col("i")).alias("idx"))
    first = pair.join(numbers, on="idx").agg(F.min("src").alias("src"), F.min("id").alias("dst"))
    return stats.drop("far").crossJoin(first)


def ego_networks(edges: DataFrame, centres: DataFrame, radius: int) -> DataFrame:
    """Each centre's own network: (centre, src, dst, src_steps, dst_steps, further columns of ``edges``).

    Members are the centre and the vertices from which at most ``radius`` edges, followed from src
    to dst, lead to it; steps count them.  A network has all edges between its members.
    """
    members = centres.select(F.col("id").alias("centre"), "id", F.lit(0).alias("steps"))
    newest = members
    for steps in range(1, radius + 1):
        back = newest.join(edges.select("src", F.col("dst").alias("id")), on="id").select("centre", F.col("src").alias("id")).distinct()
        newest = cut_lineage(back.join(members, on=["centre", "id"], how="left_anti").withColumn("steps", F.lit(steps)))
        members = members.unionByName(newest)
    end = lambda name: members.select("centre", F.col("id").alias(name), F.col("steps").alias(f"{name}_steps"))
    return edges.join(end("src"), on="src").join(end("dst"), on=["centre", "dst"])


def shortest_ways(edges: DataFrame) -> DataFrame:
    """(src, dst, length, legs, path) of the shortest way between all ordered pairs that have one.

    ``edges`` are (src, dst, length) with positive lengths; of equally short ways the one with the
    fewest edges counts.  Every round extends the ways found or shortened in the last one by an
    edge, until none gets shorter.
    """
    e = cut_lineage(edges.groupBy("src", "dst").agg(F.min("length").alias("length")))
    way = lambda length, legs, path: F.struct(length.alias("length"), legs.alias("legs"), path.alias("path"))
    best = cut_lineage(e.where("src != dst").select("src", "dst", way(F.col("length"), F.lit(1), F.array("src", "dst")).alias("way")))
    newest = best
    while not newest.isEmpty():
        step = e.select(F.col("src").alias("dst"), F.col("dst").alias("to"), F.col("length").alias("more"))
        longer = newest.join(step, on="dst").where("src != to").select("src", F.col("to").alias("dst"), way(
            F.col("way.length") + F.col("more"), F.col("way.legs") + 1, F.concat("way.path", F.array("to"))).alias("way"))
        found = longer.groupBy("src", "dst").agg(F.min("way").alias("way"))
        shorter = F.col("old").isNull() | (F.struct("way.length", "way.legs") < F.struct("old.length", "old.legs"))
        newest = cut_lineage(found.join(best.withColumnRenamed("way", "old"), on=["src", "dst"], how="left").where(shorter).select("src", "dst", "way"))
        best = cut_lineage(best.unionByName(newest).groupBy("src", "dst").agg(F.min("way").alias("way")))
    return best.select("src", "dst", "way.*")
