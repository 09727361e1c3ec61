"""Cliques: sets of vertices that are all joined to each other.

Edges are oriented from lower to higher (degree, id), so a vertex has at most sqrt(2m) later
neighbours.  Each vertex searches the edges among its later neighbours, with a pivot, for sets
that no later neighbour extends.  Such a clique is maximal unless an earlier vertex is joined to
all its members, which an anti-join decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.graph.build import both_directions
from kestrel.operators.graph.structure import edge_triangles, oriented, triangles
from kestrel.operators.iterate import cut_lineage


def maximal_cliques(und: DataFrame, min_size: int = 3) -> DataFrame:
    """(members array ascending, size) for every maximal clique with at least ``min_size`` (two or more) members."""
    tri = cut_lineage(triangles(und))
    schema = T.StructType([T.StructField("members", T.ArrayType(und.schema["a"].dataType))])
    found = tri.groupBy("x").applyInPandas(_cliques_from, schema).select(
        "members", F.col("members")[0].alias("y"), F.col("members")[1].alias("z"))
    # What an earlier vertex x shares with y; equal sets of many such vertices count once.
    shared = tri.groupBy("x", "y").agg(F.array_sort(F.collect_set("z")).alias("shared")).where(F.size("shared") > 1)
    shared = shared.select("y", "shared").distinct().select("y", "shared", F.explode("shared").alias("z"))
    others = F.slice("members", 2, F.size("members") - 1)
    inside = F.size(F.array_except(others, "shared")) == 0
    f, e = found.alias("f"), shared.alias("e")
    largest = f.join(e, (F.col("f.y") == F.col("e.y")) & (F.col("f.z") == F.col("e.z")) & inside, "left_anti")
    out = largest.select(F.array_sort("members").alias("members"), F.size("members").alias("size")).where(F.col("size") >= min_size)
    if min_size > 2:
        return out
    alone = und.join(edge_triangles(tri), on=["a", "b"], how="left_anti")
    return out.unionByName(alone.select(F.array_sort(F.array("a", "b")).alias("members"), F.lit(2).alias("size")))


def _cliques_from(tri: pd.DataFrame) -> pd.DataFrame:
    """Cliques that start at one vertex x, in edge order, from the edges y -> z among its later neighbours."""
    ids = pd.unique(pd.concat([tri["y"], tri["z"]]))
    place = {v: k for k, v in enumerate(ids)}
    later, near = [0] * len(ids), [0] * len(ids)
    for y, z in zip(tri["y"].map(place), tri["z"].map(place)):
        later[y] |= 1 << z
        near[y] |= 1 << z
        near[z] |= 1 << y
    first = tri["x"].iloc[0]
    rows = []
    for held in _unextendable(near):
        inside = sorted(_bits(held), key=lambda v: -(later[v] & held).bit_count())
        rows.append([first, *(ids[v] for v in inside)])
    return pd.DataFrame({"members": rows})


def _unextendable(near: list[int]) -> Iterator[int]:
    """Largest sets of mutual neighbours as bits; ``near[v]`` holds the neighbours of v as bits.

    A set that avoids the pivot and all its non-neighbours could still take in the pivot, so only
    the pivot's non-neighbours (itself included) start new branches.
    """
    branches = [(0, (1 << len(near)) - 1, 0)]
    while branches:
        held, open_, tried = branches.pop()
        if not open_:
            if not tried:
                yield held
            continue
        pivot = max(_bits(open_ | tried), key=lambda v: (near[v] & open_).bit_count())
        for v in _bits(open_ & ~near[pivot]):
            branches.append((held | 1 << v, open_ & near[v], tried & near[v]))
            open_ &= ~(1 << v)
            tried |= 1 << v


def _bits(held: int) -> Iterator[int]:
    while held:
        low = held & -held
        yield low.bit_length() - 1
        held ^= low


def cliques_of_size(und: DataFrame, size: int) -> DataFrame:
    """Every clique (not only maximal ones) with exactly ``size`` members, as ascending arrays."""
    o = oriented(und)
    if size == 2:
        return o.select(F.array_sort(F.array("u", "v")).alias("members"))
    outs = o.groupBy("u").agg(F.collect_list("v").alias("nb"))
    empty = F.array().cast("array<bigint>")
    nu = outs.select(F.col("u"), F.col("nb").alias("nbu"))
    nv = outs.select(F.col("u").alias("v"), F.col("nb").alias("nbv"))
    level = cut_lineage(o.join(nu, on="u", how="left").join(nv, on="v", how="left").select(
        F.array("u", "v").alias("members"), F.array_intersect(F.coalesce("nbu", empty), F.coalesce("nbv", empty)).alias("cand")))
    for _ in range(size - 2):
        grow = level.where(F.size("cand") > 0).select("members", "cand", F.explode("cand").alias("x"))
        nx = outs.select(F.col("u").alias("x"), F.col("nb").alias("nbx"))
        level = cut_lineage(grow.join(nx, on="x", how="left").select(
            F.concat("members", F.array("x")).alias("members"), F.array_intersect("cand", F.coalesce("nbx", empty)).alias("cand")))
    return level.select(F.array_sort("members").alias("members"))


def clique_neighborhood(und: DataFrame, size: int, vertex) -> DataFrame:
    """Cliques of ``size`` members that hold ``vertex``, and the distinct members they bring."""
    held = cliques_of_size(und, size).where(F.array_contains("members", F.lit(vertex)))
    return held.select("members", F.explode("members").alias("member"))


def clique_circles(und: DataFrame, centres: DataFrame) -> DataFrame:
    """(centre, id): each centre that is in a clique of three, and all members of its cliques of three.

    Only edges between a centre's neighbours are looked at, never the cliques of the whole graph.
    """
    near = both_directions(und).join(centres.select(F.col("id").alias("src")), on="src").select(F.col("src").alias("centre"), F.col("dst").alias("id"))
    tied = und.join(near.select("centre", F.col("id").alias("a")), on="a").join(near.select("centre", F.col("id").alias("b")), on=["centre", "b"])
    return tied.select("centre", F.explode(F.array("centre", "a", "b")).alias("id")).distinct()
