"""Edge-table normalisation.  A graph is a pair of DataFrames: vertices(id) and edges(src, dst[, weight])."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected_simple(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct unordered pairs (a < b) from links in either direction; loops dropped."""
    e = edges.where(F.col(src) != F.col(dst))
    return e.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()


def both_directions(und: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each undirected pair as two directed rows (src, dst)."""
    return und.select(F.col(a).alias("src"), F.col(b).alias("dst")).unionByName(
        und.select(F.col(b).alias("src"), F.col(a).alias("dst")))


def directed_simple(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct directed pairs without loops."""
    return edges.where(F.col(src) != F.col(dst)).select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def endpoint_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id"))).distinct()


def undirected_weighted(edges: DataFrame, src: str, dst: str, weight: str | None = None) -> DataFrame:
    """Unordered pairs (a < b) with the summed weight of links in both directions; loops dropped."""
    w = F.col(weight) if weight else F.lit(1)
    e = edges.where(F.col(src) != F.col(dst))
    return e.groupBy(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).agg(F.sum(w).alias("weight"))


def simplify(edges: DataFrame) -> DataFrame:
    """Drop loops and parallel edges (directed); isolated vertices are not represented."""
    return directed_simple(edges)


def filter_edges(edges: DataFrame, predicate) -> DataFrame:
    """Keep the edges matching ``predicate`` (SQL text or Column); vertices are untouched."""
    return edges.where(predicate)


def incident_edges(edges: DataFrame, ids: DataFrame, mode: str = "all") -> DataFrame:
    """Edges touching the vertices in ``ids`` (column ``id``): 'out' from them, 'in' to them, or 'all'."""
    v = ids.select("id")
    if mode == "out":
        return edges.join(v.withColumnRenamed("id", "src"), on="src", how="left_semi")
    if mode == "in":
        return edges.join(v.withColumnRenamed("id", "dst"), on="dst", how="left_semi")
    return incident_edges(edges, ids, "out").unionByName(
        incident_edges(edges, ids, "in").where(F.col("src") != F.col("dst"))).distinct()


def neighbors(edges: DataFrame, ids: DataFrame, mode: str = "all") -> DataFrame:
    """(id, neighbor) for the vertices in ``ids`` along out-edges, in-edges or both."""
    out = edges.select(F.col("src").alias("id"), F.col("dst").alias("neighbor"))
    inn = edges.select(F.col("dst").alias("id"), F.col("src").alias("neighbor"))
    pairs = out if mode == "out" else inn if mode == "in" else out.unionByName(inn)
    return pairs.join(ids.select("id"), on="id", how="left_semi").distinct()


def induced_subgraph(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose two ends are both in ``vertices`` (two semi joins, no duplication)."""
    v = vertices.select("id")
    return edges.join(v.withColumnRenamed("id", "src"), on="src", how="left_semi").join(
        v.withColumnRenamed("id", "dst"), on="dst", how="left_semi")


def with_vertex_attributes(edges: DataFrame, vertices: DataFrame, columns) -> DataFrame:
    """Edge triplets: each edge with ``columns`` of both ends as src_<c> and dst_<c>."""
    s = vertices.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in columns])
    d = vertices.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in columns])
    return edges.join(s, on="src", how="left").join(d, on="dst", how="left")


def set_vertex_attributes(vertices: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """Attach attribute columns to vertices by key (never by position)."""
    return vertices.join(table.withColumnRenamed(key, "id"), on="id", how="left")
