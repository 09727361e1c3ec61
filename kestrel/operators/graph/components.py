"""Connected components and community detection on undirected edge tables (a, b)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.graph.build import both_directions
from kestrel.operators.iterate import cut_lineage


def connected_components(und: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, component) with component = smallest id in the vertex's component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014): every vertex links
    to the smallest label in its neighbourhood, which converges in O(log^2 n) rounds and
    never needs a neighbourhood list in memory.  Rounds end when the links stop changing.
    """
    e = cut_lineage(und.select(F.col("a").alias("u"), F.col("b").alias("v")).where(F.col("u") != F.col("v")))
    state = None
    while state != (state := _link_state(e)):
        # Large star: each u links its larger neighbours to min(N(u) + u).
        both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        mins = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(mins, on="u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Small star: each u links itself and its smaller neighbours to min(smaller N(u)).
        smin = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smin, on="u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(smin.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct()
        e = cut_lineage(links)
    # At the fixed point every non-root vertex points to its root, the component minimum.
    label = e.groupBy("u").agg(F.min("v").alias("component"))
    return vertices.select("id").join(label.withColumnRenamed("u", "id"), on="id", how="left").select(
        "id", F.coalesce("component", "id").alias("component"))


def _link_state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links: their number and the combined hash of all of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def greedy_modularity(und: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, community): agglomerate communities while a merge of two joined ones raises modularity.

    Each round computes, for every pair of communities joined by an edge, the gain
    dQ = 2 * (e_ij / 2m - a_i * a_j) with a_i = degree sum / 2m, and lets every community pick its
    best positive partner.  Many communities may merge into one in a round (see ``_merges``), and
    merged communities become the vertices of a smaller graph, so rounds are few and get cheaper.
    Rounds stop when no joined pair has a positive gain, which is exactly the greedy stopping rule.
    Merged communities are joined by an edge, so every community stays connected.  Labels are the
    smallest member id.
    """
    links = cut_lineage(both_directions(und).withColumn("w", F.lit(1.0)))
    total = float(links.count())
    groups = links.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("k"))
    levels = []
    while total:
        groups = cut_lineage(groups)
        merges = cut_lineage(_merges(links, groups, total))
        if merges.isEmpty():
            break
        names = cut_lineage(groups.join(merges, on="id", how="left").select("id", "k", F.coalesce("to", "id").alias("into")))
        levels.append(names.select("id", "into"))
        groups = names.groupBy(F.col("into").alias("id")).agg(F.sum("k").alias("k"))
        end = lambda name: names.select(F.col("id").alias(name), F.col("into").alias(f"{name}_c"))
        links = cut_lineage(links.join(end("src"), on="src").join(end("dst"), on="dst").where("src_c != dst_c").groupBy(
            F.col("src_c").alias("src"), F.col("dst_c").alias("dst")).agg(F.sum("w").alias("w")))
    if not levels:
        return vertices.select("id", F.col("id").alias("community"))
    # From the last level back, so that each join is as small as the level it names.
    found = levels.pop()
    while levels:
        found = cut_lineage(levels.pop().join(found.select(F.col("id").alias("into"), F.col("into").alias("last")), on="into").select("id", F.col("last").alias("into")))
    labels = found.groupBy("into").agg(F.min("id").alias("community"))
    return vertices.select("id").join(found.join(labels, on="into").select("id", "community"), on="id", how="left").select(
        "id", F.coalesce("community", "id").alias("community"))


def _merges(links: DataFrame, groups: DataFrame, total: float) -> DataFrame:
    """(id, to): communities that merge into their best partner, so that all merges together raise modularity.

    A community takes others if more gain points to it than it would gain itself, and gives itself
    away otherwise.  Those merging into the same one lower each other's gain by the product of their
    degrees; where that is too much, only the best of them goes.  Some merge is left as long as any
    pair gains.
    """
    size = lambda name: groups.select(F.col("id").alias(name), F.col("k").alias(f"k_{name}"))
    gain = 2 * (F.col("w") / total - F.col("k_src") * F.col("k_dst") / (total * total))
    pairs = links.join(size("src"), on="src").join(size("dst"), on="dst").select("src", "dst", F.col("k_src").alias("k"), gain.alias("gain"))
    best = cut_lineage(pairs.where(F.col("gain") > 1e-12).groupBy(F.col("src").alias("id")).agg(
        F.max_by(F.struct("dst", "k", "gain"), F.struct("gain", F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst")))).alias("m")).select(
        "id", F.col("m.dst").alias("to"), "m.k", "m.gain"))
    offered = best.groupBy(F.col("to").alias("id")).agg(F.sum("gain").alias("offered"))
    takes = (F.col("offered") > F.col("gain")) | ((F.col("offered") == F.col("gain")) & (F.col("id") < F.col("to")))
    role = best.join(offered, on="id", how="left").select("id", "to", "k", "gain", F.coalesce(takes, F.lit(False)).alias("takes"))
    # A community that gains nothing itself can't be picked: the gain of a pair is the same from both ends.
    able = role.where("NOT takes").drop("takes").join(role.where("takes").select(F.col("id").alias("to")), on="to")
    crowd = able.groupBy("to").agg(F.sum("k").alias("k_in"))
    rank = F.struct("together", "gain", "id")
    rated = able.join(crowd, on="to").select(
        "id", "to", "gain", (F.col("gain") - F.col("k") * (F.col("k_in") - F.col("k")) / (total * total) > 0).alias("together"))
    first = rated.groupBy("to").agg(F.max(rank).alias("first"))
    return rated.join(first, on="to").where(F.col("together") | (F.col("first") == rank)).select("id", "to")


def edge_betweenness_split(und: DataFrame, vertices: DataFrame, batch_share: float = 0.05) -> DataFrame:
    """(id, community): divisive clustering by repeatedly cutting the most central edges.

    Each round computes exact edge betweenness of the remaining graph (both directions of
    an undirected edge summed), removes the ``batch_share`` of remaining edges with the
    highest values (at least one edge), and scores the connected components of what remains
    by modularity on the original graph.  The best-scoring partition of the whole cutting
    sequence is returned.  Later partitions only split the present one, so none can have more
    edges inside communities, nor a smaller degree term than single vertices; the cutting stops
    once that bound is no better than the best score.  Cutting edges in batches rather than one
    at a time is what makes the rounds affordable.
    """
    from kestrel.operators.graph.paths import edge_betweenness
    from kestrel.operators.graph.structure import modularity, undirected_degree

    current = cut_lineage(und.select("a", "b"))
    best = cut_lineage(connected_components(current, vertices).withColumnRenamed("component", "community"))
    best_q = modularity(und, best).first()["modularity"]
    edges = und.count()
    least_term = undirected_degree(und).agg(F.sum(F.pow(F.col("degree") / (2 * max(1, edges)), 2))).first()[0]
    while m := current.count():
        eb = edge_betweenness(both_directions(current), vertices)
        per_edge = eb.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "betweenness").groupBy(
            "a", "b").agg(F.sum("betweenness").alias("eb"))
        k = max(1, int(m * batch_share))
        cut = per_edge.orderBy(F.desc("eb"), "a", "b").limit(k).select("a", "b")
        current = cut_lineage(current.join(cut, on=["a", "b"], how="left_anti"))
        memb = cut_lineage(connected_components(current, vertices).withColumnRenamed("component", "community"))
        q = modularity(und, memb).first()["modularity"]
        if q > best_q + 1e-12:
            best, best_q = memb, q
        ends = [memb.select(F.col("id").alias(v), F.col("community").alias(f"c{v}")) for v in ("a", "b")]
        inside = und.join(ends[0], on="a").join(ends[1], on="b").where("ca = cb").count()
        if inside / edges - least_term <= best_q:
            break
    return best.select("id", "community")
