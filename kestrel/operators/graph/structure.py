"""Join-only graph metrics: degrees, triangles, clustering, dyads, triads, assortativity, homophily.

Triangles are listed once each by orienting every undirected edge from the endpoint of
lower (degree, id) to the higher one.  A vertex then has at most sqrt(2m) out-neighbours,
so the wedges joined per vertex are bounded even at hubs, and the whole listing costs
O(m^1.5) instead of the sum of squared degrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.iterate import cut_lineage
from kestrel.operators.stats import pearson_from_moments


def undirected_degree(und: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """(id, degree) over unordered pairs (a, b); vertices without edges get 0 when given."""
    d = und.select(F.col("a").alias("id")).unionByName(und.select(F.col("b").alias("id"))).groupBy("id").agg(
        F.count(F.lit(1)).alias("degree"))
    if vertices is not None:
        d = vertices.select("id").join(d, on="id", how="left").fillna(0, subset=["degree"])
    return d


def oriented(und: DataFrame) -> DataFrame:
    """Orient each pair from lower to higher (degree, id): columns (u, v)."""
    deg = undirected_degree(und)
    da = deg.select(F.col("id").alias("a"), F.col("degree").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("degree").alias("db"))
    j = und.join(da, on="a").join(db, on="b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return j.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"))


def triangles(und: DataFrame) -> DataFrame:
    """Every triangle once, as (x, y, z) in orientation order.

    Two later neighbours of x are paired in one order only; the edge between them tells which comes first.
    """
    o = oriented(und)
    low = o.select(F.col("u").alias("x"), F.col("v").alias("low"))
    high = o.select(F.col("u").alias("x"), F.col("v").alias("high"))
    wedges = low.join(high, on="x").where(F.col("low") < F.col("high"))
    close = o.select(F.least("u", "v").alias("low"), F.greatest("u", "v").alias("high"), F.col("u").alias("y"), F.col("v").alias("z"))
    return wedges.join(close, on=["low", "high"]).select("x", "y", "z")


def vertex_triangles(tri: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    t = tri.select(F.explode(F.array("x", "y", "z")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    if vertices is not None:
        t = vertices.select("id").join(t, on="id", how="left").fillna(0, subset=["triangles"])
    return t


def edge_triangles(tri: DataFrame) -> DataFrame:
    """Triangles through each unordered edge (a < b): its number of common neighbours."""
    pairs = tri.select(F.explode(F.array(
        F.struct(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")),
        F.struct(F.least("x", "z").alias("a"), F.greatest("x", "z").alias("b")),
        F.struct(F.least("y", "z").alias("a"), F.greatest("y", "z").alias("b")),
    )).alias("e")).select("e.a", "e.b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))


def clustering(und: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, degree, triangles, local) and the global transitivity on every row."""
    deg = undirected_degree(und, vertices)
    tri = vertex_triangles(triangles(und), vertices)
    j = deg.join(tri, on="id")
    k = F.col("degree").cast("double")
    local = F.when(F.col("degree") >= 2, 2 * F.col("triangles") / (k * (k - 1)))
    g = j.agg((F.sum("triangles")).alias("_t3"), F.sum(k * (k - 1) / 2).alias("_triples"))
    glob = g.select(F.try_divide(F.col("_t3").cast("double"), F.col("_triples")).alias("global_transitivity"))
    return j.select("id", F.col("degree").cast("long").alias("degree"), F.col("triangles").cast("long").alias("triangles"),
                    local.alias("local")).crossJoin(F.broadcast(glob))


def global_transitivity(und: DataFrame) -> DataFrame:
    """3 * triangles / connected triples, one row."""
    deg = undirected_degree(und)
    t = triangles(und).agg(F.count(F.lit(1)).alias("_t"))
    k = F.col("degree").cast("double")
    triples = deg.agg(F.sum(k * (k - 1) / 2).alias("_triples"))
    return t.crossJoin(triples).select(F.try_divide(3 * F.col("_t").cast("double"), F.col("_triples")).alias("transitivity"))


def directed_degrees(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, in_degree, out_degree, all_degree) over distinct directed edges (src, dst)."""
    outd = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    ind = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    und = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    alld = undirected_degree(und).withColumnRenamed("degree", "all_degree")
    v = vertices.select("id")
    return (v.join(ind, on="id", how="left").join(outd, on="id", how="left").join(alld, on="id", how="left")
            .fillna(0, subset=["in_degree", "out_degree", "all_degree"]))


def dyads(edges: DataFrame) -> DataFrame:
    """Unordered linked pairs with their type: 'M' mutual, or 'A' asymmetric with its direction."""
    p = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                     (F.col("src") < F.col("dst")).alias("fwd"))
    return p.groupBy("a", "b").agg(
        F.max(F.col("fwd").cast("int")).alias("_f"), F.max((~F.col("fwd")).cast("int")).alias("_r"))


def dyad_census(edges: DataFrame, n_vertices: DataFrame) -> DataFrame:
    d = dyads(edges)
    c = d.agg(F.count_if((F.col("_f") == 1) & (F.col("_r") == 1)).alias("mutual"),
              F.count_if((F.col("_f") + F.col("_r")) == 1).alias("asymmetric"))
    n = F.col("n").cast("decimal(38,0)")
    return n_vertices.crossJoin(c).select(
        "n", "mutual", "asymmetric",
        (n * (n - 1) / 2 - F.col("mutual") - F.col("asymmetric")).cast("decimal(38,0)").alias("null_pairs"))


def reciprocity(edges: DataFrame) -> DataFrame:
    """Share of directed edges whose reverse is also an edge."""
    rev = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = edges.join(rev, on=["src", "dst"], how="left_semi")
    return edges.agg(F.count(F.lit(1)).alias("_m")).crossJoin(both.agg(F.count(F.lit(1)).alias("_r"))).select(
        F.try_divide(F.col("_r").cast("double"), F.col("_m").cast("double")).alias("reciprocity"))


TRIAD_TYPES = ["003", "012", "102", "021D", "021U", "021C", "111D", "111U", "030T", "030C",
               "201", "120D", "120U", "120C", "210", "300"]


def triad_census(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Counts of the 16 directed triad types over all unordered vertex triples.

    Triples with one linked pair come from per-pair arithmetic (n minus the union of the two
    neighbourhoods), open triads with two linked pairs from per-centre combinations of
    neighbour kinds minus the closed ones, and closed triads from the triangle listing; 003
    is the remainder of C(n, 3).  Nothing enumerates unlinked triples.
    """
    d = dyads(edges)
    kind = (F.when((F.col("_f") == 1) & (F.col("_r") == 1), F.lit("M"))
            .when(F.col("_f") == 1, F.lit("F")).otherwise(F.lit("R")))
    d = cut_lineage(d.withColumn("kind", kind).select("a", "b", "kind"))
    und = d.select("a", "b")
    n_df = vertices.agg(F.count(F.lit(1)).alias("n"))
    deg = cut_lineage(undirected_degree(und))
    # The triangle listing feeds both the one-link arithmetic and the closed-triad classes.
    tri = cut_lineage(triangles(und))
    common = edge_triangles(tri)

    # One-linked-pair triads: third vertex adjacent to neither end.
    da = deg.select(F.col("id").alias("a"), F.col("degree").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("degree").alias("db"))
    pair = d.join(da, on="a").join(db, on="b").join(common, on=["a", "b"], how="left").fillna(0, subset=["common"])
    pair = pair.crossJoin(F.broadcast(n_df))
    lonely = (F.col("n") - F.col("da") - F.col("db") + F.col("common")).cast("decimal(38,0)")
    one = pair.agg(
        F.sum(F.when(F.col("kind") == "M", lonely).otherwise(0)).alias("c102"),
        F.sum(F.when(F.col("kind") != "M", lonely).otherwise(0)).alias("c012"),
    )

    # Per centre: neighbour kinds seen from the centre (out-only, in-only, mutual).
    view = d.select(F.col("a").alias("c"), F.col("b").alias("o"),
                    F.when(F.col("kind") == "M", "m").when(F.col("kind") == "F", "out").otherwise("in").alias("k")).unionByName(
        d.select(F.col("b").alias("c"), F.col("a").alias("o"),
                 F.when(F.col("kind") == "M", "m").when(F.col("kind") == "F", "in").otherwise("out").alias("k")))
    per = view.groupBy("c").agg(F.count_if(F.col("k") == "out").cast("decimal(38,0)").alias("o"),
                                F.count_if(F.col("k") == "in").cast("decimal(38,0)").alias("i"),
                                F.count_if(F.col("k") == "m").cast("decimal(38,0)").alias("m"))
    open_all = per.agg(
        F.sum(F.col("o") * (F.col("o") - 1) / 2).alias("c021D"), F.sum(F.col("i") * (F.col("i") - 1) / 2).alias("c021U"),
        F.sum(F.col("o") * F.col("i")).alias("c021C"), F.sum(F.col("m") * F.col("i")).alias("c111D"),
        F.sum(F.col("m") * F.col("o")).alias("c111U"), F.sum(F.col("m") * (F.col("m") - 1) / 2).alias("c201"),
    )

    # Closed triads: classify each triangle by its three dyads.
    dk = d.select("a", "b", "kind")

    def kind_of(x, y, name):
        j = dk.select(F.col("a").alias(f"_{name}a"), F.col("b").alias(f"_{name}b"), F.col("kind").alias(name))
        return j, (F.least(x, y) == F.col(f"_{name}a")) & (F.greatest(x, y) == F.col(f"_{name}b"))

    t = tri
    for x, y, name in (("x", "y", "kxy"), ("x", "z", "kxz"), ("y", "z", "kyz")):
        j, cond = kind_of(F.col(x), F.col(y), name)
        t = t.join(j, on=cond)

    def out_from(p, q, k):
        # 1 when the asymmetric edge between p and q points from p to q.
        return F.when((F.col(k) == "F") & (F.col(p) < F.col(q)), 1).when((F.col(k) == "R") & (F.col(p) > F.col(q)), 1).otherwise(0)

    t = t.select(
        *[F.col(k) for k in ("kxy", "kxz", "kyz")],
        (out_from("x", "y", "kxy") + out_from("x", "z", "kxz")).alias("ox"),
        (out_from("y", "x", "kxy") + out_from("y", "z", "kyz")).alias("oy"),
        (out_from("z", "x", "kxz") + out_from("z", "y", "kyz")).alias("oz"),
        (out_from("y", "x", "kxy") + out_from("z", "x", "kxz")).alias("ix"),
        (out_from("x", "y", "kxy") + out_from("z", "y", "kyz")).alias("iy"),
        (out_from("x", "z", "kxz") + out_from("y", "z", "kyz")).alias("iz"),
    )
    nm = (F.col("kxy") == "M").cast("int") + (F.col("kxz") == "M").cast("int") + (F.col("kyz") == "M").cast("int")
    # For one mutual dyad: the vertex off the mutual edge is the one with two asymmetric ends.
    off_out = (F.when(F.col("kyz") == "M", F.col("ox")).when(F.col("kxz") == "M", F.col("oy")).otherwise(F.col("oz")))
    cyclic = (F.col("ox") == 1) & (F.col("oy") == 1) & (F.col("oz") == 1)
    ttype = (F.when(nm == 3, "300").when(nm == 2, "210")
             .when(nm == 1, F.when(off_out == 2, "120D").when(off_out == 0, "120U").otherwise("120C"))
             .otherwise(F.when(cyclic, "030C").otherwise("030T")))
    closed = t.select(ttype.alias("triad_type"), nm.alias("nm"),
                      # Per closed triangle, the open-triad counts it inflated, by centre kind pair.
                      ).groupBy("triad_type").agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("cnt"))

    # Each closed triangle was counted once per centre in the open combinations; remove those.
    centres = t.select(F.explode(F.array(
        F.struct(F.col("kxy").alias("k1"), F.col("kxz").alias("k2"), F.lit("x").alias("c"), F.col("ox").alias("o"), F.col("ix").alias("i")),
        F.struct(F.col("kxy").alias("k1"), F.col("kyz").alias("k2"), F.lit("y").alias("c"), F.col("oy").alias("o"), F.col("iy").alias("i")),
        F.struct(F.col("kxz").alias("k1"), F.col("kyz").alias("k2"), F.lit("z").alias("c"), F.col("oz").alias("o"), F.col("iz").alias("i")),
    )).alias("s")).select("s.*")
    mcount = (F.col("k1") == "M").cast("int") + (F.col("k2") == "M").cast("int")
    ctype = (F.when(mcount == 2, "201")
             .when(mcount == 1, F.when(F.col("i") == 1, "111D").otherwise("111U"))
             .otherwise(F.when(F.col("o") == 2, "021D").when(F.col("i") == 2, "021U").otherwise("021C")))
    inflated = centres.groupBy(ctype.alias("triad_type")).agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("cnt"))

    def stack(df, cols):
        return df.select(F.explode(F.array(*[F.struct(F.lit(c[1:]).alias("triad_type"), F.col(c).cast("decimal(38,0)").alias("cnt"))
                                            for c in cols])).alias("s")).select("s.*")

    parts = stack(one, ["c012", "c102"]).unionByName(stack(open_all, ["c021D", "c021U", "c021C", "c111D", "c111U", "c201"]))
    parts = parts.unionByName(inflated.select("triad_type", (-F.col("cnt")).alias("cnt"))).unionByName(closed)
    spark = edges.sparkSession
    types = spark.createDataFrame([(t_,) for t_ in TRIAD_TYPES], "triad_type string")
    summed = types.join(parts.groupBy("triad_type").agg(F.sum("cnt").alias("cnt")), on="triad_type", how="left").fillna(0, subset=["cnt"])
    n = F.col("n").cast("decimal(38,0)")
    total = n_df.select((n * (n - 1) * (n - 2) / 6).cast("decimal(38,0)").alias("_all"))
    others = summed.where(F.col("triad_type") != "003").agg(F.sum("cnt").alias("_o"))
    t003 = total.crossJoin(others).select(F.lit("003").alias("triad_type"), (F.col("_all") - F.coalesce("_o", F.lit(0))).alias("cnt"))
    res = summed.where(F.col("triad_type") != "003").unionByName(t003)
    return res.select("triad_type", F.col("cnt").cast("decimal(38,0)").alias("count"))


def edge_pearson(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r of two numeric columns over edge rows (NULL when either side is constant)."""
    a, b = F.col(x).cast("double"), F.col(y).cast("double")
    m = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum(a).alias("sx"), F.sum(b).alias("sy"), F.sum(a * a).alias("sxx"),
                  F.sum(b * b).alias("syy"), F.sum(a * b).alias("sxy"))
    return m.select(pearson_from_moments(F.col("n").cast("double"), F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("r"))


def modularity(und: DataFrame, membership: DataFrame) -> DataFrame:
    """Standard undirected modularity of a partition (edges of weight 1): one row ``modularity``.

    ``membership`` is (id, community); vertices without edges add nothing.
    """
    m = und.agg(F.count(F.lit(1)).alias("_m"))
    ma = membership.select(F.col("id").alias("a"), F.col("community").alias("ca"))
    mb = membership.select(F.col("id").alias("b"), F.col("community").alias("cb"))
    e = und.join(ma, on="a").join(mb, on="b")
    inside = e.where(F.col("ca") == F.col("cb")).groupBy(F.col("ca").alias("community")).agg(F.count(F.lit(1)).alias("l"))
    deg = undirected_degree(und).join(membership, on="id").groupBy("community").agg(F.sum("degree").alias("d"))
    per = deg.join(inside, on="community", how="left").fillna(0, subset=["l"]).crossJoin(F.broadcast(m))
    q = F.col("l") / F.col("_m") - F.pow(F.col("d") / (2 * F.col("_m")), 2)
    return per.agg(F.sum(q).alias("modularity"))


def community_summary(und: DataFrame, membership: DataFrame, min_size: int = 1, max_size: int | None = None) -> DataFrame:
    """Size of each community, kept within a size band, with the partition's modularity on every row."""
    sizes = membership.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    band = F.col("size") >= min_size
    if max_size is not None:
        band = band & (F.col("size") <= max_size)
    return sizes.where(band).crossJoin(F.broadcast(modularity(und, membership)))

def neighbor_averages(both: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """(id, avg_<c>...): plain means of each column of ``values`` (id, ...) over the neighbours of every vertex that has any."""
    of_neighbors = both.join(values.select(F.col("id").alias("dst"), *columns), on="dst")
    return of_neighbors.groupBy(F.col("src").alias("id")).agg(*[F.avg(c).alias(f"avg_{c}") for c in columns])
