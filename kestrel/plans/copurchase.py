"""Product co-purchase network jobs: degrees, dyads, triads, clustering, components, PageRank,
communities, roles, snapshots and reach of bestsellers.

Links are directed "bought A, then B" rows per snapshot date.  Unless a job says otherwise,
the network is the distinct (from_id, to_id) pairs with from_id != to_id over all dates,
and its vertices are all ids on either side of any row (loops included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.graph import build, centrality, components, structure
from kestrel.operators.iterate import cut_lineage
from kestrel.sources import read_table

BESTSELLER_MAX_RANK = 10


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "copurchases")


def network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vertices(id), distinct directed edges(src, dst) without loops)."""
    l = links(spark, data_dir)
    v = build.endpoint_vertices(l, "from_id", "to_id")
    e = build.directed_simple(l, "from_id", "to_id")
    return v, e


def degree(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = network(spark, data_dir)
    d = structure.directed_degrees(e, v)
    return d.select(F.col("id").alias("product_id"), F.col("in_degree").cast("long"), F.col("out_degree").cast("long"),
                    F.col("all_degree").cast("long"))


def dyads(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = network(spark, data_dir)
    return structure.dyad_census(e, v.agg(F.count(F.lit(1)).alias("n")))


def triad_census(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = network(spark, data_dir)
    return structure.triad_census(e, v)


def lead_products(spark: SparkSession, data_dir: str, more_out: int = 3, fewer_in: int = 3) -> DataFrame:
    """Products with many outgoing and few incoming links: their links on each date, and to better or worse sellers."""
    rows = links(spark, data_dir)
    _, e = network(spark, data_dir)
    out, into = (e.groupBy(F.col(end).alias("id")).agg(F.count(F.lit(1)).alias(f"{end}_links")) for end in ("src", "dst"))
    lead = out.join(into, on="id", how="left").where((F.col("src_links") > more_out) & (F.coalesce("dst_links", F.lit(0)) < fewer_in)).select("id")
    edges = rows.where("from_id != to_id").select(F.col("from_id").alias("src"), F.col("to_id").alias("dst"), "purchase_date", "salesrank_from", "salesrank_to")
    worse = F.col("salesrank_from") <= F.col("salesrank_to")
    daily = build.incident_edges(edges, lead, "out").groupBy("src", "purchase_date", "dst").agg(F.bool_or(worse).alias("worse"))
    counts = daily.groupBy(F.col("src").alias("id"), "purchase_date").agg(
        F.count(F.lit(1)).alias("out_links"), F.count_if("worse").alias("to_worse"), F.count_if(~F.col("worse")).alias("to_better"))
    grid = lead.crossJoin(rows.select("purchase_date").distinct())  # one row for each product and snapshot
    return grid.join(counts, on=["id", "purchase_date"], how="left").fillna(0).withColumnRenamed("id", "product_id")


def roles(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = network(spark, data_dir)
    d = structure.directed_degrees(e, v).where((F.col("in_degree") > 0) & (F.col("out_degree") > 0))
    l = links(spark, data_dir)
    ranks = l.select(F.col("from_id").alias("id"), F.col("salesrank_from").alias("r")).unionByName(
        l.select(F.col("to_id").alias("id"), F.col("salesrank_to").alias("r"))).groupBy("id").agg(F.min("r").alias("best_rank"))
    return d.join(ranks, on="id", how="left").select(
        F.col("id").alias("product_id"), F.col("in_degree").cast("long"), F.col("out_degree").cast("long"),
        (F.col("in_degree") / F.col("out_degree")).alias("io_ratio"), "best_rank")


def top_quantile(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Vertices above the q-quantile of in- and of out-degree, ranked, side by side by rank.

    The ranked lists hold only the top (1 - q) share of vertices.
    """
    v, e = network(spark, data_dir)
    d = structure.directed_degrees(e, v)
    out = None
    for kind in ("in", "out"):
        col = f"{kind}_degree"
        cut = d.agg(F.percentile(F.col(col).cast("double"), q).alias("_q"))
        top = d.crossJoin(F.broadcast(cut)).where(F.col(col) > F.col("_q"))
        w = Window.orderBy(F.desc(col), "id")
        # The top share is small by construction; numbering it in one partition is bounded by it.
        ranked = top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("id").alias(f"{kind}_product"),
                            F.col(col).cast("long").alias(col))
        out = ranked if out is None else out.join(ranked, on="rank", how="full")
    return out.select("rank", "in_product", "in_degree", "out_product", "out_degree")


def undirected(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    l = links(spark, data_dir)
    return build.endpoint_vertices(l, "from_id", "to_id"), build.undirected_simple(l, "from_id", "to_id")


def transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    v, und = undirected(spark, data_dir)
    c = structure.clustering(und, v)
    return c.select(F.col("id").alias("product_id"), "degree", "triangles", "local", "global_transitivity")


def components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    v, und = undirected(spark, data_dir)
    comp = cut_lineage(components.connected_components(und, v))
    deg = structure.undirected_degree(und, v)
    stats = comp.join(deg, on="id").groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.min("degree").alias("min_degree"))
    return comp.join(stats, on="component").select(F.col("id").alias("product_id"), "component", "size",
                                                   F.col("min_degree").cast("long"))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = network(spark, data_dir)
    return centrality.pagerank(e, v, 0.85).select(F.col("id").alias("product_id"), "pagerank")


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    v, und = undirected(spark, data_dir)
    return components.greedy_modularity(und, v).select(F.col("id").alias("product_id"), "community")


def random_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed reciprocity and transitivity beside G(n, p) expectations of the same density."""
    v, e = network(spark, data_dir)
    und = e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    n = v.agg(F.count(F.lit(1)).cast("double").alias("n"))
    m = e.agg(F.count(F.lit(1)).cast("double").alias("m"))
    mu = und.agg(F.count(F.lit(1)).cast("double").alias("mu"))
    base = n.crossJoin(m).crossJoin(mu).crossJoin(structure.reciprocity(e)).crossJoin(structure.global_transitivity(und))
    nn = F.col("n") * (F.col("n") - 1)
    rows = F.explode(F.array(
        F.struct(F.lit("reciprocity").alias("metric"), F.col("reciprocity").alias("observed"),
                 F.try_divide(F.col("m"), nn).alias("random_expected")),
        F.struct(F.lit("transitivity").alias("metric"), F.col("transitivity").alias("observed"),
                 F.try_divide(2 * F.col("mu"), nn).alias("random_expected")),
        F.struct(F.lit("path_length").alias("metric"), F.lit(None).cast("double").alias("observed"),
                 F.try_divide(F.log(F.col("n")), F.log(2 * F.col("mu") / F.col("n"))).alias("random_expected")),
    )).alias("r")
    return base.select(rows).select("r.*")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, density, reciprocity and transitivity per snapshot date, all dates in one job.

    The date is part of every join and grouping key, including the triangle listing.
    """
    l = links(spark, data_dir)
    e = l.where(F.col("from_id") != F.col("to_id")).select(
        F.col("purchase_date").alias("t"), F.col("from_id").alias("src"), F.col("to_id").alias("dst")).distinct()
    verts = e.select("t", F.col("src").alias("id")).unionByName(e.select("t", F.col("dst").alias("id"))).distinct()
    nv = verts.groupBy("t").agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = e.groupBy("t").agg(F.count(F.lit(1)).alias("n_edges"))
    rev = e.select("t", F.col("dst").alias("src"), F.col("src").alias("dst"))
    recip = e.join(rev, on=["t", "src", "dst"], how="left_semi").groupBy("t").agg(F.count(F.lit(1)).alias("_r"))
    und = e.select("t", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    deg = und.select("t", F.col("a").alias("id")).unionByName(und.select("t", F.col("b").alias("id"))).groupBy("t", "id").agg(
        F.count(F.lit(1)).alias("k"))
    triples = deg.groupBy("t").agg(F.sum(F.col("k") * (F.col("k") - 1) / 2).alias("_triples"))
    # Triangles per date with degree-ordered orientation.
    da = deg.select("t", F.col("id").alias("a"), F.col("k").alias("ka"))
    db = deg.select("t", F.col("id").alias("b"), F.col("k").alias("kb"))
    j = und.join(da, on=["t", "a"]).join(db, on=["t", "b"])
    first = (F.col("ka") < F.col("kb")) | ((F.col("ka") == F.col("kb")) & (F.col("a") < F.col("b")))
    o = j.select("t", F.when(first, F.col("a")).otherwise(F.col("b")).alias("u"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("v"))
    wedges = o.select("t", F.col("u").alias("x"), F.col("v").alias("y")).join(
        o.select("t", F.col("u").alias("x"), F.col("v").alias("z")), on=["t", "x"]).where(F.col("y") != F.col("z"))
    tri = wedges.join(o.select("t", F.col("u").alias("y"), F.col("v").alias("z")), on=["t", "y", "z"]).groupBy("t").agg(
        F.count(F.lit(1)).alias("_tri"))
    out = nv.join(ne, on="t").join(recip, on="t", how="left").join(triples, on="t", how="left").join(tri, on="t", how="left")
    nn = F.col("n_vertices").cast("double") * (F.col("n_vertices") - 1)
    return out.select(
        F.col("t").alias("purchase_date"), "n_vertices", "n_edges", F.try_divide(F.col("n_edges").cast("double"), nn).alias("density"),
        F.try_divide(F.coalesce("_r", F.lit(0)).cast("double"), F.col("n_edges").cast("double")).alias("reciprocity"),
        F.when(F.col("_triples") > 0, 3 * F.coalesce("_tri", F.lit(0)) / F.col("_triples")).alias("transitivity"))


def bestseller_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, products reaching a bestseller within two directed steps: fewest hops and how many.

    Two-step paths are joined through their middle product against edges into bestsellers
    only, so the work per middle product is its in-degree times at most ten bestsellers.
    """
    l = links(spark, data_dir)
    e = l.where(F.col("from_id") != F.col("to_id")).select(
        F.col("purchase_date").alias("t"), F.col("from_id").alias("src"), F.col("to_id").alias("dst")).distinct()
    best = l.select(F.col("purchase_date").alias("t"), F.col("from_id").alias("id"), F.col("salesrank_from").alias("r")).unionByName(
        l.select(F.col("purchase_date").alias("t"), F.col("to_id").alias("id"), F.col("salesrank_to").alias("r"))).where(
        F.col("r").between(1, BESTSELLER_MAX_RANK)).select("t", "id").distinct()
    into_best = e.join(best.select("t", F.col("id").alias("dst")), on=["t", "dst"], how="left_semi")
    one = into_best.select("t", F.col("src").alias("p"), F.col("dst").alias("b"), F.lit(1).alias("h"))
    two = e.select("t", F.col("src").alias("p"), F.col("dst").alias("u")).join(
        into_best.select("t", F.col("src").alias("u"), F.col("dst").alias("b")), on=["t", "u"]).select(
        "t", "p", "b", F.lit(2).alias("h"))
    reach = one.unionByName(two).where(F.col("p") != F.col("b"))
    reach = reach.join(best.select("t", F.col("id").alias("p")), on=["t", "p"], how="left_anti")
    return reach.groupBy("t", "p").agg(F.min("h").alias("hops"), F.count_distinct("b").alias("n_reached")).select(
        F.col("t").alias("purchase_date"), F.col("p").alias("product_id"), F.col("hops").cast("int"), "n_reached")


_NET_SQL = """
v AS (SELECT from_id AS id FROM copurchases UNION SELECT to_id FROM copurchases),
e AS (SELECT DISTINCT from_id AS src, to_id AS dst FROM copurchases WHERE from_id <> to_id)
"""

DEGREE_SQL = "WITH " + _NET_SQL + """,
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e)
SELECT v.id AS product_id, (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree, (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree,
  (SELECT count(*) FROM u WHERE u.a = v.id OR u.b = v.id) AS all_degree FROM v
"""

DYADS_SQL = "WITH " + _NET_SQL + """,
p AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS c FROM e GROUP BY ALL)
SELECT (SELECT count(*) FROM v) AS n, count(*) FILTER (WHERE c = 2) AS mutual, count(*) FILTER (WHERE c = 1) AS asymmetric,
  CAST((SELECT count(*) FROM v)::HUGEINT * ((SELECT count(*) FROM v) - 1) / 2 - count(*) AS DECIMAL(38,0)) AS null_pairs FROM p
"""

ROLES_SQL = "WITH " + _NET_SQL + """,
d AS (SELECT v.id, (SELECT count(*) FROM e WHERE e.dst = v.id) AS i, (SELECT count(*) FROM e WHERE e.src = v.id) AS o FROM v),
r AS (SELECT id, min(r) AS best_rank FROM (SELECT from_id AS id, salesrank_from AS r FROM copurchases UNION ALL SELECT to_id, salesrank_to FROM copurchases) GROUP BY id)
SELECT d.id AS product_id, i AS in_degree, o AS out_degree, i / o AS io_ratio, r.best_rank FROM d LEFT JOIN r USING (id) WHERE i > 0 AND o > 0
"""

TRANSITIVITY_SQL = """
WITH v AS (SELECT from_id AS id FROM copurchases UNION SELECT to_id FROM copurchases),
u AS (SELECT DISTINCT least(from_id, to_id) AS a, greatest(from_id, to_id) AS b FROM copurchases WHERE from_id <> to_id),
bd AS (SELECT a AS s, b AS d FROM u UNION ALL SELECT b, a FROM u),
k AS (SELECT v.id, count(bd.s) AS k FROM v LEFT JOIN bd ON bd.s = v.id GROUP BY v.id),
t AS (SELECT x.s AS id, count(*) / 2 AS t FROM bd x JOIN bd y ON x.s = y.s AND x.d < y.d JOIN u ON u.a = least(x.d, y.d) AND u.b = greatest(x.d, y.d) GROUP BY x.s),
g AS (SELECT sum(coalesce(t.t * 2, 0))::DOUBLE AS tt, sum(k.k * (k.k - 1) / 2) AS triples FROM k LEFT JOIN t USING (id))
SELECT k.id AS product_id, k.k AS degree, CAST(coalesce(t.t * 2, 0) AS BIGINT) AS triangles,
  CASE WHEN k.k >= 2 THEN 2 * coalesce(t.t * 2, 0) / (k.k * (k.k - 1)) END AS local,
  (SELECT tt / triples FROM g) AS global_transitivity
FROM k LEFT JOIN t USING (id)
"""

SNAPSHOTS_SQL = """
WITH e AS (SELECT DISTINCT purchase_date AS t, from_id AS src, to_id AS dst FROM copurchases WHERE from_id <> to_id),
vv AS (SELECT t, src AS id FROM e UNION SELECT t, dst FROM e),
u AS (SELECT DISTINCT t, least(src, dst) AS a, greatest(src, dst) AS b FROM e),
bd AS (SELECT t, a AS s, b AS d FROM u UNION ALL SELECT t, b, a FROM u),
k AS (SELECT t, s, count(*) AS k FROM bd GROUP BY ALL),
tri AS (SELECT x.t, count(*) AS c FROM u x JOIN u y ON x.t = y.t AND x.a = y.a AND x.b < y.b JOIN u z ON z.t = x.t AND z.a = x.b AND z.b = y.b GROUP BY x.t)
SELECT n.t AS purchase_date, n.nv AS n_vertices, m.ne AS n_edges, m.ne / (n.nv * (n.nv - 1))::DOUBLE AS density,
  (SELECT count(*) FROM e e1 JOIN e e2 ON e1.t = e2.t AND e1.src = e2.dst AND e1.dst = e2.src WHERE e1.t = n.t)::DOUBLE / m.ne AS reciprocity,
  CASE WHEN (SELECT sum(k * (k - 1) / 2) FROM k WHERE k.t = n.t) > 0 THEN
    3 * coalesce((SELECT tri.c FROM tri WHERE tri.t = n.t), 0) / (SELECT sum(k * (k - 1) / 2) FROM k WHERE k.t = n.t) END AS transitivity
FROM (SELECT t, count(*) AS nv FROM vv GROUP BY t) n JOIN (SELECT t, count(*) AS ne FROM e GROUP BY t) m USING (t)
"""

BESTSELLER_REACH_SQL = """
WITH e AS (SELECT DISTINCT purchase_date AS t, from_id AS src, to_id AS dst FROM copurchases WHERE from_id <> to_id),
b AS (SELECT DISTINCT t, id FROM (SELECT purchase_date AS t, from_id AS id, salesrank_from AS r FROM copurchases
        UNION ALL SELECT purchase_date, to_id, salesrank_to FROM copurchases) WHERE r BETWEEN 1 AND 10),
r AS (SELECT e.t, e.src AS p, e.dst AS bs, 1 AS h FROM e JOIN b ON b.t = e.t AND b.id = e.dst
      UNION ALL SELECT x.t, x.src, y.dst, 2 FROM e x JOIN e y ON y.t = x.t AND y.src = x.dst JOIN b ON b.t = y.t AND b.id = y.dst)
SELECT t AS purchase_date, p AS product_id, CAST(min(h) AS INTEGER) AS hops, count(DISTINCT bs) AS n_reached FROM r
WHERE p <> bs AND NOT EXISTS (SELECT 1 FROM b WHERE b.t = r.t AND b.id = r.p) GROUP BY ALL
"""

RANDOM_BASELINE_SQL = "WITH " + _NET_SQL + """,
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
bd AS (SELECT a AS s, b AS d FROM u UNION ALL SELECT b, a FROM u),
k AS (SELECT s, count(*) AS k FROM bd GROUP BY s),
tri AS (SELECT count(*) AS t FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b),
c AS (SELECT (SELECT count(*) FROM v)::DOUBLE AS n, (SELECT count(*) FROM e)::DOUBLE AS m, (SELECT count(*) FROM u)::DOUBLE AS mu,
        (SELECT count(*) FROM e e1 JOIN e e2 ON e1.src = e2.dst AND e1.dst = e2.src)::DOUBLE AS r,
        (SELECT sum(k * (k - 1) / 2) FROM k)::DOUBLE AS triples, (SELECT t FROM tri)::DOUBLE AS t)
SELECT 'reciprocity' AS metric, r / m AS observed, m / (n * (n - 1)) AS random_expected FROM c
UNION ALL SELECT 'transitivity', CASE WHEN triples > 0 THEN 3 * t / triples END, 2 * mu / (n * (n - 1)) FROM c
UNION ALL SELECT 'path_length', NULL::DOUBLE, ln(n) / ln(2 * mu / n) FROM c
"""

TOP_QUANTILE_SQL = "WITH " + _NET_SQL + """,
d AS (SELECT v.id, (SELECT count(*) FROM e WHERE e.dst = v.id) AS i, (SELECT count(*) FROM e WHERE e.src = v.id) AS o FROM v),
qi AS (SELECT quantile_cont(i, 0.99) AS q FROM d), qo AS (SELECT quantile_cont(o, 0.99) AS q FROM d),
ri AS (SELECT CAST(row_number() OVER (ORDER BY i DESC, id) AS INTEGER) AS rank, id AS in_product, i AS in_degree FROM d, qi WHERE i > qi.q),
ro AS (SELECT CAST(row_number() OVER (ORDER BY o DESC, id) AS INTEGER) AS rank, id AS out_product, o AS out_degree FROM d, qo WHERE o > qo.q)
SELECT coalesce(ri.rank, ro.rank) AS rank, in_product, in_degree, out_product, out_degree FROM ri FULL JOIN ro ON ri.rank = ro.rank
"""

LEAD_PRODUCTS_SQL = """
WITH e AS (SELECT DISTINCT from_id, to_id FROM copurchases WHERE from_id <> to_id),
l AS (SELECT from_id AS id FROM e GROUP BY 1 HAVING count(*) > 3 AND (SELECT count(*) FROM e i WHERE i.to_id = e.from_id) < 3),
d AS (SELECT from_id AS id, to_id, purchase_date, bool_or(salesrank_from <= salesrank_to) AS worse FROM copurchases WHERE from_id <> to_id GROUP BY ALL)
SELECT l.id AS product_id, p.purchase_date, count(d.to_id) AS out_links, count(*) FILTER (WHERE worse) AS to_worse, count(*) FILTER (WHERE NOT worse) AS to_better
FROM l CROSS JOIN (SELECT DISTINCT purchase_date FROM copurchases) p LEFT JOIN d ON d.id = l.id AND d.purchase_date = p.purchase_date GROUP BY ALL
"""
