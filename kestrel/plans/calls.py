"""Phone-call network jobs: homophily, neighbour features, propagation, centrality, cliques,
communities and churn prediction from network features.

The call graph: vertices are all subscribers; two customers are joined (undirected,
unweighted) when any call record links them in either direction; loops and repeats add
nothing.  It is built once per job from ``call_links`` and ``subscribers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import hash_fold, hash_uniform
from kestrel.operators import relational
from kestrel.operators.graph import build, centrality, cliques, components, paths, relabel, structure
from kestrel.operators.iterate import cut_lineage
from kestrel.operators.metrics import roc_auc, top_decile_lift
from kestrel.sources import read_table


# Fewer calls aren't worth a task of their own in the rounds of a clustering.
CALLS_PER_TASK = 20_000


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def call_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vertices(id, churn, future, plan), undirected edges(a < b)) restricted to subscribers."""
    subs = subscribers(spark, data_dir)
    v = subs.select(F.col("customer_id").alias("id"), "churn", "future", "plan")
    links = read_table(spark, data_dir, "call_links")
    und = build.undirected_simple(links, "from_id", "to_id")
    ids = v.select("id")
    und = und.join(ids.withColumnRenamed("id", "a"), on="a", how="left_semi").join(
        ids.withColumnRenamed("id", "b"), on="b", how="left_semi").select("a", "b")
    return v, und


def _labelled_pairs(v: DataFrame, und: DataFrame, col: str) -> DataFrame:
    la = v.select(F.col("id").alias("a"), F.col(col).alias("xa"))
    lb = v.select(F.col("id").alias("b"), F.col(col).alias("xb"))
    return und.join(la, on="a").join(lb, on="b")


def homophily(spark: SparkSession, data_dir: str) -> DataFrame:
    v, und = call_graph(spark, data_dir)
    e = _labelled_pairs(v, und, "churn")
    c = e.agg(F.count_if((F.col("xa") == 1) & (F.col("xb") == 1)).alias("m11"),
              F.count_if((F.col("xa") + F.col("xb")) == 1).alias("m10"),
              F.count_if((F.col("xa") == 0) & (F.col("xb") == 0)).alias("m00"),
              F.count(F.lit(1)).alias("_m"))
    n = v.agg(F.count(F.lit(1)).cast("double").alias("_n"), F.sum("churn").cast("double").alias("_n1"))
    j = c.crossJoin(n).withColumn("_p", F.try_divide(2 * F.col("_m"), F.col("_n") * (F.col("_n") - 1)))
    n0 = F.col("_n") - F.col("_n1")
    return j.select("m11", "m10", "m00",
                    F.try_divide(F.col("m11"), F.col("_p") * F.col("_n1") * (F.col("_n1") - 1) / 2).alias("dyadicity"),
                    F.try_divide(F.col("m10"), F.col("_p") * F.col("_n1") * n0).alias("heterophilicity"))


def relational_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _churn_of_neighbors(*call_graph(spark, data_dir))


def _churn_of_neighbors(v: DataFrame, und: DataFrame) -> DataFrame:
    both = build.both_directions(und)
    lab = v.select(F.col("id").alias("dst"), "churn")
    c = both.join(lab, on="dst").groupBy(F.col("src").alias("id")).agg(
        F.count_if(F.col("churn") == 1).alias("churn_neighbors"), F.count_if(F.col("churn") == 0).alias("stay_neighbors"),
        F.count(F.lit(1)).alias("_deg"))
    out = v.select("id").join(c, on="id", how="left").fillna(0, subset=["churn_neighbors", "stay_neighbors", "_deg"])
    return out.select(F.col("id").alias("customer_id"), "churn_neighbors", "stay_neighbors",
                      F.try_divide(F.col("churn_neighbors").cast("double"), F.col("_deg").cast("double")).alias("churn_share"))


def second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return _churn_two_steps_away(*call_graph(spark, data_dir))


def _churn_two_steps_away(v: DataFrame, und: DataFrame) -> DataFrame:
    walk = paths.two_step_walks(build.both_directions(und)).where(F.col("v") != F.col("w")).distinct()
    lab = v.select(F.col("id").alias("w"), "churn")
    c = walk.join(lab, on="w").groupBy(F.col("v").alias("id")).agg(
        F.count_if(F.col("churn") == 1).alias("churn2"), F.count_if(F.col("churn") == 0).alias("stay2"))
    out = v.select("id").join(c, on="id", how="left").fillna(0, subset=["churn2", "stay2"])
    return out.select(F.col("id").alias("customer_id"), "churn2", "stay2",
                      F.try_divide(F.col("churn2").cast("double"), (F.col("churn2") + F.col("stay2")).cast("double")).alias("churn2_share"))


def collective_inference(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    v, und = call_graph(spark, data_dir)
    res = centrality.neighbor_mean_rounds(build.both_directions(und), v.select("id", F.col("churn").alias("p")), rounds)
    return res.select(F.col("id").alias("customer_id"), F.col("p").alias("probability"))


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    v, und = call_graph(spark, data_dir)
    restart = v.where(F.col("churn") == 1).select("id", F.lit(1.0).alias("weight"))
    pr = centrality.pagerank(build.both_directions(und), v, 0.85, restart=restart)
    return pr.select(F.col("id").alias("customer_id"), "pagerank")


def assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    v, und = call_graph(spark, data_dir)
    both = build.both_directions(und)
    deg = structure.undirected_degree(und)
    j = both.join(deg.select(F.col("id").alias("src"), F.col("degree").alias("ks")), on="src").join(
        deg.select(F.col("id").alias("dst"), F.col("degree").alias("kd")), on="dst").join(
        v.select(F.col("id").alias("src"), F.col("churn").alias("cs")), on="src").join(
        v.select(F.col("id").alias("dst"), F.col("churn").alias("cd")), on="dst")
    r1 = structure.edge_pearson(j, "ks", "kd").select(F.col("r").alias("degree_assortativity"))
    r2 = structure.edge_pearson(j, "cs", "cd").select(F.col("r").alias("churn_assortativity"))
    return r1.crossJoin(r2)


def ego_size(spark: SparkSession, data_dir: str) -> DataFrame:
    v, und = call_graph(spark, data_dir)
    ball = paths.two_hop_ball(build.both_directions(und))
    c = ball.groupBy(F.col("v").alias("id")).agg(F.count(F.lit(1)).alias("_c"))
    n = v.agg(F.count(F.lit(1)).alias("_n"))
    out = v.select("id").join(c, on="id", how="left").fillna(0, subset=["_c"]).crossJoin(F.broadcast(n))
    return out.select(F.col("id").alias("customer_id"), (F.col("_c") + 1).alias("ego_size"),
                      F.try_divide(F.col("_c").cast("double"), (F.col("_n") - 1).cast("double")).alias("share"))


def eigenvector(spark: SparkSession, data_dir: str) -> DataFrame:
    v, und = call_graph(spark, data_dir)
    ev = centrality.eigenvector(build.both_directions(und), v)
    return ev.select(F.col("id").alias("customer_id"), "centrality")


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    _, und = call_graph(spark, data_dir)
    return cliques.maximal_cliques(und, 3)


def clique_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: how many maximal cliques of three or more hold them, and the largest size."""
    v, und = call_graph(spark, data_dir)
    mc = cliques.maximal_cliques(und, 3)
    per = mc.select(F.explode("members").alias("id"), "size").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_cliques"), F.max("size").alias("largest"))
    out = v.select("id").join(per, on="id", how="left").fillna(0, subset=["n_cliques", "largest"])
    return out.select(F.col("id").alias("customer_id"), F.col("n_cliques").cast("long"), F.col("largest").cast("int"))


def community_summary(spark: SparkSession, data_dir: str, min_size: int = 2) -> DataFrame:
    """Sizes of the greedy modularity communities with at least ``min_size`` members, and modularity."""
    v, und = call_graph(spark, data_dir)
    memb = components.greedy_modularity(und, v)
    return structure.community_summary(und, memb, min_size).select(
        F.col("community").alias("community"), F.col("size").cast("long"), "modularity")


def plan_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    v, und = call_graph(spark, data_dir)
    e = _labelled_pairs(v, und, "plan")
    counts = e.groupBy(F.least("xa", "xb").alias("plan_a"), F.greatest("xa", "xb").alias("plan_b")).agg(
        F.count(F.lit(1)).alias("edges"))
    q = structure.modularity(und, v.select("id", F.col("plan").alias("community")))
    return counts.crossJoin(F.broadcast(q))


def common_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, und = call_graph(spark, data_dir)
    common = structure.edge_triangles(structure.triangles(und))
    return und.join(common, on=["a", "b"], how="left").select("a", "b", F.coalesce("common", F.lit(0)).cast("long").alias("common"))


def components_of(spark: SparkSession, data_dir: str) -> DataFrame:
    v, und = call_graph(spark, data_dir)
    return components.connected_components(und, v)


def partition_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variation of information between the price-plan partition and the call-graph components."""
    v, und = call_graph(spark, data_dir)
    comp = components.connected_components(und, v)
    j = v.select("id", "plan").join(comp, on="id")
    n = j.agg(F.count(F.lit(1)).cast("double").alias("_n"))

    def entropy(counts: DataFrame) -> DataFrame:
        p = F.col("c") / F.col("_n")
        return counts.crossJoin(F.broadcast(n)).agg(F.coalesce(-F.sum(p * F.log(p)), F.lit(0.0)).alias("h"))

    ha = entropy(j.groupBy("plan").agg(F.count(F.lit(1)).alias("c"))).select(F.col("h").alias("h_a"))
    hb = entropy(j.groupBy("component").agg(F.count(F.lit(1)).alias("c"))).select(F.col("h").alias("h_b"))
    hab = entropy(j.groupBy("plan", "component").agg(F.count(F.lit(1)).alias("c"))).select(F.col("h").alias("h_ab"))
    r = ha.crossJoin(hb).crossJoin(hab)
    mi = F.col("h_a") + F.col("h_b") - F.col("h_ab")
    return r.select("h_a", "h_b", mi.alias("mutual_information"), (F.col("h_a") + F.col("h_b") - 2 * mi).alias("vi"))


def communities_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    v, und = call_graph(spark, data_dir)
    c = components.greedy_modularity(und, v)
    return c.select(F.col("id").alias("customer_id"), "community")


def communities_bridges(spark: SparkSession, data_dir: str, batch_share: float = 0.05) -> DataFrame:
    """Communities from cutting the highest-betweenness calls in batches; best modularity kept."""
    v, und = call_graph(spark, data_dir)
    c = components.edge_betweenness_split(und, v.select("id"), batch_share=batch_share)
    return c.select(F.col("id").alias("customer_id"), "community")


def communities_walk(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Random-walk (power iteration) clustering into ``k`` groups; customers without calls get NULL."""
    from pyspark.ml.clustering import PowerIterationClustering

    v, und = call_graph(spark, data_dir)
    und = cut_lineage(und)
    # The clustering keeps the partitions of its input, and a table of calls is so short that it has one or two.
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), und.count() // CALLS_PER_TASK)
    if tasks > 1:
        und = cut_lineage(und.repartition(tasks, "a"))
    pic = PowerIterationClustering(k=k, maxIter=30, initMode="degree", srcCol="a", dstCol="b", weightCol="w")
    assign = pic.assignClusters(und.withColumn("w", F.lit(1.0)))
    return v.select(F.col("id").alias("customer_id")).join(
        assign.select(F.col("id").alias("customer_id"), F.col("cluster").cast("int").alias("cluster")), on="customer_id", how="left")


def assortativity_test(spark: SparkSession, data_dir: str, reps: int = 1000, seed: int = 42) -> DataFrame:
    """Observed churn assortativity against ``reps`` random permutations of churn over subscribers.

    For 0/1 labels the edge Pearson r needs only the edges with two labelled ends and the number
    of labelled ends: with x = ends / 2m and y = 2 * both / 2m, r = (y - x^2) / (x - x^2).
    """
    v, und = call_graph(spark, data_dir)
    und = cut_lineage(und)
    m = und.count()
    churners = v.where(F.col("churn") == 1).select("id").distinct().count()
    x, y = F.col("ends") / F.lit(2.0 * m), 2 * F.col("both") / F.lit(2.0 * m)
    r = F.try_divide(y - x * x, x - x * x)
    a, b = F.col("xa") == 1, F.col("xb") == 1
    observed = _labelled_pairs(v, und, "churn").agg(F.count_if(a & b).alias("both"), (F.count_if(a) + F.count_if(b)).alias("ends")).select(r.alias("observed"))
    null = relabel.relabelled_edges(und, v, churners, reps, seed).select(r.alias("r"))
    # One row each.
    return null.crossJoin(F.broadcast(observed)).agg(
        F.first("observed").alias("observed"),
        F.percentile("r", 0.025).alias("null_lo"), F.percentile("r", 0.975).alias("null_hi"),
        (F.count_if(F.col("r") >= F.col("observed")) / F.count(F.lit(1))).alias("p_value"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of network features per current customer (churn = 0); NULL features become 0, an unknown ``future`` stays NULL."""
    v, und = call_graph(spark, data_dir)
    und = cut_lineage(und)  # every feature reads it, some more than once
    deg = structure.undirected_degree(und, v.select("id"))
    tri = structure.vertex_triangles(structure.triangles(und), v.select("id"))
    both = build.both_directions(und)
    restart = v.where(F.col("churn") == 1).select("id", F.lit(1.0).alias("weight"))
    ranks = centrality.pagerank_many(both, v, {"pagerank": None, "personalized_pagerank": restart}, 0.85)
    rn = _churn_of_neighbors(v, und).withColumnRenamed("customer_id", "id")
    so = _churn_two_steps_away(v, und).withColumnRenamed("customer_id", "id")
    k = F.col("degree").cast("double")
    t = (v.where(F.col("churn") == 0).select("id", "future")
         .join(deg, on="id", how="left").join(tri, on="id", how="left").join(rn, on="id", how="left")
         .join(so, on="id", how="left").join(ranks, on="id", how="left"))
    out = t.select(
        F.col("id").alias("customer_id"), F.col("degree").cast("long"), F.col("triangles").cast("long"),
        F.when(F.col("degree") >= 2, 2 * F.col("triangles") / (k * (k - 1))).otherwise(0.0).alias("transitivity"),
        F.col("churn_neighbors").cast("long"), F.col("churn_share").cast("double"),
        F.col("churn2").cast("long"), F.col("churn2_share").cast("double"),
        F.col("pagerank").cast("double"), F.col("personalized_pagerank").cast("double"), F.col("future").cast("int"))
    return out.fillna(0, subset=[c for c in out.columns if c != "future"])


def close_contacts(spark: SparkSession, data_dir: str, least_minutes: float = 120.0) -> DataFrame:
    """For every customer, those with whom they spent at least two hours on the phone."""
    ids = subscribers(spark, data_dir).select(F.col("customer_id").alias("id"))
    calls = read_table(spark, data_dir, "call_links").distinct().withColumn("minutes", F.coalesce("minutes", F.lit(0.0)))
    ties = build.undirected_weighted(calls, "from_id", "to_id", "minutes").withColumn("minutes", F.round("weight", 6))
    close = ties.where(F.col("minutes") >= least_minutes)
    known = close.join(ids.withColumnRenamed("id", "a"), on="a", how="left_semi").join(ids.withColumnRenamed("id", "b"), on="b", how="left_semi")
    both = known.select(F.col("a").alias("id"), F.col("b").alias("other"), "minutes").unionByName(known.select(F.col("b").alias("id"), F.col("a").alias("other"), "minutes"))
    per = both.groupBy("id").agg(F.sort_array(F.collect_list("other")).alias("contacts"), F.count(F.lit(1)).alias("n_contacts"), F.sum("minutes").alias("minutes"))
    return ids.join(per, on="id", how="left").select(
        F.col("id").alias("customer_id"), F.coalesce("contacts", F.array().cast("array<bigint>")).alias("contacts"),
        F.coalesce("n_contacts", F.lit(0)).cast("long").alias("n_contacts"), F.coalesce("minutes", F.lit(0.0)).alias("minutes"))


def neighbor_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average degree (as a share of all others), triangles and transitivity of each customer's contacts."""
    v, und = call_graph(spark, data_dir)
    local = structure.clustering(und, v).crossJoin(F.broadcast(v.agg(F.count(F.lit(1)).alias("n"))))
    values = local.select("id", F.try_divide(F.col("degree").cast("double"), F.col("n") - 1.0).alias("degree"), F.col("triangles").cast("double"),
                          F.coalesce("local", F.lit(0.0)).alias("transitivity"))
    names = ["degree", "triangles", "transitivity"]
    averages = structure.neighbor_averages(build.both_directions(und), values, names)
    return v.select("id").join(averages, on="id", how="left").select(F.col("id").alias("customer_id"), *[f"avg_{c}" for c in names])


def retention_list(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Current customers by their risk of leaving in the next period; the riskiest tenth is to be contacted.

    Customers are dealt into folds, and each fold is scored by a model fitted on the others, so
    nobody's own outcome affects their risk.  The features are those of ``feature_table``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = cut_lineage(feature_table(spark, data_dir).withColumn("fold", hash_fold(seed, folds, "customer_id")).withColumn("label", F.col("future").cast("double")))
    model = Pipeline(stages=[VectorAssembler(inputCols=STRUCTURAL + RELATIONAL, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                             LogisticRegression(maxIter=100, regParam=0.001)])
    scored = []
    for fold in range(folds):
        train, own = data.where((F.col("fold") != fold) & F.col("label").isNotNull()), data.where(F.col("fold") == fold)
        if train.select("label").distinct().count() < 2:  # nothing to tell apart
            scored.append(own.select("customer_id", F.lit(0.0).alias("risk")))
        else:
            scored.append(model.fit(train).transform(own).select("customer_id", vector_to_array("probability")[1].alias("risk")))
    risks = scored[0]
    for more in scored[1:]:
        risks = risks.unionByName(more)
    return relational.mark_top_share(cut_lineage(risks), "risk", "customer_id", 0.1, "contact")


STRUCTURAL = ["degree", "triangles", "transitivity", "pagerank"]
RELATIONAL = ["churn_neighbors", "churn_share", "churn2", "churn2_share", "personalized_pagerank"]


def churn_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Logistic models on structural, relational and all features plus a forest; held-out AUC and lift."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    ft = cut_lineage(feature_table(spark, data_dir).where(F.col("future").isNotNull()))
    ft = ft.withColumn("label", F.col("future").cast("double")).withColumn("_u", hash_uniform(seed, "customer_id"))
    train, test = ft.where(F.col("_u") < 0.8), ft.where(F.col("_u") >= 0.8)
    specs = {
        "structural": (STRUCTURAL, LogisticRegression(featuresCol="features", maxIter=100)),
        "relational": (RELATIONAL, LogisticRegression(featuresCol="features", maxIter=100)),
        "all": (STRUCTURAL + RELATIONAL, LogisticRegression(featuresCol="features", maxIter=100)),
        "forest": (STRUCTURAL + RELATIONAL, RandomForestClassifier(featuresCol="features", numTrees=100, maxDepth=5, seed=seed)),
    }
    out = None
    for name, (cols, est) in specs.items():
        pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                                StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True), est])
        # Both measures read the scores several times.
        pred = cut_lineage(pipe.fit(train).transform(test).select("label", vector_to_array("probability")[1].alias("score")))
        row = roc_auc(pred, "label", "score").crossJoin(top_decile_lift(pred, "label", "score")).select(
            F.lit(name).alias("model"), "auc", "top_decile_lift")
        out = row if out is None else out.unionByName(row)
    return out


_GRAPH_SQL = """
v AS (SELECT customer_id AS id, churn, plan FROM subscribers),
e AS (SELECT DISTINCT least(from_id, to_id) AS a, greatest(from_id, to_id) AS b FROM call_links
      WHERE from_id <> to_id AND least(from_id, to_id) IN (SELECT id FROM v) AND greatest(from_id, to_id) IN (SELECT id FROM v)),
bd AS (SELECT a AS src, b AS dst FROM e UNION ALL SELECT b, a FROM e)
"""

HOMOPHILY_SQL = "WITH " + _GRAPH_SQL + """,
l AS (SELECT va.churn + vb.churn AS k FROM e JOIN v va ON va.id = e.a JOIN v vb ON vb.id = e.b),
c AS (SELECT count(*) FILTER (WHERE k = 2) AS m11, count(*) FILTER (WHERE k = 1) AS m10, count(*) FILTER (WHERE k = 0) AS m00,
        count(*)::DOUBLE AS m FROM l),
n AS (SELECT count(*)::DOUBLE AS n, sum(churn)::DOUBLE AS n1 FROM v)
SELECT m11, m10, m00, m11 / nullif((2 * m / (n * (n - 1))) * n1 * (n1 - 1) / 2, 0) AS dyadicity,
  m10 / nullif((2 * m / (n * (n - 1))) * n1 * (n - n1), 0) AS heterophilicity FROM c, n
"""

RELATIONAL_NEIGHBOR_SQL = "WITH " + _GRAPH_SQL + """
SELECT v.id AS customer_id, count(*) FILTER (WHERE w.churn = 1) AS churn_neighbors, count(*) FILTER (WHERE w.churn = 0) AS stay_neighbors,
  CASE WHEN count(w.id) > 0 THEN (count(*) FILTER (WHERE w.churn = 1))::DOUBLE / count(w.id) END AS churn_share
FROM v LEFT JOIN bd ON bd.src = v.id LEFT JOIN v w ON w.id = bd.dst GROUP BY v.id
"""

SECOND_ORDER_SQL = "WITH " + _GRAPH_SQL + """,
w2 AS (SELECT DISTINCT x.src AS v, y.dst AS w FROM bd x JOIN bd y ON y.src = x.dst WHERE x.src <> y.dst)
SELECT v.id AS customer_id, count(*) FILTER (WHERE u.churn = 1) AS churn2, count(*) FILTER (WHERE u.churn = 0) AS stay2,
  CASE WHEN count(u.id) > 0 THEN (count(*) FILTER (WHERE u.churn = 1))::DOUBLE / count(u.id) END AS churn2_share
FROM v LEFT JOIN w2 ON w2.v = v.id LEFT JOIN v u ON u.id = w2.w GROUP BY v.id
"""

EGO_SIZE_SQL = "WITH " + _GRAPH_SQL + """,
w AS (SELECT src AS v, dst AS w FROM bd UNION SELECT x.src, y.dst FROM bd x JOIN bd y ON y.src = x.dst),
c AS (SELECT v, count(*) FILTER (WHERE w <> v) AS c FROM w GROUP BY v)
SELECT v.id AS customer_id, coalesce(c.c, 0) + 1 AS ego_size, coalesce(c.c, 0) / ((SELECT count(*) FROM v) - 1)::DOUBLE AS share
FROM v LEFT JOIN c ON c.v = v.id
"""

COMMON_CONTACTS_SQL = "WITH " + _GRAPH_SQL + """
SELECT e.a, e.b, (SELECT count(*) FROM bd x JOIN bd y ON x.dst = y.dst WHERE x.src = e.a AND y.src = e.b) AS common FROM e
"""

PLAN_CROSSING_SQL = "WITH " + _GRAPH_SQL + """,
pe AS (SELECT least(va.plan, vb.plan) AS plan_a, greatest(va.plan, vb.plan) AS plan_b, va.plan = vb.plan AS same, va.plan AS p
       FROM e JOIN v va ON va.id = e.a JOIN v vb ON vb.id = e.b),
m AS (SELECT count(*)::DOUBLE AS m FROM e),
d AS (SELECT v.plan, count(bd.src)::DOUBLE AS d FROM v LEFT JOIN bd ON bd.src = v.id GROUP BY v.plan),
l AS (SELECT p AS plan, count(*)::DOUBLE AS l FROM pe WHERE same GROUP BY p),
q AS (SELECT sum(coalesce(l.l, 0) / m.m - power(d.d / (2 * m.m), 2)) AS modularity FROM d LEFT JOIN l USING (plan), m)
SELECT plan_a, plan_b, count(*) AS edges, (SELECT modularity FROM q) AS modularity FROM pe GROUP BY ALL
"""

ASSORTATIVITY_SQL = "WITH " + _GRAPH_SQL + """,
dg AS (SELECT src AS id, count(*) AS k FROM bd GROUP BY src)
SELECT CASE WHEN var_pop(ds.k) > 0 AND var_pop(dd.k) > 0 THEN corr(ds.k, dd.k) END AS degree_assortativity,
  CASE WHEN var_pop(vs.churn) > 0 AND var_pop(vd.churn) > 0 THEN corr(vs.churn, vd.churn) END AS churn_assortativity
FROM bd JOIN dg ds ON ds.id = bd.src JOIN dg dd ON dd.id = bd.dst JOIN v vs ON vs.id = bd.src JOIN v vd ON vd.id = bd.dst
"""

NEIGHBOR_AVERAGES_SQL = "WITH " + _GRAPH_SQL + """,
d AS (SELECT v.id, count(bd.src) AS k FROM v LEFT JOIN bd ON bd.src = v.id GROUP BY v.id),
t AS (SELECT x.src AS id, count(*) / 2 AS t FROM bd x JOIN bd y ON y.src = x.dst JOIN bd z ON z.src = y.dst AND z.dst = x.src GROUP BY 1),
f AS (SELECT d.id, k / ((SELECT count(*) FROM v) - 1)::DOUBLE AS degree, coalesce(t, 0) AS triangles,
        CASE WHEN k < 2 THEN 0 ELSE 2 * coalesce(t, 0) / (k * (k - 1))::DOUBLE END AS transitivity FROM d LEFT JOIN t USING (id))
SELECT v.id AS customer_id, avg(f.degree) AS avg_degree, avg(f.triangles) AS avg_triangles, avg(f.transitivity) AS avg_transitivity
FROM v LEFT JOIN bd ON bd.src = v.id LEFT JOIN f ON f.id = bd.dst GROUP BY v.id
"""

CLOSE_CONTACTS_SQL = """
WITH v AS (SELECT customer_id AS id FROM subscribers),
t AS (SELECT least(from_id, to_id) AS a, greatest(from_id, to_id) AS b, round(sum(coalesce(minutes, 0)), 6) AS m
      FROM (SELECT DISTINCT * FROM call_links) WHERE from_id <> to_id GROUP BY ALL HAVING m >= 120),
k AS (SELECT * FROM t WHERE a IN (SELECT id FROM v) AND b IN (SELECT id FROM v)),
e AS (SELECT a AS id, b AS o, m FROM k UNION ALL SELECT b, a, m FROM k)
SELECT v.id AS customer_id, coalesce(list(o ORDER BY o) FILTER (WHERE o IS NOT NULL), []) AS contacts, count(o) AS n_contacts, coalesce(sum(m), 0) AS minutes
FROM v LEFT JOIN e USING (id) GROUP BY v.id
"""
