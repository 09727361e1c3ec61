"""Models and heuristics judged by what they must achieve on held-out data or by their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.graph import structure
from kestrel.plans import calls, copurchase, listings, posts, trips


def test_spam_models_accuracy(spark, data_dir):
    for job in (posts.spam_naive_bayes, posts.spam_svm):
        out = job(spark, data_dir).toPandas()
        assert (out["is_spam"] == out["prediction"]).mean() >= 0.9
    unl = posts.spam_classifier(spark, data_dir)
    assert unl.count() == posts.load(spark, data_dir).where("is_spam is null").count()


def test_churn_model(spark, data_dir):
    out = {r["model"]: r for r in calls.churn_model(spark, data_dir).collect()}
    assert out["all"]["auc"] >= 0.65 and out["all"]["top_decile_lift"] >= 1.5


def test_price_forest_error(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = listings.price_forest(spark, d).toPandas()
    mdape = (abs(out["prediction"] - out["salescloseprice"]) / out["salescloseprice"]).median()
    assert mdape <= 0.2


def test_station_kmeans_is_a_fixed_point(spark, data_dir):
    lab = trips.station_kmeans(spark, data_dir).toPandas()
    pts = trips.station_points(spark, data_dir).toPandas().merge(lab, on="station_id")
    cent = pts.groupby("cluster")[["lat", "lon"]].mean()
    assert len(cent) == 8
    d = ((pts[["lat", "lon"]].to_numpy()[:, None, :] - cent.to_numpy()[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(pts)), pts["cluster"].map({c: i for i, c in enumerate(cent.index)}).to_numpy()]
    assert (own <= d.min(axis=1) + 1e-12).all()


@pytest.mark.parametrize("job,graph", [(calls.communities_greedy, "calls"), (copurchase.communities, "copurchase")])
def test_communities_connected_and_modular(spark, data_dir, job, graph):
    from kestrel.operators.graph import components

    if graph == "calls":
        v, und = calls.call_graph(spark, data_dir)
        memb = job(spark, data_dir).withColumnRenamed("customer_id", "id")
    else:
        v, und = copurchase.undirected(spark, data_dir)
        memb = job(spark, data_dir).withColumnRenamed("product_id", "id")
    q = structure.modularity(und, memb).first()["modularity"]
    assert q >= 0.3
    ca = memb.select(F.col("id").alias("a"), F.col("community").alias("ca"))
    cb = memb.select(F.col("id").alias("b"), F.col("community").alias("cb"))
    inner = und.join(ca, on="a").join(cb, on="b").where(F.col("ca") == F.col("cb")).select("a", "b")
    comp = components.connected_components(inner, v.select("id"))
    pieces = comp.join(memb, on="id").groupBy("community").agg(F.count_distinct("component").alias("k"))
    assert pieces.where("k > 1").count() == 0
