"""Work of fitted models: features are made once for all settings, and clustering uses many tasks."""

from datetime import datetime

from pyspark.ml.clustering import PowerIterationClustering

from kestrel.plans import calls


def test_clustering_uses_many_tasks(spark, tmp_path, monkeypatch):
    n = 60
    spark.createDataFrame([(i, 0, 0, "a") for i in range(n)], "customer_id long, churn int, future int, plan string").write.parquet(str(tmp_path / "subscribers.parquet"))
    spark.createDataFrame([(i, (i + d) % n) for i in range(n) for d in (1, 2)], "from_id long, to_id long").write.parquet(str(tmp_path / "call_links.parquet"))
    monkeypatch.setattr(calls, "CALLS_PER_TASK", 20)
    tasks, plain = [], PowerIterationClustering.assignClusters
    monkeypatch.setattr(PowerIterationClustering, "assignClusters", lambda self, data: tasks.append(data.rdd.getNumPartitions()) or plain(self, data))
    assert calls.communities_walk(spark, str(tmp_path), k=2).count() == n
    assert tasks == [6]
