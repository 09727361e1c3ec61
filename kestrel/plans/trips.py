"""Bike-trip jobs: busiest stations, station networks, distances, path metrics, idle gaps,
weighted clustering and station clusters.

Trips: distinct ``bike_trips`` rows (repeated trip ids are exact copies and count once).
The directed station graph has an edge for every distinct (from, to) pair of trips between
different stations; its vertices are all station ids appearing in trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import haversine_m
from kestrel.operators import relational
from kestrel.operators.graph import build, paths, reach, structure
from kestrel.operators.iterate import cut_lineage
from kestrel.sources import read_table


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_trips").distinct()


def station_graph_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = trips(spark, data_dir)
    v = build.endpoint_vertices(t, "from_station_id", "to_station_id")
    e = build.directed_simple(t, "from_station_id", "to_station_id")
    return v, e


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trips(spark, data_dir)
    c = t.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.min("from_station_name").alias("station_name"))
    return relational.rows_at_max(c, "n_trips").select("station_id", "station_name", "n_trips")


def station_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trips(spark, data_dir)
    c = t.groupBy("usertype", "from_station_id", "to_station_id").agg(F.count(F.lit(1)).alias("n_trips"))
    tot = t.groupBy("usertype").agg(F.count(F.lit(1)).alias("_tot"))
    return c.join(tot, on=c["usertype"].eqNullSafe(tot["usertype"])).select(
        c["usertype"], "from_station_id", "to_station_id", "n_trips", (F.col("n_trips") / F.col("_tot")).alias("share"))


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trips(spark, data_dir)
    g = t.groupBy("from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("n_trips"), F.first("from_latitude").alias("la1"), F.first("from_longitude").alias("lo1"),
        F.first("to_latitude").alias("la2"), F.first("to_longitude").alias("lo2"))
    return g.select("from_station_id", "to_station_id", "n_trips", haversine_m("la1", "lo1", "la2", "lo2").alias("distance_m"))


def strength(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trips(spark, data_dir)
    o = t.groupBy(F.col("from_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("out_trips"))
    i = t.groupBy(F.col("to_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("in_trips"))
    j = o.join(i, on="station_id", how="full").fillna(0, subset=["out_trips", "in_trips"])
    return j.select("station_id", "out_trips", "in_trips", (F.col("out_trips") + F.col("in_trips")).alias("total"))


def closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = station_graph_edges(spark, data_dir)
    return paths.closeness(e, v).withColumnRenamed("id", "station_id")


def betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = station_graph_edges(spark, data_dir)
    return paths.betweenness(e, v).withColumnRenamed("id", "station_id")


def diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and mean shortest path between stations, and the first pair of stations at the longest distance."""
    v, e = station_graph_edges(spark, data_dir)
    return reach.longest_distance(e, v).select(
        F.col("diameter").cast("int").alias("diameter"), F.try_divide(F.col("total").cast("double"), F.col("n_pairs")).alias("mean_distance"),
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), F.col("src").cast("int").alias("from_station"), F.col("dst").cast("int").alias("to_station"))


def mean_distance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shortest path between stations in the station graph of each rider type; all graphs share one search."""
    t = trips(spark, data_dir).select("usertype", "from_station_id", "to_station_id")
    end = lambda c: F.struct("usertype", F.col(c).alias("station"))
    graph = t.select(end("from_station_id").alias("from"), end("to_station_id").alias("to"))
    sums = reach.distance_sums(build.directed_simple(graph, "from", "to"), build.endpoint_vertices(graph, "from", "to"))
    total = F.sum("sum_dist").cast("double")
    return sums.groupBy("id.usertype").agg(F.count(F.lit(1)).alias("n_stations"), F.sum("reached").alias("n_pairs"), F.try_divide(total, F.sum("reached")).alias("mean_distance"))


def bikes_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and the least stock at midnight with which a station never runs out, per station and day.

    Bikes that arrive at a moment are there for those who leave at it, so the stock is lowest after
    a moment's last departure.  Events are summed by moment first: a busy station's day is one
    window of at most as many rows as it has different times.
    """
    t = trips(spark, data_dir)
    events = t.select(F.col("from_station_id").alias("station_id"), F.col("start_time").alias("at"), F.lit(1).alias("out"), F.lit(0).alias("in")).unionByName(
        t.select(F.col("to_station_id").alias("station_id"), F.col("stop_time").alias("at"), F.lit(0).alias("out"), F.lit(1).alias("in")))
    moments = events.groupBy("station_id", "at").agg(F.sum("out").alias("out"), F.sum("in").alias("in")).withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    days = moments.withColumn("stock", F.sum(F.col("in") - F.col("out")).over(so_far)).groupBy("station_id", "day").agg(
        F.sum("out").alias("departures"), F.sum("in").alias("arrivals"), F.greatest(-F.min("stock"), F.lit(0)).alias("bikes_needed"))
    return days.select("station_id", "day", "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net_change"), "bikes_needed")


def idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle seconds before each trip of a bike and whether the bike moved between trips."""
    t = trips(spark, data_dir).select("trip_id", "bike_id", "start_time", "stop_time", "from_station_id", "to_station_id")
    month = F.date_trunc("month", F.col("start_time").cast("timestamp"))
    g = relational.lag_within_key(t, "bike_id", ["start_time", "trip_id"], ["stop_time", "to_station_id"], month)
    idle = F.unix_seconds(F.col("start_time").cast("timestamp")) - F.unix_seconds(F.col("prev_stop_time").cast("timestamp"))
    return g.select("trip_id", "bike_id", idle.cast("long").alias("idle_seconds"),
                    F.when(F.col("prev_to_station_id").isNotNull(), F.col("prev_to_station_id") != F.col("from_station_id")).alias("moved"))


def weighted_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barrat weighted clustering: per vertex, sum over its triangles of the two incident weights
    divided by strength * (degree - 1)."""
    t = trips(spark, data_dir)
    links = cut_lineage(t.groupBy("from_station_id", "to_station_id").agg(F.count(F.lit(1)).alias("trips")))
    w = cut_lineage(build.undirected_weighted(links, "from_station_id", "to_station_id", "trips"))
    # A pair adds its weight at both ends, once for each triangle it is in: no triangle has to look up weights.
    # Triangles are dealt out by station before they are counted, so no task counts pairs and sorts for their joins at once.
    common = structure.edge_triangles(structure.triangles(w.select("a", "b")).repartition("x"))
    ends = w.join(common, on=["a", "b"], how="left").select(F.explode(F.array("a", "b")).alias("id"), "weight", "common")
    ks = ends.groupBy("id").agg(
        F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("strength"), F.sum(F.col("weight") * F.col("common")).alias("_num"))
    v = build.endpoint_vertices(links, "from_station_id", "to_station_id")
    j = v.join(ks, on="id", how="left").fillna(0, subset=["degree", "strength", "_num"])
    c = F.when(F.col("degree") >= 2, F.col("_num") / (F.col("strength") * (F.col("degree") - 1)))
    return j.select(F.col("id").alias("station_id"), F.col("degree").cast("long"), F.col("strength").cast("long"),
                    c.alias("weighted_transitivity"))


def station_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trips(spark, data_dir)
    return t.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.first("from_latitude").alias("lat"), F.first("from_longitude").alias("lon"))


def station_kmeans(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """k-means of station positions run to convergence, so each station's cluster has the nearest mean."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(station_points(spark, data_dir))
    model = KMeans(k=k, seed=seed, maxIter=500, tol=0.0, initMode="k-means||").fit(pts)
    return model.transform(pts).select("station_id", F.col("prediction").cast("int").alias("cluster"))


_TRIPS_SQL = "t AS (SELECT DISTINCT * FROM bike_trips)"

BUSIEST_STATIONS_SQL = "WITH " + _TRIPS_SQL + """,
c AS (SELECT from_station_id AS station_id, min(from_station_name) AS station_name, count(*) AS n_trips FROM t GROUP BY 1)
SELECT * FROM c WHERE n_trips = (SELECT max(n_trips) FROM c)
"""

STATION_GRAPH_SQL = "WITH " + _TRIPS_SQL + """,
c AS (SELECT usertype, from_station_id, to_station_id, count(*) AS n_trips FROM t GROUP BY ALL),
u AS (SELECT usertype, count(*) AS tot FROM t GROUP BY ALL)
SELECT c.usertype, from_station_id, to_station_id, n_trips, n_trips / tot::DOUBLE AS share
FROM c JOIN u ON c.usertype IS NOT DISTINCT FROM u.usertype
"""

GEO_DISTANCE_SQL = "WITH " + _TRIPS_SQL + """,
g AS (SELECT from_station_id, to_station_id, count(*) AS n_trips, any_value(from_latitude) AS la1, any_value(from_longitude) AS lo1,
  any_value(to_latitude) AS la2, any_value(to_longitude) AS lo2 FROM t GROUP BY ALL)
SELECT from_station_id, to_station_id, n_trips,
  2 * 6378137.0 * asin(least(1, sqrt(power(sin(radians(la2 - la1) / 2), 2) + cos(radians(la1)) * cos(radians(la2)) * power(sin(radians(lo2 - lo1) / 2), 2)))) AS distance_m
FROM g
"""

STRENGTH_SQL = "WITH " + _TRIPS_SQL + """,
s AS (SELECT from_station_id AS station_id FROM t UNION SELECT to_station_id FROM t)
SELECT station_id, (SELECT count(*) FROM t WHERE from_station_id = station_id) AS out_trips,
  (SELECT count(*) FROM t WHERE to_station_id = station_id) AS in_trips,
  (SELECT count(*) FROM t WHERE from_station_id = station_id) + (SELECT count(*) FROM t WHERE to_station_id = station_id) AS total
FROM s
"""

IDLE_GAPS_SQL = "WITH " + _TRIPS_SQL + """
SELECT trip_id, bike_id,
  CAST(epoch(start_time) - epoch(lag(stop_time) OVER w) AS BIGINT) AS idle_seconds,
  lag(to_station_id) OVER w <> from_station_id AS moved
FROM t WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, trip_id)
"""

WEIGHTED_TRANSITIVITY_SQL = "WITH " + _TRIPS_SQL + """,
w AS (SELECT least(from_station_id, to_station_id) AS a, greatest(from_station_id, to_station_id) AS b, count(*) AS w
      FROM t WHERE from_station_id <> to_station_id GROUP BY ALL),
bd AS (SELECT a AS s, b AS d, w FROM w UNION ALL SELECT b, a, w FROM w),
ks AS (SELECT s, count(*) AS k, sum(w) AS st FROM bd GROUP BY s),
num AS (SELECT x.s, sum((x.w + y.w) / 2.0) AS num FROM bd x JOIN bd y ON x.s = y.s AND x.d <> y.d
        JOIN w z ON z.a = least(x.d, y.d) AND z.b = greatest(x.d, y.d) GROUP BY x.s),
v AS (SELECT from_station_id AS id FROM t UNION SELECT to_station_id FROM t)
SELECT v.id AS station_id, coalesce(ks.k, 0) AS degree, CAST(coalesce(ks.st, 0) AS BIGINT) AS strength,
  CASE WHEN ks.k >= 2 THEN coalesce(num.num, 0) / (ks.st * (ks.k - 1)) END AS weighted_transitivity
FROM v LEFT JOIN ks ON ks.s = v.id LEFT JOIN num ON num.s = v.id
"""

BIKES_NEEDED_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
e AS (SELECT from_station_id AS station_id, start_time AS ts, -1 AS x FROM t UNION ALL SELECT to_station_id, stop_time, 1 FROM t),
r AS (SELECT *, ts::DATE AS day, sum(x) OVER (PARTITION BY station_id, ts::DATE ORDER BY ts, x DESC ROWS UNBOUNDED PRECEDING) AS stock FROM e)
SELECT station_id, day, count(*) FILTER (WHERE x = -1) AS departures, count(*) FILTER (WHERE x = 1) AS arrivals, CAST(sum(x) AS BIGINT) AS net_change,
  CAST(greatest(-min(stock), 0) AS BIGINT) AS bikes_needed FROM r GROUP BY station_id, day
"""
