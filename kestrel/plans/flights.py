"""Flight feed jobs: typed ingest, current versions, enrichment, summaries and statistics.

The raw feed delivers one row per flight load.  Delay and duration columns arrive as text
(with an ``NA`` token), exact repeats occur, and a flight can be reloaded later with
corrected values.  Two views are used throughout:

- *distinct rows*: exact repeats collapsed, every load kept;
- *current flights*: per flight identity (year, month, day, carrier, flight, origin) the
  load with the greatest ``loaded_at``.

Both are built once here and shared by the jobs.  Every job takes ``(spark, data_dir)``,
where ``data_dir`` holds ``flights.parquet`` and the dimension tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import hash_uniform, int_from_text, is_bad_integer_text
from kestrel.operators import relational, stats
from kestrel.operators.graph import reach
from kestrel.report import report
from kestrel.session import scratch_path
from kestrel.sources import read_table

IDENTITY = ["year", "month", "day", "carrier", "flight", "origin"]
ROW_KEY = IDENTITY + ["loaded_at"]
TEXT_MEASURES = ["dep_delay", "arr_delay", "air_time"]

# Declared schema of the raw feed, so reading never runs an inference pass.
FEED_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("dep_time", T.IntegerType()),
    T.StructField("dep_delay", T.StringType()),
    T.StructField("arr_time", T.IntegerType()),
    T.StructField("arr_delay", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("tailnum", T.StringType()),
    T.StructField("flight", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("air_time", T.StringType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

TYPED_COLUMNS = [
    "flight_date", "year", "month", "day", "dep_time", "dep_delay", "arr_time", "arr_delay",
    "carrier", "tailnum", "flight", "origin", "dest", "air_time", "distance", "hour", "minute", "loaded_at",
]

# Public holidays counted by the holiday report: (month, day, name), for 2023 and 2024.
HOLIDAYS = [(1, 1, "New Year"), (7, 4, "Independence Day"), (11, 11, "Veterans Day"), (12, 25, "Christmas")]
HOLIDAY_YEARS = [2023, 2024]


# --------------------------------------------------------------------------- shared views

def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights", FEED_SCHEMA)


def typed(raw: DataFrame) -> DataFrame:
    """Integers from the text measures, and the flight date; absent columns are skipped."""
    have = set(raw.columns)
    cols = [F.make_date("year", "month", "day").alias("flight_date")]
    for c in [f.name for f in FEED_SCHEMA.fields]:
        if c in have:
            cols.append(int_from_text(c).alias(c) if c in TEXT_MEASURES else F.col(c))
    return raw.select(*cols)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_feed(spark, data_dir).distinct()


def current_flights(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Newest load per flight identity, typed.

    ``columns`` names the feed columns a job needs besides the identity; only those are
    carried through the newest-row aggregate, so the Parquet scan reads only them.
    """
    raw = raw_feed(spark, data_dir)
    if columns is not None:
        raw = raw.select(*IDENTITY, "loaded_at", *[c for c in columns if c not in IDENTITY and c != "loaded_at"])
    return typed(relational.latest_per_key(raw, IDENTITY, ["loaded_at"]))


# --------------------------------------------------------------------------- ingest and versions

def ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed flight table without exact repeats, written as Parquet and read back.

    Overwriting the same folder from the same input gives the same table on every rerun.
    """
    table = typed(distinct_rows(spark, data_dir)).withColumn("is_cancelled", F.col("dep_time").isNull())
    path = out_path or scratch_path(spark, "flights_typed")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_loads(spark: SparkSession, feed: DataFrame, table_path: str, batch_col: str = "load_batch") -> str:
    """Add a delivery of the feed to a flight table kept as a log with one partition per delivery.

    A delivery is named by its number of rows and the sum of all their hashes, in which repeated
    rows count too.  Merging it again replaces its own partition and changes nothing; a later
    delivery of the same period is a partition of its own, so no row is lost however the feed is
    cut.  Returns the name.
    """
    row_hash = F.xxhash64(*feed.columns, *[F.col(c).isNull() for c in feed.columns]).cast("decimal(28,0)")
    rows = feed.agg(F.count(F.lit(1)), F.sum(row_hash), F.min("loaded_at")).first()
    name = f"{rows[0]}-{rows[1]}-{rows[2]:%Y%m%d%H%M%S}" if rows[0] else "empty"
    (feed.withColumn(batch_col, F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).parquet(table_path))
    return name


def current_table(spark: SparkSession, table_path: str, batch_col: str = "load_batch") -> DataFrame:
    """The upsert target's state: newest load per identity over all merged deliveries.

    Newest-wins by ``loaded_at`` is a max, so the order of deliveries doesn't matter, and rows
    delivered twice are exact repeats, which collapse.
    """
    schema = T.StructType(FEED_SCHEMA.fields + [T.StructField(batch_col, T.StringType())])
    log = spark.read.schema(schema).parquet(table_path).drop(batch_col)
    return typed(relational.latest_per_key(log, IDENTITY, ["loaded_at"]))


def latest_version(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the feed into a keyed table and return the current rows."""
    path = table_path or scratch_path(spark, "flights_current")
    merge_loads(spark, raw_feed(spark, data_dir), path)
    return current_table(spark, path).select(*TYPED_COLUMNS)


def cast_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every distinct row: 'bad' when a measure's text is not an integer or 'NA'.

    Clean and bad rows are written to separate folders (``status=clean`` and ``status=bad``)
    under ``out_dir``, by default a new folder in the session's shared one, and their numbers are
    reported.
    """
    rows = distinct_rows(spark, data_dir)
    bad = F.filter(
        F.array(*[F.when(is_bad_integer_text(c), F.lit(c)) for c in TEXT_MEASURES]),
        lambda x: x.isNotNull(),
    )
    out = rows.withColumn("bad_columns", bad).withColumn(
        "status", F.when(F.size("bad_columns") > 0, F.lit("bad")).otherwise(F.lit("clean"))
    )
    path = out_dir or scratch_path(spark, "flights_quarantine")
    out.write.mode("overwrite").partitionBy("status").parquet(path)
    stored = spark.read.schema(out.schema).parquet(path)
    report("flight rows by status", status_counts(stored))
    return stored.select(*ROW_KEY, "status", "bad_columns")


def status_counts(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


# --------------------------------------------------------------------------- enrichment and joins

def shortest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest way in miles between every pair of airports, direct or with changes."""
    routes = raw_feed(spark, data_dir).where("origin != dest AND distance > 0").select(
        F.col("origin").alias("src"), F.col("dest").alias("dst"), F.col("distance").cast("long").alias("length"))
    return reach.shortest_ways(routes).select(F.col("src").alias("origin"), F.col("dst").alias("dest"), F.col("length").alias("miles"), "legs", "path")


def airport_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination airport name and time zone for every distinct flight row; unknown codes keep NULLs.

    The airport list is a dimension table: Spark broadcasts it when its size statistics are
    under the broadcast threshold and shuffles otherwise.
    """
    airports = read_table(spark, data_dir, "airports").select(
        F.col("faa").alias("dest"), F.col("name").alias("dest_name"),
        F.col("tz").alias("dest_tz"), F.col("tzone").alias("dest_tzone"),
    )
    rows = distinct_rows(spark, data_dir).select(*ROW_KEY, "dest")
    return rows.join(airports, on="dest", how="left").select(*ROW_KEY, "dest", "dest_name", "dest_tz", "dest_tzone")


def plane_age(spark: SparkSession, data_dir: str) -> DataFrame:
    planes = read_table(spark, data_dir, "planes").select(
        "tailnum", F.col("year").alias("plane_year"), "seats", "manufacturer"
    )
    cur = current_flights(spark, data_dir, ["tailnum"]).select(*IDENTITY, "tailnum")
    return cur.join(planes, on="tailnum", how="inner").select(
        *IDENTITY, "tailnum", "plane_year", (F.col("year") - F.col("plane_year")).alias("plane_age"),
        "seats", "manufacturer",
    )


def plane_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    planes = read_table(spark, data_dir, "planes").select("tailnum")
    return relational.join_audit(distinct_rows(spark, data_dir).select("tailnum"), planes, "tailnum")


# --------------------------------------------------------------------------- summaries

def origin_carrier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    f = current_flights(spark, data_dir, ["dep_delay", "air_time", "distance"])
    speed = F.when(F.col("air_time") > 0, F.col("distance") / (F.col("air_time") / 60.0))
    return f.groupBy("origin", "carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("dep_delay") > 0).alias("n_delayed"),
        F.avg("dep_delay").alias("mean_dep_delay"),
        F.stddev_samp("dep_delay").alias("sd_dep_delay"),
        F.avg(speed).alias("mean_speed"),
    )


def top_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    counts = current_flights(spark, data_dir, ["dest"]).groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n_flights"))
    ranked = relational.top_k(counts, [F.desc("n_flights"), F.asc("origin"), F.asc("dest")], k)
    return ranked.select("rank", "origin", "dest", "n_flights")


def dest_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct destinations per origin; the per-origin set is bounded by the airport count."""
    f = raw_feed(spark, data_dir)
    out = f.groupBy("origin").agg(F.array_sort(F.collect_set("dest")).alias("dests"))
    return out.withColumn("n_dests", F.size("dests"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = raw_feed(spark, data_dir)
    return f.agg(
        F.count_distinct(F.struct("tailnum")).alias("n_tailnums"),
        F.count_distinct("origin", "dest").alias("n_routes"),
        F.count_distinct("carrier").alias("n_carriers"),
        F.count_distinct("carrier", "flight").alias("n_carrier_flights"),
    )


def carrier_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flights per carrier and month over every carrier x month, zero where none.

    The grid is the product of the distinct carriers and the distinct months, i.e. the
    output itself; both lists are category lists, not fact rows.
    """
    f = current_flights(spark, data_dir, [])
    carriers = raw_feed(spark, data_dir).select("carrier").distinct()
    months = raw_feed(spark, data_dir).select("year", "month").distinct()
    counts = f.groupBy("carrier", "year", "month").agg(F.count(F.lit(1)).alias("n_flights"))
    grid = relational.complete_grid(carriers, months, counts, ["carrier", "year", "month"], "n_flights", 0)
    return grid.select("carrier", "year", "month", F.col("n_flights").cast("long"))


def holiday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = [(dt.date(y, m, d), name) for y in HOLIDAY_YEARS for (m, d, name) in HOLIDAYS]
    holidays = spark.createDataFrame(rows, "holiday_date date, holiday_name string")
    f = current_flights(spark, data_dir, ["dep_delay"])
    per_day = f.groupBy(F.col("flight_date").alias("holiday_date")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("dep_delay").alias("mean_dep_delay")
    )
    # Eight parameter rows: joining them first prunes the day counts to holidays only.
    return F.broadcast(holidays).join(per_day, on="holiday_date", how="left").select(
        "holiday_date", "holiday_name", F.coalesce("n_flights", F.lit(0)).cast("long").alias("n_flights"), "mean_dep_delay"
    )


def binned_delay(spark: SparkSession, data_dir: str, band_miles: int = 250) -> DataFrame:
    f = current_flights(spark, data_dir, ["arr_delay", "distance", "hour"]).where(F.col("arr_delay").isNotNull())
    return f.groupBy(
        F.floor(F.col("distance") / band_miles).cast("int").alias("distance_band"), "hour"
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("arr_delay").alias("mean_arr_delay"))


def delay_long(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = typed(distinct_rows(spark, data_dir))
    longf = rows.unpivot(ROW_KEY, TEXT_MEASURES, "measure", "value")
    return longf.where(F.col("value").isNotNull())


def sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of distinct rows decided by a hash of the seed and the row key."""
    rows = distinct_rows(spark, data_dir)
    kept = rows.where(hash_uniform(seed, *ROW_KEY) < F.lit(fraction))
    return kept.select(*ROW_KEY, "dest", "dep_delay", "arr_delay")


# --------------------------------------------------------------------------- distributions

def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of departure delay per origin (rank error about 1/10000)."""
    f = current_flights(spark, data_dir, ["dep_delay"]).where(F.col("dep_delay").isNotNull())
    q = F.percentile_approx("dep_delay", [0.5, 0.9, 0.99], 10000)
    return f.groupBy("origin").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "origin", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.box_stats(current_flights(spark, data_dir, ["dep_delay"]), "dep_delay", ["carrier"])


def delay_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return stats.equal_width_histogram(current_flights(spark, data_dir, ["dep_delay"]), "dep_delay", bins)


def bootstrap_ci(spark: SparkSession, data_dir: str, reps: int = 1000, seed: int = 42) -> DataFrame:
    return stats.bootstrap_mean_ci(current_flights(spark, data_dir, ["arr_delay"]), "arr_delay", ["carrier"], reps=reps, seed=seed)


def permutation_test(spark: SparkSession, data_dir: str, reps: int = 1000, seed: int = 42) -> DataFrame:
    """Departure delay at the busiest origin against all others, with a permutation null interval."""
    f = current_flights(spark, data_dir, ["dep_delay"])
    busiest = relational.top_k(
        f.groupBy("origin").agg(F.count(F.lit(1)).alias("_n")), [F.desc("_n"), F.asc("origin")], 1
    ).select(F.col("origin").alias("hub"))
    tagged = f.where(F.col("dep_delay").isNotNull()).crossJoin(F.broadcast(busiest))
    is_hub = F.col("origin") == F.col("hub")
    h1 = stats.value_histogram(tagged.where(is_hub), "dep_delay").select(F.col("dep_delay").cast("double").alias("_v"), "_count")
    h2 = stats.value_histogram(tagged.where(~is_hub), "dep_delay").select(F.col("dep_delay").cast("double").alias("_v"), "_count")
    res = stats.permutation_mean_gap(h1, h2, reps=reps, seed=seed)
    return busiest.crossJoin(res).select("hub", "n1", "n2", "observed", "null_lo", "null_hi")


def delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.fit_distributions(current_flights(spark, data_dir, ["dep_delay"]), "dep_delay")


def ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.ks_normal(current_flights(spark, data_dir, ["dep_delay"]), "dep_delay")


# --------------------------------------------------------------------------- the same results in SQL (DuckDB)

_TYPED_SQL = """
typed AS (
  SELECT make_date(year, month, day) AS flight_date, year, month, day, dep_time,
    CASE WHEN regexp_full_match(dep_delay, '-?[0-9]+') THEN TRY_CAST(dep_delay AS INTEGER) END AS dep_delay,
    arr_time,
    CASE WHEN regexp_full_match(arr_delay, '-?[0-9]+') THEN TRY_CAST(arr_delay AS INTEGER) END AS arr_delay,
    carrier, tailnum, flight, origin, dest,
    CASE WHEN regexp_full_match(air_time, '-?[0-9]+') THEN TRY_CAST(air_time AS INTEGER) END AS air_time,
    distance, hour, minute, loaded_at
  FROM (SELECT DISTINCT * FROM flights)
),
cur AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY year, month, day, carrier, flight, origin ORDER BY loaded_at DESC) = 1
)
"""

ORIGIN_CARRIER_STATS_SQL = "WITH " + _TYPED_SQL + """
SELECT origin, carrier, count(*) AS n_flights, count(CASE WHEN dep_delay > 0 THEN 1 END) AS n_delayed,
  avg(dep_delay) AS mean_dep_delay, stddev_samp(dep_delay) AS sd_dep_delay,
  avg(CASE WHEN air_time > 0 THEN distance / (air_time / 60.0) END) AS mean_speed
FROM cur GROUP BY origin, carrier
"""

TOP_ROUTES_SQL = "WITH " + _TYPED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, origin, dest) AS INTEGER) AS rank, origin, dest, n_flights
FROM (SELECT origin, dest, count(*) AS n_flights FROM cur GROUP BY origin, dest)
QUALIFY rank <= 10
"""

DEST_LISTS_SQL = """
SELECT origin, list_sort(list(DISTINCT dest)) AS dests, CAST(count(DISTINCT dest) AS INTEGER) AS n_dests
FROM flights GROUP BY origin
"""

DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT tailnum) + max(CASE WHEN tailnum IS NULL THEN 1 ELSE 0 END) AS n_tailnums,
  count(DISTINCT (origin, dest)) AS n_routes, count(DISTINCT carrier) AS n_carriers,
  count(DISTINCT (carrier, flight)) AS n_carrier_flights
FROM flights
"""

CARRIER_MONTH_GRID_SQL = "WITH " + _TYPED_SQL + """
SELECT c.carrier, m.year, m.month, count(cur.carrier) AS n_flights
FROM (SELECT DISTINCT carrier FROM flights) c CROSS JOIN (SELECT DISTINCT year, month FROM flights) m
LEFT JOIN cur ON cur.carrier = c.carrier AND cur.year = m.year AND cur.month = m.month
GROUP BY ALL
"""

HOLIDAY_COUNTS_SQL = "WITH " + _TYPED_SQL + """,
h(holiday_date, holiday_name) AS (VALUES
  (DATE '2023-01-01', 'New Year'), (DATE '2023-07-04', 'Independence Day'), (DATE '2023-11-11', 'Veterans Day'), (DATE '2023-12-25', 'Christmas'),
  (DATE '2024-01-01', 'New Year'), (DATE '2024-07-04', 'Independence Day'), (DATE '2024-11-11', 'Veterans Day'), (DATE '2024-12-25', 'Christmas'))
SELECT h.holiday_date, h.holiday_name, count(cur.flight_date) AS n_flights, avg(cur.dep_delay) AS mean_dep_delay
FROM h LEFT JOIN cur ON cur.flight_date = h.holiday_date GROUP BY ALL
"""

BINNED_DELAY_SQL = "WITH " + _TYPED_SQL + """
SELECT CAST(floor(distance / 250) AS INTEGER) AS distance_band, hour, count(*) AS n, avg(arr_delay) AS mean_arr_delay
FROM cur WHERE arr_delay IS NOT NULL GROUP BY ALL
"""

DELAY_LONG_SQL = "WITH " + _TYPED_SQL + """
SELECT year, month, day, carrier, flight, origin, loaded_at, measure, value FROM (
  UNPIVOT (SELECT year, month, day, carrier, flight, origin, loaded_at, dep_delay, arr_delay, air_time FROM typed)
  ON dep_delay, arr_delay, air_time INTO NAME measure VALUE value)
"""

AIRPORT_ENRICH_SQL = """
SELECT f.year, f.month, f.day, f.carrier, f.flight, f.origin, f.loaded_at, f.dest,
  a.name AS dest_name, a.tz AS dest_tz, a.tzone AS dest_tzone
FROM (SELECT DISTINCT * FROM flights) f LEFT JOIN airports a ON a.faa = f.dest
"""

PLANE_AGE_SQL = "WITH " + _TYPED_SQL + """
SELECT cur.year, cur.month, cur.day, cur.carrier, cur.flight, cur.origin, cur.tailnum,
  p.year AS plane_year, cur.year - p.year AS plane_age, p.seats, p.manufacturer
FROM cur JOIN planes p ON p.tailnum = cur.tailnum
"""

PLANE_JOIN_AUDIT_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights), pk AS (SELECT tailnum, count(*) AS c FROM planes GROUP BY tailnum)
SELECT count(*) AS left_rows, count_if(f.tailnum IS NULL) AS null_keys, count(pk.tailnum) AS matched_rows,
  count(*) - count(pk.tailnum) AS unmatched_rows,
  count(DISTINCT CASE WHEN f.tailnum IS NOT NULL AND pk.tailnum IS NULL THEN f.tailnum END) AS distinct_unmatched_keys,
  coalesce(sum(pk.c), 0) AS joined_rows
FROM f LEFT JOIN pk ON pk.tailnum = f.tailnum
"""

CAST_QUARANTINE_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights),
b AS (SELECT *, list_filter([
    CASE WHEN dep_delay IS NOT NULL AND dep_delay <> 'NA' AND NOT regexp_full_match(dep_delay, '-?[0-9]+') THEN 'dep_delay' END,
    CASE WHEN arr_delay IS NOT NULL AND arr_delay <> 'NA' AND NOT regexp_full_match(arr_delay, '-?[0-9]+') THEN 'arr_delay' END,
    CASE WHEN air_time IS NOT NULL AND air_time <> 'NA' AND NOT regexp_full_match(air_time, '-?[0-9]+') THEN 'air_time' END],
    lambda x: x IS NOT NULL) AS bad_columns FROM f)
SELECT year, month, day, carrier, flight, origin, loaded_at,
  CASE WHEN len(bad_columns) > 0 THEN 'bad' ELSE 'clean' END AS status, bad_columns
FROM b
"""

INGEST_SQL = "WITH " + _TYPED_SQL + """
SELECT *, dep_time IS NULL AS is_cancelled FROM typed
"""

LATEST_VERSION_SQL = "WITH " + _TYPED_SQL + """
SELECT * FROM cur
"""

BOX_STATS_SQL = "WITH " + _TYPED_SQL + """,
q AS (SELECT carrier, count(*) AS n, quantile_cont(dep_delay, 0.25) AS q1, quantile_cont(dep_delay, 0.5) AS median,
        quantile_cont(dep_delay, 0.75) AS q3 FROM cur WHERE dep_delay IS NOT NULL GROUP BY carrier)
SELECT q.carrier, q.n, q.q1, q.median, q.q3,
  min(CASE WHEN c.dep_delay >= q.q1 - 1.5 * (q.q3 - q.q1) AND c.dep_delay <= q.q3 + 1.5 * (q.q3 - q.q1) THEN c.dep_delay END) AS lower_whisker,
  max(CASE WHEN c.dep_delay >= q.q1 - 1.5 * (q.q3 - q.q1) AND c.dep_delay <= q.q3 + 1.5 * (q.q3 - q.q1) THEN c.dep_delay END) AS upper_whisker,
  count_if(c.dep_delay < q.q1 - 1.5 * (q.q3 - q.q1) OR c.dep_delay > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN cur c ON c.carrier = q.carrier AND c.dep_delay IS NOT NULL
GROUP BY ALL
"""

DELAY_HISTOGRAM_SQL = "WITH " + _TYPED_SQL + """,
s AS (SELECT min(dep_delay)::DOUBLE AS mn, max(dep_delay)::DOUBLE AS mx, (max(dep_delay) - min(dep_delay)) / 20.0 AS w
      FROM cur WHERE dep_delay IS NOT NULL),
b AS (SELECT CAST(CASE WHEN s.w = 0 THEN 0 ELSE least(floor((dep_delay - s.mn) / s.w), 19) END AS INTEGER) AS bin
      FROM cur, s WHERE dep_delay IS NOT NULL)
SELECT CAST(g.bin AS INTEGER) AS bin, s.mn + g.bin * s.w AS lo, s.mn + (g.bin + 1) * s.w AS hi, count(b.bin) AS n
FROM range(20) g(bin) CROSS JOIN s LEFT JOIN b ON b.bin = g.bin GROUP BY ALL
"""

DELAY_FIT_SQL = "WITH " + _TYPED_SQL + """,
x AS (SELECT dep_delay::DOUBLE AS x FROM cur WHERE dep_delay IS NOT NULL),
s AS (SELECT count(*)::DOUBLE AS n, min(x) AS mn, max(x) AS mx, avg(x) AS mean, stddev_pop(x) AS sd,
        quantile_cont(x, 0.5) AS med FROM x),
b AS (SELECT avg(abs(x - s.med)) AS b FROM x, s),
f AS (
  SELECT 'uniform' AS family, mn AS param1, mx AS param2, n * ln(mx - mn) AS nll FROM s
  UNION ALL SELECT 'normal', mean, sd, n / 2 * ln(2 * pi() * sd * sd) + n / 2 FROM s
  UNION ALL SELECT 'exponential', mn, mean - mn, n * ln(mean - mn) + n FROM s
  UNION ALL SELECT 'laplace', med, b.b, n * ln(2 * b.b) + n FROM s, b)
SELECT family, param1, param2, nll, CAST(row_number() OVER (ORDER BY nll, family) AS INTEGER) AS rank FROM f
"""

SAMPLE_SQL = """
SELECT year, month, day, carrier, flight, origin, loaded_at, dest, dep_delay, arr_delay
FROM (SELECT DISTINCT * FROM flights)
WHERE (('0x' || substr(md5(concat_ws(':', '42', coalesce(CAST(year AS VARCHAR), chr(0)), coalesce(CAST(month AS VARCHAR), chr(0)),
        coalesce(CAST(day AS VARCHAR), chr(0)), coalesce(carrier, chr(0)), coalesce(CAST(flight AS VARCHAR), chr(0)),
        coalesce(origin, chr(0)), coalesce(CAST(loaded_at AS VARCHAR), chr(0)))), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 < 0.01
"""
