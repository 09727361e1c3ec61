"""File exchange jobs: deliver tables as CSV, JSON lines or text and read them back.

Each job writes a real table in an exchange format under the checkpoint folder and reads
it back with a declared schema, so a run proves that the format keeps every row and value.
Also here: SQL over temporary views, for teams that state a summary in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.iterate import cut_lineage
from kestrel.plans.flights import FEED_SCHEMA, raw_feed
from kestrel.plans.posts import load as load_posts
from kestrel.report import report
from kestrel.session import scratch_path
from kestrel.sources import discovery, read_csv, read_json, read_table, read_text, write_csv, write_json, write_text
from kestrel.streaming.posts_hourly import POST_SCHEMA


def flights_csv_roundtrip(spark: SparkSession, data_dir: str, rows_per_part: int = 500_000) -> DataFrame:
    """The flight feed as gzip CSV parts with a header, read back as one typed table.

    Text measures keep their 'NA' token as text: the CSV reader is told no null token, and
    empty fields come back as NULL.  One task has to read a whole gzip file, so their number grows
    with the feed.
    """
    path = scratch_path(spark, "flights_csv")
    feed = raw_feed(spark, data_dir)
    feed = feed.repartition(max(4, -(-feed.count() // rows_per_part)))
    feed.write.mode("overwrite").option("header", True).option("compression", "gzip").option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    back = (spark.read.schema(FEED_SCHEMA).option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .csv(f"{path}/*.csv.gz"))
    return back


def posts_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts delivered as JSON lines and read back with the declared post schema."""
    path = scratch_path(spark, "posts_json")
    write_json(load_posts(spark, data_dir), path)
    return read_json(spark, path, POST_SCHEMA)


def annotations_text_roundtrip(spark: SparkSession, data_dir: str, files: int = 2) -> DataFrame:
    """Annotation lines written as plain text files and read back one row per line."""
    path = scratch_path(spark, "annotations_text")
    lines = read_table(spark, data_dir, "dog_annotations")
    write_text(lines.select("line"), path, files=files)
    return read_text(spark, path).select(F.col("value").alias("line"))


def listings_csv_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings delivered as CSV with a header and read back with the listing schema."""
    path = scratch_path(spark, "listings_csv")
    listings = read_table(spark, data_dir, "listings")
    write_csv(listings, path)
    return read_csv(spark, path, schema=listings.schema, header=True)


def discover_types(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Load the flight feed from a CSV delivery that declares no types, and list the type found for each column.

    The typed table is written to ``out_path``, by default a new folder in the session's shared one,
    and its number of rows reported.
    """
    delivery = scratch_path(spark, "undeclared_csv")
    read_table(spark, data_dir, "flights").write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(delivery)
    text = spark.read.option("header", True).csv(delivery)
    found = cut_lineage(discovery.column_types(text))
    path = out_path or scratch_path(spark, "discovered")
    typed = discovery.with_types(text, {r["column_name"]: r["type"] for r in found.collect()})
    loaded = Observation()  # counts the rows as they are written
    typed.observe(loaded, F.count(F.lit(1)).alias("rows loaded")).write.mode("overwrite").parquet(path)
    report("delivery", spark.range(1).select(*[F.lit(n).alias(name) for name, n in loaded.get.items()]))
    return found


def carrier_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and distinct routes per carrier, stated in SQL over a temporary view."""
    raw_feed(spark, data_dir).createOrReplaceTempView("flight_feed")
    return spark.sql(
        "SELECT carrier, count(*) AS n_rows, count(DISTINCT origin, dest) AS n_routes FROM flight_feed GROUP BY carrier")


FLIGHTS_CSV_ROUNDTRIP_SQL = "SELECT * FROM flights"
POSTS_JSON_ROUNDTRIP_SQL = "SELECT * FROM posts"
ANNOTATIONS_TEXT_ROUNDTRIP_SQL = "SELECT line FROM dog_annotations"
LISTINGS_CSV_DELIVERY_SQL = "SELECT * FROM listings"
CARRIER_SUMMARY_SQL = """
SELECT carrier, count(*) AS n_rows, count(DISTINCT (origin, dest)) AS n_routes FROM flights GROUP BY carrier
"""
