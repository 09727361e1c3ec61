"""Image-annotation export jobs: comment counts, ragged-line parsing, folder validation, coverage.

A line is tab-separated: folder, filename, width, height, then any number of dog boxes
``breed,start_x,start_y,end_x,end_y``.  Lines starting with ``#`` are comments; lines with
fewer than five fields are rejected.  Parsing uses built-in array functions only
(``split``, ``slice``, ``transform``), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import int_from_text
from kestrel.report import report
from kestrel.session import scratch_path
from kestrel.sources import read_table

# Folders accepted by validation: n02100001 to n02100020.
VALID_FOLDERS = [f"n021000{i:02d}" for i in range(1, 21)]
MIN_FIELDS = 5


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dog_annotations")


def is_comment(line="line"):
    return F.substring(F.col(line), 1, 1) == F.lit("#")


def split_fields(lines: DataFrame) -> DataFrame:
    """Non-comment lines with at least five tab-separated fields, split into an array."""
    body = lines.where(~is_comment()).select(F.split("line", "\t", -1).alias("fields"))
    return body.where(F.size("fields") >= MIN_FIELDS)


def parse_fields(fields: DataFrame) -> DataFrame:
    """Typed image rows with an array of box structs (unparsable integers become NULL)."""
    def box(f):
        p = F.split(f, ",", -1)
        return F.struct(
            F.get(p, 0).alias("breed"),
            int_from_text(F.get(p, 1)).alias("start_x"), int_from_text(F.get(p, 2)).alias("start_y"),
            int_from_text(F.get(p, 3)).alias("end_x"), int_from_text(F.get(p, 4)).alias("end_y"),
        )

    return fields.select(
        F.get("fields", 0).alias("folder"), F.get("fields", 1).alias("filename"),
        int_from_text(F.get("fields", 2)).alias("width"), int_from_text(F.get("fields", 3)).alias("height"),
        F.transform(F.slice("fields", MIN_FIELDS, F.size("fields") - (MIN_FIELDS - 1)), box).alias("dogs"),
    )


def valid_folder():
    return F.col("folder").isin(VALID_FOLDERS)


def comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load(spark, data_dir)
    return lines.agg(F.count(F.lit(1)).alias("total_lines"), F.count_if(is_comment()).alias("comment_lines")).select(
        "total_lines", "comment_lines", (F.col("total_lines") - F.col("comment_lines")).alias("kept_lines")
    )


def parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed rows of valid folders; reports how many lines there are, and how many are comments.

    They are written as JSON to ``out_dir/parsed``, and rows of invalid folders to
    ``out_dir/review`` for inspection; by default ``out_dir`` is a new folder in the session's
    shared one.
    """
    report("annotation lines", comment_counts(spark, data_dir))
    parsed = parse_fields(split_fields(load(spark, data_dir)))
    path = out_dir or scratch_path(spark, "annotations")
    parsed.where(valid_folder()).write.mode("overwrite").json(f"{path}/parsed")
    parsed.where(~F.coalesce(valid_folder(), F.lit(False))).write.mode("overwrite").json(f"{path}/review")
    return parsed.where(valid_folder())


def invalid_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_fields(split_fields(load(spark, data_dir)))
    return parsed.where(~valid_folder()).groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("filename").alias("n_files")
    )


def dog_coverage(spark: SparkSession, data_dir: str, min_percent: float = 60.0) -> DataFrame:
    """Images whose boxes cover more than ``min_percent`` of the picture (overlaps count twice)."""
    p = parse_fields(split_fields(load(spark, data_dir))).where(valid_folder() & (F.col("width") > 0) & (F.col("height") > 0))
    area = F.aggregate(
        "dogs", F.lit(0).cast("long"),
        lambda acc, b: acc + F.coalesce(
            (b["end_x"] - b["start_x"]).cast("long") * (b["end_y"] - b["start_y"]).cast("long"), F.lit(0).cast("long")),
    )
    ends = F.aggregate("dogs", F.lit(0).cast("long"),
                       lambda acc, b: acc + F.coalesce(b["end_x"], F.lit(0)) + F.coalesce(b["end_y"], F.lit(0)))
    out = p.select(
        "folder", "filename", F.size("dogs").alias("n_dogs"), area.alias("dog_pixels"),
        (F.lit(100.0) * area / (F.col("width").cast("long") * F.col("height"))).alias("dog_percent"),
        F.try_divide(ends.cast("double"), 2 * F.size("dogs")).alias("avg_end"),
    )
    return out.where(F.col("dog_percent") > min_percent)


_PARSED_SQL = """
f AS (SELECT string_split(line, chr(9)) AS fields FROM dog_annotations
      WHERE NOT starts_with(line, '#') AND len(string_split(line, chr(9))) >= 5),
p AS (SELECT fields[1] AS folder, fields[2] AS filename,
        CASE WHEN regexp_full_match(fields[3], '-?[0-9]+') THEN TRY_CAST(fields[3] AS INTEGER) END AS width,
        CASE WHEN regexp_full_match(fields[4], '-?[0-9]+') THEN TRY_CAST(fields[4] AS INTEGER) END AS height,
        list_transform(fields[5:], lambda b: {
          'breed': string_split(b, ',')[1],
          'start_x': CASE WHEN regexp_full_match(string_split(b, ',')[2], '-?[0-9]+') THEN TRY_CAST(string_split(b, ',')[2] AS INTEGER) END,
          'start_y': CASE WHEN regexp_full_match(string_split(b, ',')[3], '-?[0-9]+') THEN TRY_CAST(string_split(b, ',')[3] AS INTEGER) END,
          'end_x': CASE WHEN regexp_full_match(string_split(b, ',')[4], '-?[0-9]+') THEN TRY_CAST(string_split(b, ',')[4] AS INTEGER) END,
          'end_y': CASE WHEN regexp_full_match(string_split(b, ',')[5], '-?[0-9]+') THEN TRY_CAST(string_split(b, ',')[5] AS INTEGER) END
        }) AS dogs
      FROM f)
"""

_VALID_SQL = "(" + ", ".join(f"'{f}'" for f in VALID_FOLDERS) + ")"

COMMENT_COUNTS_SQL = """
SELECT count(*) AS total_lines, count(*) FILTER (WHERE starts_with(line, '#')) AS comment_lines,
  count(*) - count(*) FILTER (WHERE starts_with(line, '#')) AS kept_lines
FROM dog_annotations
"""

PARSE_SQL = "WITH " + _PARSED_SQL + "SELECT * FROM p WHERE folder IN " + _VALID_SQL

INVALID_FOLDERS_SQL = "WITH " + _PARSED_SQL + """
SELECT folder, count(*) AS n_lines, count(DISTINCT filename) AS n_files FROM p
WHERE folder NOT IN """ + _VALID_SQL + " GROUP BY folder"

DOG_COVERAGE_SQL = "WITH " + _PARSED_SQL + """,
c AS (SELECT folder, filename, width, height, CAST(len(dogs) AS INTEGER) AS n_dogs,
  CAST(coalesce(list_sum(list_transform(dogs, lambda b: (b.end_x - b.start_x)::BIGINT * (b.end_y - b.start_y))), 0) AS BIGINT) AS dog_pixels,
  coalesce(list_sum(list_transform(dogs, lambda b: coalesce(b.end_x, 0) + coalesce(b.end_y, 0))), 0) AS ends
  FROM p WHERE folder IN """ + _VALID_SQL + """ AND width > 0 AND height > 0)
SELECT folder, filename, n_dogs, dog_pixels, 100.0 * dog_pixels / (width::BIGINT * height) AS dog_percent,
  ends / (2.0 * n_dogs) AS avg_end
FROM c WHERE 100.0 * dog_pixels / (width::BIGINT * height) > 60
"""
