"""Checks over raw feed files stored as one row per line (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showreel.operators.conform import conform
from showreel.operators.inspection import describe_schema
from showreel.plans.tables import read_table
from showreel.sources.feeds import LAYOUT_A, LAYOUT_B, FeedLayout, header_mismatches
from showreel.sources.files import read_csv
from showreel.sources.lines import for_many_files, of_session, scan_text

# Plain names for the second layout's spaced and dotted header names.
FEED_B_PLAIN_NAMES = {
    "serial_no": "S.no.",
    "show_name": "Name of the show",
    "imdb_rating": "IMDb rating",
}


def feed_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Feed files whose header line differs from their layout, to hold them back."""
    return header_mismatches(read_table(spark, tables, "feed_lines"))


def files_by_header(spark: SparkSession, root: str, layout: FeedLayout) -> DataFrame:
    """``path``, ``header`` and ``matches`` of each of the layout's ``.csv`` files under ``root``."""
    lines = scan_text(spark, f"{root.rstrip('/')}/{layout.folder}", "*.csv").where("_block = 0")
    first = F.min_by("value", "_seq")
    headers = lines.withColumn("_seq", F.monotonically_increasing_id()).groupBy("_path").agg(
        F.regexp_replace(first, "\r\\z", "").alias("header")
    )
    path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    return of_session(spark, headers.select(path.alias("path"), "header", (F.col("header") == layout.header).alias("matches")))


def scan_feed(spark: SparkSession, root: str, layout: FeedLayout) -> DataFrame:
    """The layout's ``.csv`` files under ``root`` read with header names and inferred types.

    One read gives all its files the same column names, so files with another header are
    held back; ``files_by_header`` lists them.  Rows with too few or too many fields are
    padded or cut; ``load_feed`` checks each line instead.  The paths of the files
    read pass through the driver, where Spark keeps those of every scan.
    """
    paths = [r.path for r in files_by_header(spark, root, layout).where("matches").select("path").collect()]
    if not paths:
        raise ValueError(f"no .csv file under {root}/{layout.folder} starts with the header {layout.header}")
    return of_session(spark, read_csv(for_many_files(spark), sorted(paths)))


def feed_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Names and types that a header-and-inference read finds in each layout's files.

    Inference is one pass over each feed; only the schemas become rows:
    ``layout, ordinal, name, type, nullable``.
    """
    reports = [
        describe_schema(scan_feed(spark, root, layout)).select(
            F.lit(layout.name).alias("layout"), "*"
        )
        for layout in (LAYOUT_A, LAYOUT_B)
    ]
    return reports[0].unionByName(reports[1])


def feed_b_plain_names(df: DataFrame) -> DataFrame:
    """The second layout's serial, name and score under plain names, values as read."""
    return conform(df, FEED_B_PLAIN_NAMES, {name: "string" for name in FEED_B_PLAIN_NAMES})


# ---------------------------------------------------------------- DuckDB SQL

FEED_HEADER_CHECK_SQL = f"""
WITH firsts AS (
  SELECT file_name,
         CASE WHEN starts_with(file_name, '{LAYOUT_A.folder}/') THEN 'a'
              WHEN starts_with(file_name, '{LAYOUT_B.folder}/') THEN 'b' END AS layout,
         regexp_replace(arg_min(line, line_no), '\\r$', '') AS header
  FROM feed_lines GROUP BY file_name
)
SELECT file_name, layout, header FROM firsts
WHERE layout IS NOT NULL
  AND header <> CASE layout WHEN 'a' THEN '{LAYOUT_A.header}' ELSE '{LAYOUT_B.header}' END
"""
