"""The catalog as raw feed files tell it: every show by header name, and its score from delivery to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showreel.operators.series import unbroken_series
from showreel.session import fresh_dir
from showreel.sources.feeds import LAYOUT_A, LAYOUT_B, LINE_PATTERN, field_value, raw_fields, split_fields, unquote, with_parsed
from showreel.sources.files import read_report_csv, write_csv
from showreel.sources.lines import read_numbered_lines

CATALOG_SCHEMA = "file_name string, line_no int, show_name string, imdb_rating double, source string"
# Folder of each feed, the header names of its show and score columns, and its source tag.
FEEDS = [
    (LAYOUT_A.folder, "Titles", "IMDB_Rating", "Netflix"),
    (LAYOUT_B.folder, "Name of the show", "IMDb rating", "Prime"),
]


def checked_by_header(lines: DataFrame, name: str, score: str) -> DataFrame:
    """Lines ``(file_name, line_no, line, first_line)`` with show name, score and ``reason``, null where valid.

    Each file's own header says where the two columns are, in any order and case; other
    columns may hold anything.  Of a file that lacks one of them, or names it twice, only
    the header line is returned, with ``rejected`` on.  Empty lines are left out.
    """
    lines = with_parsed(lines, header=F.transform(split_fields(F.col("first_line")), F.lower), fields=raw_fields(F.col("line")))
    header = F.col("header")
    once = [F.size(F.array_remove(header, x.lower())) == F.size(header) - 1 for x in (name, score)]
    line = F.col("line")
    placed = lines.select(
        "file_name", "line_no", "line", "fields", F.size(header).alias("columns"),
        (F.col("first_line").rlike(LINE_PATTERN) & once[0] & once[1]).alias("usable"),
        *[(F.array_position(header, x.lower()) - 1).cast("int").alias(f"{kind}_at") for kind, x in (("name", name), ("score", score))],
    )
    _, show = field_value(unquote(F.get("fields", F.col("name_at"))), "text")
    is_score, rating = field_value(unquote(F.get("fields", F.col("score_at"))), "score")
    reason = (
        F.when(~line.rlike(LINE_PATTERN), "malformed quoting")
        .when(F.size("fields") != F.col("columns"), "not as many fields as the header")
        .when(~is_score, f"{score} is not a valid score")
    )
    at_header = F.col("line_no") == 1
    return placed.where(F.when(F.col("usable"), ~at_header & (line != "")).otherwise(at_header)).select(
        "file_name", "line_no", "line", (~F.col("usable")).alias("rejected"), reason.alias("reason"),
        F.when(show != "N/A", show).alias("show_name"), rating.alias("imdb_rating"),
    )


def catalog_from_feeds(spark: SparkSession, root: str, work_dir: str) -> DataFrame:
    """All shows of the feed files under ``root``, written as a CSV report of many parts and read back.

    Beside ``work_dir/report`` are ``quarantine`` (each invalid line with a reason) and
    ``rejected`` (each file without usable header, with that header).  All three replace earlier ones.
    """
    store = fresh_dir(spark, "feed-catalog")  # lines are read and checked once for all three outputs
    for folder, name, score, source in FEEDS:
        lines = read_numbered_lines(spark, root, folder, glob="*.csv")
        checked_by_header(lines, name, score).withColumn("source", F.lit(source)).write.mode("append").parquet(store)
    checked = spark.read.parquet(store)
    bad_line = ~F.col("rejected") & F.col("reason").isNotNull()
    checked.where(bad_line).select("file_name", "line_no", F.col("line").alias("raw"), "reason").write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    checked.where("rejected").select("file_name", F.col("line").alias("header")).write.mode("overwrite").parquet(f"{work_dir}/rejected")
    shows = checked.where(~F.col("rejected") & F.col("reason").isNull())
    write_csv(shows.select("file_name", "line_no", "show_name", "imdb_rating", "source"), f"{work_dir}/report")
    return read_report_csv(spark, f"{work_dir}/report", CATALOG_SCHEMA)


def score_history(rows: DataFrame) -> DataFrame:
    """Every score that a show had, in order of delivery, from valid rows of the first layout's feed.

    A show is a title and year.  Files follow each other by name, lines by number; a new
    version begins where the score changes, also where it returns to an earlier one.
    """
    show = ["Titles", "Year"]
    place = F.struct("file_name", "line_no")
    series = unbroken_series(rows.where("Titles is not null"), show, "IMDB_Rating", place, F.col("file_name"))
    order = Window.partitionBy(*show).orderBy("first")
    return series.select(
        F.col("Titles").alias("show_name"), F.col("Year").alias("release_year"),
        F.row_number().over(order).alias("version"), F.col("value").alias("imdb_rating"),
        F.col("first.file_name").alias("from_file"), F.col("first.line_no").alias("from_line"),
        F.col("n").alias("n_rows"), F.lead("first").over(order).isNull().alias("is_current"),
    )
