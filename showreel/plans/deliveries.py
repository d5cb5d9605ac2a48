"""Feeds that are delivered again and again: what one delivery lacks of the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showreel.operators.similarity import name_key
from showreel.plans.feed_catalog import FEEDS, checked_by_header
from showreel.sources.lines import read_numbered_lines


def delivered_shows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """All deliveries under ``root`` (``folder``, ``file_name``), and the shows each one lists (``file_name``, ``show``), once each.

    A delivery is a ``.csv`` file of a feed.  Its columns are found by its header; invalid lines and those
    without a name list nothing, nor does a file without usable header.
    """
    files, shows = [], []
    for feed, name, score, _ in FEEDS:
        lines = read_numbered_lines(spark, root, feed, glob="*.csv")
        files.append(lines.where("line_no = 1").select(F.regexp_extract("file_name", r"\A(?s:(.*))/", 1).alias("folder"), "file_name"))
        valid = checked_by_header(lines, name, score).where("not rejected and reason is null")
        shows.append(valid.select("file_name", name_key(F.col("show_name")).alias("show")).where("show <> ''"))
    return files[0].unionByName(files[1]), shows[0].unionByName(shows[1]).distinct()


def delivery_gaps(files: DataFrame, shows: DataFrame) -> DataFrame:
    """Deliveries that lack shows which the one before in their folder lists, with the number of shows of both and of those missing.

    Takes what ``delivered_shows`` returns.  Deliveries follow each other by file name.  Only neighbours are
    compared, show by show, so a folder of any size is spread over tasks.
    """
    order = Window.partitionBy("folder").orderBy("file_name")
    placed = files.select("file_name", F.lag("file_name").over(order).alias("previous_file"), F.lead("file_name").over(order).isNull().alias("is_latest"))
    expected = shows.withColumnRenamed("file_name", "previous_file").join(placed.select("file_name", "previous_file"), "previous_file")
    missing = expected.join(shows, ["file_name", "show"], "left_anti").groupBy("file_name").agg(F.count("*").alias("n_missing"))
    counts = shows.groupBy("file_name").agg(F.count("*").alias("n"))
    before = counts.select(F.col("file_name").alias("previous_file"), F.col("n").alias("n_previous"))
    return (
        missing.join(placed, "file_name").join(before, "previous_file").join(counts, "file_name", "left")
        .select("file_name", "previous_file", "n_previous", F.coalesce("n", F.lit(0)).cast("long").alias("n_listed"), "n_missing", "is_latest")
    )
