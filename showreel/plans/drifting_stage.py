"""Listings of the second catalog from stages whose fields changed type over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showreel.functions.scores import parse_decimal
from showreel.sources.drifting import list_field, read_rows, text_field


def staged_listings(spark: SparkSession, path: str) -> DataFrame:
    """Number, name, seasons, score and genres of each staged listing, in whichever type its file holds them.

    Scores and seasons may be text or numbers, genres text with commas or a list.  Scores that are no number become null.
    """
    return read_rows(spark, path).select(
        text_field("sno").cast("long").alias("sno"),
        text_field("show_name").alias("show_name"),
        text_field("seasons").try_cast("int").alias("seasons"),
        parse_decimal(text_field("imdb_score")).alias("imdb_rating"),
        list_field("genre").alias("genres"),
    )


STAGED_LISTINGS_SQL = r"""
SELECT sno, show_name, seasons,
  CASE WHEN regexp_full_match(trim(imdb_score, E' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN try_cast(trim(imdb_score, E' \t') AS DOUBLE) END AS imdb_rating,
  list_filter(list_transform(string_split(genre, ','), lambda g: trim(g, ' ')), lambda g: g <> '') AS genres
FROM catalog_b
"""
