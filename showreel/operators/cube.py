"""Counts of listings for every choice of dimensions, kept as summaries that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUES = ("language", "genre", "decade")
CHOSEN = tuple(f"by_{name}" for name in VALUES)
# Sketches of 2^14 registers: a standard error of 0.8 %, in at most 16 KB each.
_PRECISION = 14


def merged(cells: DataFrame) -> DataFrame:
    """Cells of one combination made one, whichever deliveries they come from."""
    return cells.groupBy(*CHOSEN, *VALUES).agg(
        F.sum("n_listings").alias("n_listings"), F.hll_union_agg("shows").alias("shows")
    )


def cells_of(listings: DataFrame) -> DataFrame:
    """The summary of each combination of values, for all eight choices of dimensions.

    ``listings`` has ``language``, ``genres`` (an array without repeats), ``decade`` and ``name_key``; null and no genre are
    values of their own, null names count as no show.  A cell holds ``n_listings`` and a sketch of its distinct names, ``shows``.
    Listings are read and counted once, with and without their genres; subtotals are merged from these cells.
    """
    genres = F.when(F.size("genres") > 0, F.col("genres")).otherwise(F.array(F.lit(None).cast("string")))
    by_genre = F.concat(
        F.array(F.struct(F.lit(False).alias("by_genre"), F.lit(None).cast("string").alias("genre"))),
        F.transform(genres, lambda g: F.struct(F.lit(True).alias("by_genre"), g.alias("genre"))),
    )
    finest = listings.select("language", "decade", "name_key", F.inline(by_genre)).groupBy("language", "decade", "by_genre", "genre").agg(
        F.count("*").alias("n_listings"), F.hll_sketch_agg("name_key", _PRECISION).alias("shows")
    )
    language = F.when(F.col("by_language"), F.col("language")).alias("language")
    decade = F.when(F.col("by_decade"), F.col("decade")).alias("decade")
    either = F.array(F.lit(False), F.lit(True))
    spread = finest.withColumn("by_language", F.explode(either)).withColumn("by_decade", F.explode(either))
    return merged(spread.select(*CHOSEN, language, "genre", decade, "n_listings", "shows"))


def read_cells(cells: DataFrame) -> DataFrame:
    """The cells with an estimate of their distinct shows in place of the sketch."""
    shows = F.hll_sketch_estimate("shows").cast("double")
    return cells.select(*CHOSEN, *VALUES, "n_listings", shows.alias("n_shows_est"))
