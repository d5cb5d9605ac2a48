"""An overview of the second catalog that grows with its deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showreel.operators.cube import cells_of, merged, read_cells
from showreel.operators.similarity import name_key
from showreel.streaming.versions import latest, publish


def _filled(text: Column) -> Column:
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def add_delivery(listings: DataFrame, root: str, number: int) -> None:
    """Merge a delivery of the second catalog's listings into the overview stored at ``root``.

    Deliveries are numbered upwards.  Each one makes a new version from the stored summaries before it; earlier
    listings are not read again.  A delivery that failed halfway can be added again under its number.
    """
    pieces = F.array_distinct(F.filter(F.transform(F.split("genre", ","), lambda g: _filled(g)), lambda g: g.isNotNull()))
    cells = cells_of(listings.select(
        _filled(F.col("language")).alias("language"), pieces.alias("genres"),
        (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"),
        F.nullif(name_key(F.col("show_name")), F.lit("")).alias("name_key"),
    ))
    before = latest(listings.sparkSession, root, before=number)
    publish(cells if before is None else merged(before.unionByName(cells)), root, number)


def catalog_overview(spark: SparkSession, root: str) -> DataFrame:
    """Listings and estimated distinct shows by language, genre and decade, with all subtotals, of all deliveries added so far."""
    cells = latest(spark, root)
    if cells is None:
        raise FileNotFoundError(f"no delivery was added at {root}")
    return read_cells(cells)
