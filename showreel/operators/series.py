"""Unbroken series: neighbouring rows of one key that share a value, joined to one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _joined(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("first")
    changed = ~F.lag("value").over(order).eqNullSafe(F.col("value"))
    marked = rows.withColumn("_changed", changed.cast("int"))
    numbered = marked.withColumn("_series", F.sum("_changed").over(order))
    parts = [F.first("value").alias("value"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")]
    return numbered.groupBy(*keys, "_series").agg(*parts).drop("_series")


def unbroken_series(df: DataFrame, keys: Sequence[str], value: str, place: Column, part: Column) -> DataFrame:
    """The longest series of equal ``value`` within each key, rows taken in order of ``place``.

    Columns: the keys, ``value``, ``first`` and ``last`` (places of the series' first and
    last row) and ``n`` (its rows).  Null equals null, in keys and values alike.  ``part``
    must rise with ``place`` (its month or file, say): series are joined within parts first,
    so that a key with very many rows is spread over tasks, and then across parts.
    """
    rows = df.select(
        *keys, part.alias("_part"), F.col(value).alias("value"),
        place.alias("first"), place.alias("last"), F.lit(1).cast("long").alias("n"),
    )
    return _joined(_joined(rows, [*keys, "_part"]).drop("_part"), keys)
