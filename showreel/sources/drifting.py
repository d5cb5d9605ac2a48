"""JSON Lines whose fields change type from file to file, read as variant values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ROW = "row"


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """One variant value, ``row``, for each line of the folder's ``*.json`` files; a damaged line fails the read.

    No schema is inferred, so the files are read once and no type has to fit them all.
    """
    reader = spark.read.option("pathGlobFilter", "*.json").option("mode", "FAILFAST")
    return reader.option("singleVariantColumn", _ROW).json(path)


def text_field(name: str) -> Column:
    """The field as text, whether it was stored as text or as a number; null if it is missing or null."""
    return F.try_variant_get(_ROW, f"$.{name}", "string")


def list_field(name: str) -> Column:
    """The field's pieces less surrounding spaces and empty ones, whether stored as a list or as text with commas."""
    pieces = F.coalesce(F.try_variant_get(_ROW, f"$.{name}", "array<string>"), F.split(text_field(name), ","))
    return F.filter(F.transform(pieces, lambda piece: F.trim(piece)), lambda piece: piece != "")
