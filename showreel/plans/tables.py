"""Access to the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``tables`` (``<tables>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
