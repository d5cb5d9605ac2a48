"""Projection to a common schema, source tagging and union."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from showreel.functions.names import column


def project(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Evaluate SQL expressions such as ``"Titles AS show_name"``."""
    return df.selectExpr(*exprs)


def conform(
    df: DataFrame,
    mapping: Mapping[str, str | Column],
    types: Mapping[str, DataType | str] | None = None,
) -> DataFrame:
    """Select ``{target: source}`` in the mapping's order, casting where a type is given.

    Source names are taken literally, so names with spaces, dots or backticks work.
    """
    types = types or {}
    cols = []
    for target, source in mapping.items():
        c = column(source) if isinstance(source, str) else source
        if target in types:
            c = c.cast(types[target])
        cols.append(c.alias(target))
    return df.select(*cols)


def tag_source(df: DataFrame, label: str, name: str = "source") -> DataFrame:
    """Add a constant column naming the rows' origin."""
    return df.withColumn(name, F.lit(label))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables with the same columns by name, keeping duplicates."""
    if not dfs:
        raise ValueError("union_all needs at least one table")
    return reduce(DataFrame.unionByName, dfs)
