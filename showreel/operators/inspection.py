"""Looking at data: previews, first tokens and inferred schemas, as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from showreel.functions.names import column
from showreel.operators.ranking import check_count, top_k


def truncate_cell(c: Column, width: int) -> Column:
    """Text longer than ``width`` code points becomes its first ``width - 3`` plus ``...``."""
    if width <= 3:
        return F.when(F.length(c) > width, F.substring(c, 1, width)).otherwise(c)
    return F.when(
        F.length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))
    ).otherwise(c)


def preview(
    df: DataFrame,
    n: int = 20,
    width: int | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """The first ``n`` rows, text cells cut to ``width`` as a console preview does.

    With an ``order`` the rows are a top-n (no full sort); without one they are
    any ``n`` rows.  Numbers, nulls and column names are left alone.
    """
    check_count(n, "n")
    rows = top_k(df, list(order), n) if order else df.limit(n)
    if width is None:
        return rows
    cols = [
        truncate_cell(column(f.name), width).alias(f.name)
        if isinstance(f.dataType, StringType)
        else column(f.name)
        for f in rows.schema.fields
    ]
    return rows.select(*cols)


def describe_schema(df: DataFrame) -> DataFrame:
    """The columns of ``df`` as rows ``(ordinal, name, type, nullable)``.

    Only the schema travels: one row per column, however large the table is.
    """
    rows = [
        (i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "ordinal int, name string, type string, nullable boolean"
    )
