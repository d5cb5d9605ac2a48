"""File formats used by the reports: CSV, JSON Lines stages and plain text.

The options here make round trips lossless where Spark's defaults are not:
CSV quotes are escaped by doubling them both ways, writing does not trim
spaces, and a null marker keeps null apart from empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from showreel.functions.names import column

# Text written in place of a null CSV field (empty text is written as "").
CSV_NULL = "\\N"
_JSON_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def _escape_backslash(c: Column) -> Column:
    # Text starting with a backslash gets one more, so that a literal "\N"
    # is written as "\\N" and cannot be taken for the null marker.
    return F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)


def _unescape_backslash(c: Column) -> Column:
    return F.when(c.startswith("\\"), c.substr(F.lit(2), F.length(c))).otherwise(c)


def _map_strings(df: DataFrame, fn) -> DataFrame:
    return df.select(
        *[
            fn(column(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else column(f.name)
            for f in df.schema.fields
        ]
    )


def _one_file(df: DataFrame, single_file: bool) -> DataFrame:
    # repartition(1) keeps the upstream stage parallel and funnels only the
    # result into the single writer task; coalesce(1) would run the whole
    # upstream stage in that one task.
    return df.repartition(1) if single_file else df


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON Lines part files to ``path``, replacing what it held."""
    _one_file(df, single_file).write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read the ``*.json`` files of a folder; other files (markers, notes) are ignored.

    Pass the schema the stage was written with: inference drops columns that
    are null in every row and re-types integers.  With a schema, a damaged line fails
    the read.  Without one, a column of numbers among which NaN or an infinity
    occurs is read as doubles, though JSON holds these values as text.
    """
    reader = spark.read.option("pathGlobFilter", "*.json")
    if schema is not None:
        return reader.schema(schema).option("mode", "FAILFAST").json(path)
    inferred = reader.json(path)
    texts = [f.name for f in inferred.schema if isinstance(f.dataType, StringType)]
    if not texts:
        return inferred
    not_finite = [column(name).isin("NaN", "Infinity", "-Infinity") for name in texts]
    found = inferred.agg(
        *[F.max(x) & F.min(x | column(name).rlike(_JSON_NUMBER)) for name, x in zip(texts, not_finite)]
    ).first()
    doubles = {name for name, is_number in zip(texts, found) if is_number}
    fields = [StructField(f.name, DoubleType()) if f.name in doubles else f for f in inferred.schema]
    return reader.schema(StructType(fields)).json(path) if doubles else inferred


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, null_value: str = CSV_NULL
) -> None:
    """Write CSV with a header row to ``path``, replacing what it held.

    Fields holding commas or quotes are quoted with inner quotes doubled,
    surrounding spaces are kept, empty text is written as ``""`` and null as
    ``null_value``; text that starts with a backslash gets one more, so no
    value can be read back as the null marker (``read_report_csv`` undoes it).
    """
    (
        _one_file(_map_strings(df, _escape_backslash), single_file)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    null_value: str | None = None,
    glob: str | None = "*.csv",
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header row.

    Without a schema the types are inferred (one extra pass over the data).
    With one, the header must name the schema's columns (``enforceSchema`` off),
    so a feed with reordered columns fails instead of loading shifted values.
    ``multi_line`` allows quoted values holding line breaks, at the price of
    reading each file whole in one task instead of in blocks.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.options(**options).csv(path)


def read_report_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = True
) -> DataFrame:
    """Read back a report written by ``write_csv``; a damaged record fails the read.

    Values may hold line breaks; where none does, ``multi_line=False`` lets several
    tasks share a large file.
    """
    raw = read_csv(spark, path, schema=schema, null_value=CSV_NULL, multi_line=multi_line, mode="FAILFAST")
    return _map_strings(raw, _unescape_backslash)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``); LF, CRLF and CR all end a line, blank lines stay."""
    return spark.read.text(path)
