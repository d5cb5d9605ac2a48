"""Show catalogs: how each feed is scored and ranked, and the reports built on them.

Two feeds describe shows with different schemas.  A ``SourceSpec`` says, for one
feed, which column names the show, how its raw score becomes a double, which
columns break ties, how many rows the report keeps and which tag marks its
rows.  Reports conform every feed to ``(show_name, imdb_rating, source)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from showreel.functions.names import column
from showreel.functions.scores import DECIMAL_PATTERN, nan_to_null, parse_decimal
from showreel.operators.conform import project, tag_source, union_all
from showreel.operators.inspection import preview
from showreel.operators.ranking import (
    check_count,
    limit_rows,
    number_rows,
    top_k,
    top_k_per_group,
    top_k_with_ties,
)
from showreel.plans.tables import read_table

REPORT_SCHEMA = "show_name string, imdb_rating double, source string"


@dataclass(frozen=True)
class SourceSpec:
    """One catalog feed: naming, scoring, ordering and the report's share of it."""

    label: str
    name_col: str
    score_col: str
    parse_score: Callable[[Column], Column]
    tiebreak: tuple[str, ...]
    k: int

    def score(self) -> Column:
        """The parsed score: a double, null when missing or unusable."""
        return self.parse_score(column(self.score_col))

    def order(self, score: Column | None = None) -> list[Column]:
        """Score descending with nulls last, then each tie-break ascending, nulls last.

        Pass ``score`` to order by an already computed score column.
        """
        key = self.score() if score is None else score
        return [key.desc_nulls_last()] + [column(c).asc_nulls_last() for c in self.tiebreak]

    def top(self, df: DataFrame, k: int | None = None) -> DataFrame:
        """The first ``k`` rows (default: the spec's ``k``) in this feed's order.

        The score is computed once per row in a projection under the top-k, so
        the ordering compares a plain column instead of re-parsing text.
        """
        scored = df.withColumn("__score", self.score())
        best = top_k(scored, self.order(F.col("__score")), self.k if k is None else k)
        return best.drop("__score")

    def parsed(self) -> SourceSpec:
        """The same feed once its score column already holds the parsed double."""
        return replace(self, parse_score=nan_to_null)

    def conformed(self, df: DataFrame) -> DataFrame:
        """Rows as ``(show_name, imdb_rating, source)``, names exactly as stored."""
        return df.select(
            column(self.name_col).cast("string").alias("show_name"),
            self.score().cast("double").alias("imdb_rating"),
            F.lit(self.label).alias("source"),
        )


# The first catalog: the score is a double column that may hold NaN.
CATALOG_A = SourceSpec(
    label="Netflix",
    name_col="Titles",
    score_col="IMDB_Rating",
    parse_score=nan_to_null,
    tiebreak=("Titles", "Year", "Rating", "Netflix"),
    k=10,
)

# The second catalog: the score is raw text; the serial number is unique.
CATALOG_B = SourceSpec(
    label="Prime",
    name_col="show_name",
    score_col="imdb_score",
    parse_score=parse_decimal,
    tiebreak=("sno",),
    k=15,
)


def with_parsed_score(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Replace a score column of raw text by the parsed double, keeping column order; numbers stay, NaN too."""
    if not isinstance(df.schema[spec.score_col].dataType, StringType):
        return df
    return df.withColumn(spec.score_col, spec.score())


def top_report(sources: Sequence[tuple[DataFrame, SourceSpec]]) -> DataFrame:
    """Top rows of every source, conformed and tagged, as one lazy plan.

    Each branch is its own ``TakeOrderedAndProject``; if any source fails to
    resolve or read, the whole report fails and nothing is produced.
    """
    return union_all(*(spec.conformed(spec.top(df)) for df, spec in sources))


def conformed_catalog(sources: Sequence[tuple[DataFrame, SourceSpec]]) -> DataFrame:
    """Every row of every source in the common schema; no limit, no de-duplication."""
    return union_all(*(spec.conformed(df) for df, spec in sources))


def _catalogs(spark: SparkSession, tables: str) -> list[tuple[DataFrame, SourceSpec]]:
    return [
        (read_table(spark, tables, "catalog_a"), CATALOG_A),
        (read_table(spark, tables, "catalog_b"), CATALOG_B),
    ]


# ---------------------------------------------------------------- reports


def top_shows_report(spark: SparkSession, tables: str) -> DataFrame:
    """Top 10 of the first catalog and top 15 of the second, conformed and tagged."""
    return top_report(_catalogs(spark, tables))


def conformed_catalog_report(spark: SparkSession, tables: str) -> DataFrame:
    """All shows of both catalogs in the common schema with their source tag."""
    return conformed_catalog(_catalogs(spark, tables))


def catalog_a_top_k(spark: SparkSession, tables: str, k: int = 1000) -> DataFrame:
    """The ``k`` best-rated rows of the first catalog with all five columns."""
    return CATALOG_A.top(read_table(spark, tables, "catalog_a"), k)


def catalog_a_top_with_ties(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Rows of the first catalog scoring at least its ``k``-th best score."""
    return top_k_with_ties(read_table(spark, tables, "catalog_a"), CATALOG_A.score(), k)


def catalog_a_limit(spark: SparkSession, tables: str, n: int = 1000) -> DataFrame:
    """At most ``n`` rows of the first catalog, in no particular order."""
    return limit_rows(read_table(spark, tables, "catalog_a"), n)


def catalog_a_copies(spark: SparkSession, tables: str) -> DataFrame:
    """One row per group of identical rows of the first catalog, with its size.

    Grouping treats null as equal to null and NaN as equal to NaN.  Partial
    aggregation collapses copies inside each map task, so a re-delivered row
    repeated a million times shuffles once per task.
    """
    df = read_table(spark, tables, "catalog_a")
    cols = ["Titles", "Year", "Rating", "IMDB_Rating", "Netflix"]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def catalog_b_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """The whole second catalog in rating order, with the parsed score and a 1-based rank."""
    df = read_table(spark, tables, "catalog_b").withColumn("score", CATALOG_B.score())
    return number_rows(df, CATALOG_B.order(F.col("score")), "rank")


def catalog_b_top_per_language(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The ``k`` best-rated listings of the second catalog in each language.

    The language key is trimmed and lower-cased; blank or null languages are
    left out.  Ties break on the serial number.
    """
    df = read_table(spark, tables, "catalog_b").where(F.col("language").isNotNull())
    keyed = df.select(
        F.lower(F.trim(F.col("language"))).alias("language"),
        "sno",
        "show_name",
        CATALOG_B.score().alias("imdb_rating"),
    ).where(F.col("language").isNotNull() & (F.col("language") != ""))
    order = [F.col("imdb_rating").desc_nulls_last(), F.col("sno").asc()]
    ranked = top_k_per_group(keyed, ["language"], order, check_count(k))
    return ranked.select(
        "language", F.col("rank").cast("int").alias("rank"), "sno", "show_name", "imdb_rating"
    )


def relisted_shows(spark: SparkSession, tables: str) -> DataFrame:
    """Shows of the second catalog listed under two or more serial numbers.

    The name key is the show name with surrounding spaces removed, lower-cased;
    blank and null names are left out.
    """
    df = read_table(spark, tables, "catalog_b").where(F.col("show_name").isNotNull())
    keyed = df.select(F.lower(F.trim(F.col("show_name"))).alias("name_key"), "sno").where(
        F.col("name_key").isNotNull() & (F.col("name_key") != "")
    )
    groups = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("n_listings"), F.min("sno").alias("first_sno")
    )
    return groups.where(F.col("n_listings") >= 2)


def rating_quality(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Counts of scored, missing, unparsable and out-of-range scores of one feed.

    A double score is missing when null or NaN and never unparsable.  A text
    score, stripped of surrounding white space, is missing when null, empty,
    ``N/A`` or ``NaN`` in any case, scored when it reads as a decimal number, and
    unparsable otherwise.  Out of range means scored but below 0 or above 10.
    """
    raw = column(spec.score_col)
    if dict(df.dtypes)[spec.score_col] == "string":
        text = F.regexp_replace(raw, r"^\s+|\s+$", "")
        missing = raw.isNull() | (text == "") | F.upper(text).isin("N/A", "NAN")
        scored = ~missing & text.rlike(DECIMAL_PATTERN)
        value = F.when(scored, text.try_cast("double"))
    else:
        missing = raw.isNull() | F.isnan(raw)
        scored = ~missing
        value = F.when(scored, raw.cast("double"))
    unparsable = ~missing & ~scored
    out_of_range = scored & ((value < 0) | (value > 10))

    def n(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")

    return df.agg(
        F.lit(spec.label).alias("source"),
        F.count(F.lit(1)).alias("n_rows"),
        n(scored).alias("n_scored"),
        n(missing).alias("n_missing"),
        n(unparsable).alias("n_unparsable"),
        n(out_of_range).alias("n_out_of_range"),
    )


def rating_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """One row of score-quality counts per source catalog."""
    return union_all(*(rating_quality(df, spec) for df, spec in _catalogs(spark, tables)))


def catalog_b_preview(spark: SparkSession, tables: str, n: int = 20, width: int = 20) -> DataFrame:
    """The ``n`` listings with the smallest serial numbers, long text cut as a console would."""
    df = read_table(spark, tables, "catalog_b")
    return preview(df, n=n, width=width, order=[F.col("sno").asc()])


def catalog_a_renamed(spark: SparkSession, tables: str) -> DataFrame:
    """The first catalog projected to ``show_name, imdb_rating`` with SQL expressions."""
    return project(
        read_table(spark, tables, "catalog_a"), ["Titles AS show_name", "IMDB_Rating AS imdb_rating"]
    )


def catalog_a_tagged(spark: SparkSession, tables: str) -> DataFrame:
    """The first catalog with a ``source`` column naming it."""
    return tag_source(read_table(spark, tables, "catalog_a"), CATALOG_A.label)


def catalog_a_with_top(spark: SparkSession, tables: str) -> DataFrame:
    """The first catalog followed by its own top 10: overlapping rows are kept twice."""
    df = read_table(spark, tables, "catalog_a")
    return union_all(df, CATALOG_A.top(df))


# ---------------------------------------------------------------- DuckDB SQL
# DuckDB SQL over the tables registered as views under their names.  Tests
# compare the queries above with these.

SCORE_B_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(imdb_score, '^[ \\t]+|[ \\t]+$', '', 'g'), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(regexp_replace(imdb_score, '^[ \\t]+|[ \\t]+$', '', 'g') AS DOUBLE) END"
)
SCORE_A_SQL = "CASE WHEN NOT isnan(\"IMDB_Rating\") THEN \"IMDB_Rating\" END"

TOP_A_SQL = f"""
SELECT * FROM catalog_a
ORDER BY {SCORE_A_SQL} DESC NULLS LAST, "Titles" ASC NULLS LAST, "Year" ASC NULLS LAST,
         "Rating" ASC NULLS LAST, "Netflix" ASC NULLS LAST
"""

TOP_B_SQL = f"""
SELECT * FROM catalog_b ORDER BY {SCORE_B_SQL} DESC NULLS LAST, sno ASC
"""

TOP_SHOWS_REPORT_SQL = f"""
(SELECT "Titles" AS show_name, {SCORE_A_SQL} AS imdb_rating, 'Netflix' AS source
   FROM catalog_a
   ORDER BY {SCORE_A_SQL} DESC NULLS LAST, "Titles" ASC NULLS LAST, "Year" ASC NULLS LAST,
            "Rating" ASC NULLS LAST, "Netflix" ASC NULLS LAST
   LIMIT 10)
UNION ALL
(SELECT show_name, {SCORE_B_SQL} AS imdb_rating, 'Prime' AS source
   FROM catalog_b ORDER BY {SCORE_B_SQL} DESC NULLS LAST, sno ASC LIMIT 15)
"""

CONFORMED_CATALOG_SQL = f"""
SELECT "Titles" AS show_name, {SCORE_A_SQL} AS imdb_rating, 'Netflix' AS source FROM catalog_a
UNION ALL
SELECT show_name, {SCORE_B_SQL} AS imdb_rating, 'Prime' AS source FROM catalog_b
"""

CATALOG_A_TOP_K_SQL = TOP_A_SQL + " LIMIT 1000"

CATALOG_A_TOP_WITH_TIES_SQL = f"""
WITH scored AS (SELECT *, {SCORE_A_SQL} AS s FROM catalog_a WHERE {SCORE_A_SQL} IS NOT NULL)
SELECT "Titles", "Year", "Rating", "IMDB_Rating", "Netflix" FROM scored
WHERE s >= (SELECT min(s) FROM (SELECT s FROM scored ORDER BY s DESC LIMIT 10))
"""

CATALOG_A_COPIES_SQL = """
SELECT "Titles", "Year", "Rating", "IMDB_Rating", "Netflix", count(*) AS copies
FROM catalog_a GROUP BY ALL
"""

CATALOG_B_SORTED_SQL = f"""
SELECT *, {SCORE_B_SQL} AS score,
       row_number() OVER (ORDER BY {SCORE_B_SQL} DESC NULLS LAST, sno ASC) AS rank
FROM catalog_b
"""

CATALOG_B_TOP_PER_LANGUAGE_SQL = f"""
WITH keyed AS (
  SELECT lower(trim(language)) AS language, sno, show_name, {SCORE_B_SQL} AS imdb_rating
  FROM catalog_b WHERE language IS NOT NULL AND trim(language) <> ''
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY language
                                    ORDER BY imdb_rating DESC NULLS LAST, sno) AS INT) AS rank
  FROM keyed
)
SELECT language, rank, sno, show_name, imdb_rating FROM ranked WHERE rank <= 3
"""

RELISTED_SHOWS_SQL = """
SELECT lower(trim(show_name)) AS name_key, count(*) AS n_listings, min(sno) AS first_sno
FROM catalog_b WHERE show_name IS NOT NULL AND trim(show_name) <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

RATING_QUALITY_REPORT_SQL = """
WITH b AS (
  SELECT imdb_score IS NULL OR trim(imdb_score) = '' OR upper(trim(imdb_score)) IN ('N/A', 'NAN')
           AS missing,
         regexp_full_match(trim(imdb_score), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           AS scored,
         TRY_CAST(trim(imdb_score) AS DOUBLE) AS v
  FROM catalog_b
)
SELECT 'Netflix' AS source, count(*) AS n_rows,
       count(*) FILTER (WHERE "IMDB_Rating" IS NOT NULL AND NOT isnan("IMDB_Rating")) AS n_scored,
       count(*) FILTER (WHERE "IMDB_Rating" IS NULL OR isnan("IMDB_Rating")) AS n_missing,
       CAST(0 AS BIGINT) AS n_unparsable,
       count(*) FILTER (WHERE NOT isnan("IMDB_Rating")
                          AND ("IMDB_Rating" < 0 OR "IMDB_Rating" > 10)) AS n_out_of_range
FROM catalog_a
UNION ALL
SELECT 'Prime', count(*),
       count(*) FILTER (WHERE NOT missing AND scored),
       count(*) FILTER (WHERE missing),
       count(*) FILTER (WHERE NOT missing AND NOT scored),
       count(*) FILTER (WHERE NOT missing AND scored AND (v < 0 OR v > 10))
FROM b
"""

CATALOG_B_PREVIEW_SQL = """
SELECT sno,
       CASE WHEN length(show_name) > 20 THEN substr(show_name, 1, 17) || '...' ELSE show_name END
         AS show_name,
       release_year, seasons,
       CASE WHEN length(language) > 20 THEN substr(language, 1, 17) || '...' ELSE language END
         AS language,
       CASE WHEN length(genre) > 20 THEN substr(genre, 1, 17) || '...' ELSE genre END AS genre,
       CASE WHEN length(imdb_score) > 20 THEN substr(imdb_score, 1, 17) || '...' ELSE imdb_score END
         AS imdb_score,
       CASE WHEN length(age_rating) > 20 THEN substr(age_rating, 1, 17) || '...' ELSE age_rating END
         AS age_rating
FROM catalog_b ORDER BY sno LIMIT 20
"""

CATALOG_A_RENAMED_SQL = 'SELECT "Titles" AS show_name, "IMDB_Rating" AS imdb_rating FROM catalog_a'

CATALOG_A_TAGGED_SQL = "SELECT *, 'Netflix' AS source FROM catalog_a"

CATALOG_A_WITH_TOP_SQL = f"""
SELECT * FROM catalog_a UNION ALL SELECT * FROM ({TOP_A_SQL} LIMIT 10)
"""
