"""Token counts over a corpus stored as one row per text line.

The corpus table has ``line_id, file_name, line_no, value``.  Tokens are the
pieces of ``value`` between single spaces, empty pieces kept; words are the
non-empty tokens (see ``showreel.functions.tokens``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showreel.functions.tokens import n_tokens, split_tokens
from showreel.operators import tokens as tok
from showreel.operators.ranking import check_count, top_k
from showreel.plans.tables import read_table


def _corpus(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "corpus_lines")


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Total number of space-separated tokens: lines plus spaces."""
    return tok.total_tokens(_corpus(spark, tables), "value", "total_words")


def word_count_nonempty(spark: SparkSession, tables: str) -> DataFrame:
    """Total number of non-empty tokens."""
    return tok.total_words(_corpus(spark, tables), "value", "n_words")


def word_count_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, tokens and words of every file."""
    return tok.counts_per_group(_corpus(spark, tables), ["file_name"], "value")


def line_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every line."""
    return tok.per_line_tokens(_corpus(spark, tables), "line_id", "value")


def line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every token with its line and 0-based position."""
    return tok.explode_tokens(_corpus(spark, tables), "value", keep=["line_id"])


def line_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Each line's tokens as one array, shown joined by ``/`` with their count."""
    parts = split_tokens(F.col("value"))
    return _corpus(spark, tables).select(
        "line_id",
        F.size(parts).cast("int").alias("n_tokens"),
        F.array_join(parts, "/").alias("joined"),
    )


def token_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of rows of the exploded token table."""
    return tok.count_rows(line_tokens(spark, tables), "n")


def first_tokens(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The first ``n`` tokens in reading order: file name, line number, position.

    Every line has at least one token, so the first ``n`` lines (a top-n, not a
    sort) hold the first ``n`` tokens; only those lines are exploded.
    """
    check_count(n, "n")
    corpus = _corpus(spark, tables).select("file_name", "line_no", "value")
    lines = top_k(corpus, [F.col("file_name").asc(), F.col("line_no").asc()], n)
    exploded = tok.explode_tokens(lines, "value", keep=["file_name", "line_no"])
    order = [F.col("file_name").asc(), F.col("line_no").asc(), F.col("pos").asc()]
    return top_k(exploded, order, n).select(
        "file_name", "line_no", F.col("pos").cast("int").alias("pos"), "token"
    )


def word_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every distinct word."""
    return tok.token_frequencies(_corpus(spark, tables), "value")


def most_frequent_words(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with their rank and count."""
    return tok.top_tokens(_corpus(spark, tables), k, "value")


def file_keywords(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best tell each file from the others."""
    return tok.telling_words(_corpus(spark, tables), k)


def distinct_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Exact number of distinct words."""
    return tok.distinct_words(_corpus(spark, tables), "value", "n_distinct")


def approx_distinct_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct words (relative standard error 1%)."""
    return tok.approx_distinct_words(_corpus(spark, tables), "value", 0.01, "n_distinct_est")


def approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Words holding at least 0.1% of all word occurrences, with estimated counts."""
    return tok.frequent_words(_corpus(spark, tables), "value", support=0.001, floor=0.0005)


def longest_lines(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` lines with the most tokens, ties by line id, ranked 1..k."""
    check_count(k)
    lines = _corpus(spark, tables).select(
        "line_id", "file_name", "line_no", n_tokens(F.col("value")).alias("n_tokens")
    )
    order = [F.col("n_tokens").desc(), F.col("line_id").asc()]
    best = top_k(lines, order, k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "line_id", "file_name", "line_no", "n_tokens")


# ---------------------------------------------------------------- DuckDB SQL
# DuckDB SQL over the tables registered as views under their names.

_TOKENS_SQL = """
SELECT line_id, file_name, line_no,
       CAST(generate_subscripts(string_split(value, ' '), 1) - 1 AS INT) AS pos,
       unnest(string_split(value, ' ')) AS token
FROM corpus_lines
"""

WORD_COUNT_SQL = """
SELECT CAST(coalesce(sum(len(string_split(value, ' '))), 0) AS BIGINT) AS total_words
FROM corpus_lines
"""

WORD_COUNT_NONEMPTY_SQL = """
SELECT CAST(coalesce(sum(len(list_filter(string_split(value, ' '), lambda x: x <> ''))), 0) AS BIGINT)
       AS n_words
FROM corpus_lines
"""

WORD_COUNT_PER_FILE_SQL = """
SELECT file_name, count(*) AS n_lines,
       CAST(sum(len(string_split(value, ' '))) AS BIGINT) AS n_tokens,
       CAST(sum(len(list_filter(string_split(value, ' '), lambda x: x <> ''))) AS BIGINT) AS n_words
FROM corpus_lines GROUP BY file_name
"""

LINE_TOKEN_COUNTS_SQL = """
SELECT line_id, CAST(len(string_split(value, ' ')) AS INT) AS n_tokens FROM corpus_lines
"""

LINE_TOKENS_SQL = f"SELECT line_id, pos, token FROM ({_TOKENS_SQL})"

LINE_SPLITS_SQL = """
SELECT line_id, CAST(len(string_split(value, ' ')) AS INT) AS n_tokens,
       array_to_string(string_split(value, ' '), '/') AS joined
FROM corpus_lines
"""

TOKEN_ROW_COUNT_SQL = f"SELECT count(*) AS n FROM ({_TOKENS_SQL})"

FIRST_TOKENS_SQL = f"""
SELECT file_name, line_no, pos, token FROM ({_TOKENS_SQL})
ORDER BY file_name, line_no, pos LIMIT 10
"""

WORD_FREQUENCIES_SQL = f"""
SELECT token, count(*) AS n FROM ({_TOKENS_SQL}) WHERE token <> '' GROUP BY token
"""

MOST_FREQUENT_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INT) AS rank, token, n
FROM ({WORD_FREQUENCIES_SQL}) ORDER BY n DESC, token LIMIT 20
"""

DISTINCT_WORD_COUNT_SQL = f"SELECT count(*) AS n_distinct FROM ({WORD_FREQUENCIES_SQL})"

LONGEST_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_tokens DESC, line_id) AS INT) AS rank,
       line_id, file_name, line_no, n_tokens
FROM (SELECT line_id, file_name, line_no, CAST(len(string_split(value, ' ')) AS INT) AS n_tokens
      FROM corpus_lines)
ORDER BY n_tokens DESC, line_id LIMIT 10
"""

FILE_KEYWORDS_SQL = """
WITH counts AS (
  SELECT file_name, token, count(*) AS n
  FROM (SELECT file_name, unnest(string_split(value, ' ')) AS token FROM corpus_lines) WHERE token <> '' GROUP BY ALL
), scored AS (
  SELECT file_name, token, n,
         round(n * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / count(*) OVER (PARTITION BY token)), 6) AS score
  FROM counts
)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, token) AS INT) AS rank, token, n, score
FROM scored QUALIFY rank <= 10
"""
