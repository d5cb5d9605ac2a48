"""Token operators over a table of text lines.

All of them stay in the JVM: ``split``, ``posexplode`` and hash aggregation
with map-side partial aggregation, so a very frequent word or a very large file
never concentrates rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showreel.functions.tokens import n_tokens, n_words, split_tokens
from showreel.operators.ranking import check_count, top_k, top_k_per_group


def explode_tokens(df: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token, empty ones included: ``*keep, pos, token`` (``pos`` is 0-based)."""
    return df.select(*keep, F.posexplode(split_tokens(F.col(value))).alias("pos", "token"))


def explode_words(df: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty token: ``*keep, token``."""
    return explode_tokens(df, value, keep).where(F.col("token") != "").drop("pos")


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Exact row count as a one-row table; partial counts per task, one merge."""
    return df.agg(F.count(F.lit(1)).alias(name))


def total_tokens(df: DataFrame, value: str = "value", name: str = "total_words") -> DataFrame:
    """Sum of token counts over all lines; 0 for an empty table."""
    return df.agg(F.coalesce(F.sum(n_tokens(F.col(value))), F.lit(0)).cast("long").alias(name))


def total_words(df: DataFrame, value: str = "value", name: str = "n_words") -> DataFrame:
    """Number of non-empty tokens over all lines; 0 for an empty table."""
    return df.agg(F.coalesce(F.sum(n_words(F.col(value))), F.lit(0)).cast("long").alias(name))


def counts_per_group(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Lines, tokens and words per group."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(n_tokens(v)).cast("long").alias("n_tokens"),
        F.sum(n_words(v)).cast("long").alias("n_words"),
    )


def token_frequencies(df: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of every distinct word: ``token, n``."""
    return explode_words(df, value).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def top_tokens(df: DataFrame, k: int, value: str = "value") -> DataFrame:
    """The ``k`` most frequent words, ties by the word: ``rank, token, n``.

    The frequency table is shuffled once; the top-k keeps ``k`` rows per task and
    the 1..k numbering runs over those ``k`` rows only.
    """
    check_count(k)
    freq = token_frequencies(df, value)
    best = top_k(freq, [F.col("n").desc(), F.col("token").asc()], k)
    order = Window.orderBy(F.col("n").desc(), F.col("token").asc())
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "token", "n")


def distinct_words(df: DataFrame, value: str = "value", name: str = "n_distinct") -> DataFrame:
    """Exact number of distinct words."""
    return explode_words(df, value).agg(F.count_distinct("token").alias(name))


def approx_distinct_words(
    df: DataFrame, value: str = "value", rsd: float = 0.01, name: str = "n_distinct_est"
) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words, in one pass.

    Each task keeps a fixed register array (about 16 KB at ``rsd = 0.01``), so
    memory does not grow with the vocabulary; the relative standard error is
    ``rsd``.  An empty table gives 0.
    """
    return explode_words(df, value).agg(
        F.approx_count_distinct("token", rsd).cast("double").alias(name)
    )


def frequent_words(
    df: DataFrame,
    value: str = "value",
    support: float = 0.001,
    floor: float = 0.0005,
    max_items: int = 65_536,
    buckets: int = 32,
) -> DataFrame:
    """Words occurring at least ``support`` times the number of word occurrences.

    One pass with frequent-items sketches (``approx_top_k``).  Words are hashed
    into ``buckets``; each bucket's sketch sees a disjoint set of words, so the
    sketches merge in parallel, one reducer per bucket, instead of every task's
    sketch meeting in one.  A sketch of ``max_items`` counters is off by at most
    about ``3 / max_items`` of its bucket's infrequent words, which hashing spreads
    evenly over the buckets; a very frequent word adds nothing to the error.
    With the defaults that is under 1% of a count at ``floor``, and a task holds
    at most ``buckets * max_items`` words, about two million.  Words estimated at or above the midpoint of
    ``floor`` and ``support`` are reported, so every word at ``support`` is found
    and none below ``floor`` is.  Result: ``token, est_count``.
    """
    if not 0 < floor < support <= 1:
        raise ValueError("need 0 < floor < support <= 1")
    k = int(1 / floor) + 1
    cut = (floor + support) / 2
    tokens = explode_words(df, value)
    per_bucket = tokens.groupBy(F.pmod(F.xxhash64("token"), F.lit(buckets)).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(token, {k}, {int(max_items)})").alias("_items"),
    )
    # One row per bucket: the word total is a sum over at most ``buckets`` rows.
    total = F.sum("_n").over(Window.partitionBy())
    with_total = per_bucket.withColumn("_total", total)
    items = with_total.select("_total", F.explode("_items").alias("_it"))
    return items.where(F.col("_it.count") >= F.col("_total") * cut).select(
        F.col("_it.item").alias("token"), F.col("_it.count").cast("double").alias("est_count")
    )


def per_line_tokens(df: DataFrame, key: str = "line_id", value: str = "value") -> DataFrame:
    """Token count of every line: ``key, n_tokens``."""
    return df.select(key, n_tokens(F.col(value)).alias("n_tokens"))


def telling_words(df: DataFrame, k: int, group: str = "file_name", value: str = "value") -> DataFrame:
    """The ``k`` words that best tell each group from the others: ``group, rank, token, n, score``.

    The score is the word's occurrences in the group times the logarithm of how many
    times rarer than the groups are those that hold it, rounded to six decimals; ties
    go by the word.  Lines are first dealt into parts of limited size, mostly whole groups, since a task
    holds the counts of all words that it reads; the words are counted there before they move.  The groups
    that hold a word are counted over the rows of that word, which need no second count of the lines.
    """
    lines = df.select(group, value, F.xxhash64(group).alias("_dealt")).hint("rebalance", "_dealt")
    counts = explode_words(lines, value, [group]).groupBy(group, "token").agg(F.count("*").alias("n"))
    held = counts.withColumn("_holding", F.count("*").over(Window.partitionBy("token")))
    groups = F.broadcast(df.agg(F.count_distinct(group).alias("_groups")))  # one row
    score = F.round(F.col("n") * F.log(F.col("_groups") / F.col("_holding")), 6)
    scored = held.crossJoin(groups).select(group, "token", "n", score.alias("score"))
    best = top_k_per_group(scored, [group], [F.col("score").desc(), F.col("token").asc()], k)
    return best.select(group, "rank", "token", "n", "score")
