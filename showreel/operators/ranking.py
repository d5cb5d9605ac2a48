"""Sorting, limits and top-k.

Ranking is always a total order: callers pass tie-break columns so that the rows
kept at a cut never depend on partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showreel.session import shared_root


def check_count(n: int, what: str = "k") -> int:
    """Validate a row count argument: a non-negative integer."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"{what} must be an integer, got {n!r}")
    if n < 0:
        raise ValueError(f"{what} must not be negative, got {n}")
    return n


def sort_desc(df: DataFrame, by: Column | str, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Global sort on ``by`` descending with nulls last, then the tie-breaks.

    A range-partitioned sort: Spark samples the key, shuffles rows into ordered
    ranges and sorts each range, so no task sees more than its range.
    """
    key = F.col(by) if isinstance(by, str) else by
    return df.orderBy(key.desc_nulls_last(), *tiebreak)


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows, no order promised; 0 gives an empty table, negative raises.

    Planned as a per-partition local limit followed by a global limit, so at most
    ``n`` rows per partition move.
    """
    return df.limit(check_count(n, "n"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with all their columns.

    The limit sits directly on the sort, which Catalyst plans as
    ``TakeOrderedAndProject``: every partition keeps its own best ``k`` rows and
    only those are merged, so no full sort or range shuffle happens.
    """
    return df.orderBy(*order).limit(check_count(k))


def top_k_with_ties(df: DataFrame, score: Column, k: int) -> DataFrame:
    """Rows whose score is at least the ``k``-th best score; null scores never qualify.

    The threshold is a scalar subquery over a top-k (at most ``k`` rows reach the
    driver-side merge), then the table is filtered by it in one narrow pass.
    """
    check_count(k)
    scored = df.where(score.isNotNull())
    if k == 0:
        return scored.limit(0)
    best = scored.select(score.alias("_score")).orderBy(F.col("_score").desc()).limit(k)
    threshold = best.agg(F.min("_score")).scalar()
    return scored.where(score >= threshold)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k in ``rank_col``.

    A ``row_number`` filter, which Spark plans with a partial group limit before
    the shuffle: each map task forwards at most ``k`` rows per group, so a group
    holding a third of the table costs no more shuffle than a small one.  Spark
    inserts that limit for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1000 by default); raise the setting for larger ``k``.
    """
    check_count(k)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Sort the whole table and number each row by its 1-based position, without gaps.

    A window over the whole table would pull every row into one task.  Instead
    the table is range-sorted, each row gets its partition id and its offset
    inside the partition, the sorted result is checkpointed so both uses see the
    same partitions, and a running total of partition sizes (one row per
    partition, broadcast) turns offsets into global positions.
    """
    spark = df.sparkSession
    shared_root(spark)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_start"),
    )
    # One row per partition of the sorted table: its size is bounded by the
    # partition count, never by the data.
    numbered = sorted_rows.join(F.broadcast(starts), "_part")
    position = F.col("_start") + (F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)) + 1
    return numbered.withColumn(rank_col, position.cast("long")).drop("_part", "_mono", "_start")
