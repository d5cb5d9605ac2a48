"""Streams that watch the task-run log: failures by hour, and attempts that don't end."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showreel.streaming.jobs import _start, latest_month_versions, merge_months
from showreel.streaming.versions import latest, publish, read_if_exists

HOUR = timedelta(hours=1)
#: An attempt of a task instance.
ATTEMPT = ("dag_id", "task_id", "logical_ts", "try_number")


def hour_start(time: Column) -> Column:
    """The full clock hour that holds a wall-clock time, whatever the session's time zone."""
    return time - F.make_dt_interval(mins=F.minute(time), secs=F.date_part(F.lit("SECOND"), time))


def _moment(time: datetime) -> Column:
    return F.to_timestamp_ntz(F.lit(time.isoformat(sep=" ")))


def _reached(spark: SparkSession, path: str, before: int | None = None) -> datetime | None:
    """How far the log has come, in log time, by the batches that are done."""
    found = latest(spark, path, before)
    return None if found is None else found.first()[0]


def _move_on(batch: DataFrame, path: str, batch_id: int) -> datetime | None:
    """Publish and return how far the log has come with this batch."""
    spark = batch.sparkSession
    times = [batch.agg(F.max("logged_at")).first()[0], _reached(spark, path, batch_id)]
    now = max((t for t in times if t), default=None)
    publish(spark.createDataFrame([(now,)], "reached timestamp_ntz"), path, batch_id)
    return now


# ---------------------------------------------------------------- failures by hour


def start_hourly_failures(
    runs: DataFrame, output: str, checkpoint: str, grace: timedelta = HOUR, trigger: dict | None = None
) -> StreamingQuery:
    """Count failed runs by workflow and hour of their end while their log arrives in order of ``logged_at``.

    An hour stays open for ``grace`` after its end.  Once the log has passed that, its counts are
    written to ``closed`` under ``output`` and never change again.  Failures logged later are written to
    ``late``, one row each.  Should the log itself come out of order, a failure of a closed hour counts as late too.

    Streaming de-duplication on ``run_id`` drops copies, so its state grows with the number of failures.
    Other records only tell how far the log has come; one for each minute of the log is kept.  Open hours
    are the only other state: a batch reads and writes a few rows for each workflow.
    """
    spark = runs.sparkSession
    failed = F.coalesce(F.col("state") == "failed", F.lit(False))
    minute = F.date_trunc("minute", F.col("logged_at").cast("timestamp")).cast("long")
    marked = runs.select(
        failed.alias("failed"), F.when(failed, F.col("run_id")).otherwise(minute).alias("seen_as"),
        "run_id", "dag_id", "task_id", "logged_at", hour_start(F.coalesce("end_ts", "logged_at")).alias("hour_start"),
    )

    def count(batch: DataFrame, batch_id: int) -> None:
        before = _reached(spark, f"{output}/reached", batch_id)
        batch.persist()  # several outputs of one batch
        try:
            closes = F.col("hour_start") + F.lit(HOUR + grace)
            is_late = F.col("logged_at") > closes
            if before:
                is_late = is_late | (closes < _moment(before))
            failures = batch.where("failed")
            late = failures.where(is_late).select("run_id", "dag_id", "task_id", "hour_start", "logged_at")
            late.write.mode("overwrite").parquet(f"{output}/late/batch={batch_id}")
            counts = failures.where(~is_late).groupBy("dag_id", "hour_start").agg(F.count("*").alias("n_failed"))
            still_open = latest(spark, f"{output}/open", batch_id)
            if still_open is not None:
                counts = counts.unionByName(still_open).groupBy("dag_id", "hour_start").agg(F.sum("n_failed").alias("n_failed"))
            now = _move_on(batch, f"{output}/reached", batch_id)
            over = closes < _moment(now) if now else F.lit(False)
            counts.where(over).write.mode("overwrite").parquet(f"{output}/closed/batch={batch_id}")
            publish(counts.where(~over), f"{output}/open", batch_id)
        finally:
            batch.unpersist()

    unique = marked.dropDuplicates(["failed", "seen_as"])
    return _start(unique.writeStream.foreachBatch(count), checkpoint, trigger)


def hourly_failures(spark: SparkSession, output: str) -> DataFrame:
    """``dag_id``, ``hour_start``, ``n_failed`` and ``n_late`` of all hours with a failure so far, open ones included."""
    n_failed, none = F.col("n_failed"), F.lit(0).cast("long")
    parts = [read_if_exists(spark, f"{output}/closed"), latest(spark, f"{output}/open")]
    found = [p.select("dag_id", "hour_start", n_failed, none.alias("n_late")) for p in parts if p is not None]
    late = read_if_exists(spark, f"{output}/late")
    if late is not None:
        found.append(late.select("dag_id", "hour_start", none.alias("n_failed"), F.lit(1).cast("long").alias("n_late")))
    rows = spark.createDataFrame([], "dag_id string, hour_start timestamp_ntz, n_failed bigint, n_late bigint")
    for part in found:
        rows = rows.unionByName(part)
    return rows.groupBy("dag_id", "hour_start").agg(F.sum("n_failed").alias("n_failed"), F.sum("n_late").alias("n_late"))


# ---------------------------------------------------------------- stuck attempts


def start_attempt_watch(runs: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the earliest start and end of every attempt while the log arrives; ``stuck_attempts`` reads it at any time.

    Attempts are kept by month of ``logical_ts`` like the task-state table: a batch writes new versions
    of the months it touches.  Both times are minima, so copies, late records and replayed batches change nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*ATTEMPT, F.col("start_ts").alias("started_at"), F.col("end_ts").alias("ended_at"))
        merge_months(new, f"{output}/attempts", batch_id, _earliest)
        _move_on(batch, f"{output}/reached", batch_id)

    return _start(runs.writeStream.foreachBatch(merge), checkpoint, trigger)


def _earliest(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(*ATTEMPT).agg(F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at"))


def stuck_attempts(spark: SparkSession, output: str, limit: timedelta = HOUR) -> DataFrame:
    """Attempts that ran for longer than ``limit``, or still do, as far as the log has come.

    An attempt is gone from the result once a late record shows that it ended in time.
    """
    found, reached = read_if_exists(spark, f"{output}/attempts"), _reached(spark, f"{output}/reached")
    if found is None or reached is None:
        return spark.createDataFrame([], "dag_id string, task_id string, logical_ts timestamp_ntz, try_number int, started_at timestamp_ntz, ended_at timestamp_ntz")
    deadline = F.col("started_at") + F.lit(limit)
    overdue = (deadline <= _moment(reached)) & (F.col("ended_at").isNull() | (F.col("ended_at") > deadline))
    return latest_month_versions(found).where(overdue).select(*ATTEMPT, "started_at", "ended_at")
