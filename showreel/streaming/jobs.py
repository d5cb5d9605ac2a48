"""Streaming jobs: running word total, feed load, top-shows report, events, task states."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showreel.functions.tokens import n_tokens
from showreel.operators.conform import union_all
from showreel.operators.runs import emitting, latest_states, to_events
from showreel.plans.catalogs import SourceSpec
from showreel.sources.feeds import FeedLayout, validate_lines
from showreel.sources.lines import fix_splits, number_lines, scan_text
from showreel.streaming.versions import latest, publish, read_if_exists

UNTIL_CAUGHT_UP = {"availableNow": True}


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(
        **(trigger or UNTIL_CAUGHT_UP)
    ).start()


# ---------------------------------------------------------------- word total


def start_word_total(
    lines: DataFrame, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the total token count of a stream of text lines (column ``value``).

    A streaming global aggregation: the running sum lives in the state store
    of the checkpoint, so after a restart each line still counts exactly once.
    Each micro-batch publishes the new total as a version of ``output``.
    """
    totals = lines.agg(
        F.coalesce(F.sum(n_tokens(F.col("value"))), F.lit(0)).cast("long").alias("total_words")
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: publish(df, output, batch_id)
    )
    return _start(writer, checkpoint, trigger)


def word_total(spark: SparkSession, output: str) -> DataFrame:
    """The latest published total; 0 when no line has arrived yet."""
    found = latest(spark, output)
    if found is None:
        return spark.createDataFrame([(0,)], "total_words bigint")
    return found


# ---------------------------------------------------------------- feed load


def start_feed_load(
    spark: SparkSession,
    root: str,
    layout: FeedLayout,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Validate and load the layout's ``.csv`` files as they land under ``root``.

    The layout's folder under ``root`` must exist when the query starts.

    The file source hands every new file to exactly one micro-batch, whole;
    ``files_per_batch`` bounds how many files one micro-batch takes.
    Each batch numbers its lines, judges each file by its own header and
    writes valid rows and quarantined lines under ``batch=<id>``; a replayed
    batch has the same files and replaces its own folders.
    """
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    tagged = scan_text(
        spark, f"{root.rstrip('/')}/{layout.folder}", "*.csv", stream=True, **options
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        fix_splits(batch.sparkSession)  # the stream's own session
        load = validate_lines(number_lines(batch, root), layout)
        # Two outputs from one batch: read and validate its files once.
        load.checked.persist()
        try:
            load.valid.write.mode("overwrite").parquet(f"{valid_path}/batch={batch_id}")
            load.quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            load.checked.unpersist()

    return _start(tagged.writeStream.foreachBatch(load_batch), checkpoint, trigger)


def loaded_rows(spark: SparkSession, valid_path: str, layout: FeedLayout) -> DataFrame:
    """All valid rows loaded so far, in the layout's typed columns."""
    found = read_if_exists(spark, valid_path)
    if found is None:
        return spark.createDataFrame([], layout.schema())
    names = [c.split(" ")[0] for c in layout.schema().split(", ")]
    return found.select(*names)


# ---------------------------------------------------------------- top-shows report


def start_top_rows(
    rows: DataFrame, spec: SourceSpec, state_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the spec's top ``k`` rows of a stream of catalog rows.

    The top ``k`` of everything seen is the top ``k`` of (the previous top ``k``
    plus the new batch), so each micro-batch ranks at most ``k`` old rows with
    its own rows in one distributed top-k and publishes the result as a new
    version.  Late rows compete like any other; repeated rows stay separate.
    """
    spark = rows.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = latest(spark, state_path, before=batch_id)
        candidates = batch if previous is None else batch.unionByName(previous)
        publish(spec.top(candidates), state_path, batch_id)

    return _start(rows.writeStream.foreachBatch(merge), checkpoint, trigger)


def current_report(spark: SparkSession, states: Sequence[tuple[str, SourceSpec]]) -> DataFrame:
    """The report from the latest top rows of every source, conformed and tagged."""
    parts = []
    for path, spec in states:
        top = latest(spark, path)
        if top is not None:
            parts.append(spec.conformed(top))
    if not parts:
        return spark.createDataFrame([], "show_name string, imdb_rating double, source string")
    return union_all(*parts)


# ---------------------------------------------------------------- status events


def start_status_events(
    runs: DataFrame, application: str, output: str, checkpoint: str,
    trigger: dict | None = None, max_copy_delay: str | None = None,
) -> StreamingQuery:
    """Append one event per failed or successful record to a Parquet table, once.

    Streaming de-duplication keeps every emitted ``run_id`` in the state store,
    so a copy delivered any time later emits nothing; the file sink's log
    makes each micro-batch's output appear exactly once.  A record without a
    workflow name fails the query.

    That state grows with the number of events.  Where copies are known to
    arrive within a bounded delay of their ``logged_at`` (``"30 days"``, say),
    ``max_copy_delay`` lets the state forget older run ids; a copy later than
    that would emit again.
    """
    records = emitting(runs)
    if max_copy_delay:
        # Watermarks need TIMESTAMP; the log time is wall-clock, and only
        # differences of days matter here.
        timed = records.withColumn("_event_time", F.col("logged_at").cast("timestamp"))
        unique = (
            timed.withWatermark("_event_time", max_copy_delay)
            .dropDuplicatesWithinWatermark(["run_id"])
            .drop("_event_time")
        )
    else:
        unique = records.dropDuplicates(["run_id"])
    events = to_events(unique, application)
    writer = events.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, trigger)


# ---------------------------------------------------------------- task-state table

STATE_COLUMNS = ("dag_id", "task_id", "logical_ts", "run_id", "try_number", "state", "logged_at")


def latest_month_versions(table: DataFrame) -> DataFrame:
    """Rows of the newest version of every month partition of a state table.

    The newest versions are found first, from partition values alone: one row per month,
    bounded by the calendar span.  Filtering on them as literals keeps the files of older
    versions out of the scan, so reading costs the same however many batches there were.
    """
    months: dict[int, list[str]] = {}
    for month, version in table.groupBy("logical_month").agg(F.max("v")).collect():
        months.setdefault(version, []).append(month)
    newest = F.lit(False)
    for version, own in months.items():
        newest = newest | ((F.col("v") == version) & F.col("logical_month").isin(own))
    return table.where(newest)


def merge_months(
    new: DataFrame, table_path: str, batch_id: int, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge a batch's rows into a table partitioned by month of ``logical_ts`` and by version.

    ``combine`` makes one row of the old and new rows of a key.  Only the months that the batch touches
    are read, in their newest version, and written, as version ``batch_id``.
    """
    month = F.date_format("logical_ts", "yyyy-MM")
    cols, spark = new.columns, new.sparkSession
    rows = new.withColumn("logical_month", month)
    # Distinct months of one batch: bounded by the calendar span it covers.
    touched = [r.logical_month for r in rows.select("logical_month").distinct().collect()]
    if not touched:
        return
    current = read_if_exists(spark, table_path)
    if current is not None:
        current = current.where(F.col("logical_month").isin(touched) & (F.col("v") < batch_id))
        rows = rows.unionByName(latest_month_versions(current).select(*cols, "logical_month"))
    merged = combine(rows).withColumn("logical_month", month)
    (
        merged.select(*cols, "logical_month", F.lit(batch_id).alias("v"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("logical_month", "v")
        .parquet(table_path)
    )


def start_state_upsert(
    runs: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Merge arriving task-run records into a table holding each instance's latest record.

    The table is partitioned by the calendar month of ``logical_ts`` and by
    version.  A log arrives roughly in time order, so a micro-batch touches the
    newest months and the months of its late records only: it reads the newest
    version of those months, keeps the latest record per instance over old and
    new rows together, and writes them as version ``batch id`` of those months.
    Older versions are never modified, so a failed batch leaves the table as it
    was and its replay writes the same version again.  "Latest" is a maximum,
    so arrival order never matters.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_months(batch.select(*STATE_COLUMNS), table_path, batch_id, latest_states)

    return _start(runs.writeStream.foreachBatch(merge), checkpoint, trigger)


def superseded_state_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """``(logical_month, v)`` versions of the state table that a newer version replaces.

    Readers never use them; an operator may remove their folders to reclaim
    space once no reader started before the newer version is still running.
    """
    found = read_if_exists(spark, table_path)
    if found is None:
        return spark.createDataFrame([], "logical_month string, v int")
    versions = found.select("logical_month", "v").distinct()
    newest = versions.groupBy("logical_month").agg(F.max("v").alias("_newest"))
    return versions.join(F.broadcast(newest), "logical_month").where(
        F.col("v") < F.col("_newest")
    ).select("logical_month", "v")


def state_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged task-instance state table: the newest version of every month."""
    found = read_if_exists(spark, table_path)
    if found is None:
        return spark.createDataFrame(
            [], "dag_id string, task_id string, logical_ts timestamp_ntz, run_id bigint, "
            "try_number int, state string, logged_at timestamp_ntz"
        )
    return latest_month_versions(found).select(*STATE_COLUMNS)
