"""Task-run logs of a workflow scheduler turned into events, states and counts.

A log record has ``run_id, dag_id, task_id, logical_ts, try_number, state,
logged_at`` (and more).  Records with the same ``run_id`` are copies of one
delivery.  ``(dag_id, task_id, logical_ts)`` identifies a task instance, which
has several records as it moves through states and retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showreel.operators.series import unbroken_series

INSTANCE_KEY = ("dag_id", "task_id", "logical_ts")

# Event titles for the two terminal states that emit an event; %s is the
# workflow name, then the task name.
FAILED_TITLE = "Heeey!, something went wrong with dag: %s; failed task: %s"
SUCCESS_TITLE = "Dag: %s update, task successfully completed: %s"

# Alert type of each emitting state.
ALERT_TYPES = {"failed": "error", "success": "success"}

# States that end an attempt, ranked above queued (1) and running (2).
FINAL_STATES = ("up_for_retry", "success", "failed", "skipped", "upstream_failed")


def state_rank(state: Column) -> Column:
    """Progress rank of a state: null 0, queued 1, running 2, final states 3, other text 0."""
    return (
        F.when(state == "queued", 1)
        .when(state == "running", 2)
        .when(state.isin(*FINAL_STATES), 3)
        .otherwise(0)
    )


def required(c: Column, message: str) -> Column:
    """``c`` itself, failing the job with ``message`` when it is null."""
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)


def emitting(runs: DataFrame) -> DataFrame:
    """Records whose state emits an event."""
    return runs.where(F.col("state").isin(*ALERT_TYPES))


def to_events(records: DataFrame, application: str) -> DataFrame:
    """Event fields for emitting records: ``run_id, title, text, tags, alert_type``.

    A record without a workflow name fails the job: the event could not say
    which process it belongs to.
    """
    dag = required(F.col("dag_id"), "task-run record without dag_id cannot emit an event")
    task = F.col("task_id")
    state = F.col("state")
    title = F.when(state == "failed", F.format_string(FAILED_TITLE, dag, task)).otherwise(
        F.format_string(SUCCESS_TITLE, dag, task)
    )
    text = F.format_string(
        "Task %s of workflow %s, run of %s, ended %s (attempt %s).",
        task,
        dag,
        F.substring(F.col("logical_ts").cast("string"), 1, 19),
        state,
        F.col("try_number"),
    )
    tags = F.array(F.lit(f"application:{application}"), F.concat(F.lit("process:"), dag))
    alert = F.when(state == "failed", ALERT_TYPES["failed"]).otherwise(ALERT_TYPES["success"])
    return records.select(
        "run_id",
        title.alias("title"),
        text.alias("text"),
        tags.alias("tags"),
        alert.alias("alert_type"),
    )


def status_events(runs: DataFrame, application: str) -> DataFrame:
    """One alert event per failed or successful record; copies emit once.

    Copies share every column, so de-duplicating on ``run_id`` after the state
    filter keeps one of identical rows; the aggregation is partial per task.
    """
    return to_events(emitting(runs).dropDuplicates(["run_id"]), application)


def latest_record_struct() -> Column:
    """Struct ordering records of an instance: try, state rank, logged time, run id."""
    return F.struct(
        F.col("try_number").alias("try_number"),
        state_rank(F.col("state")).alias("state_rank"),
        F.col("logged_at").alias("logged_at"),
        F.col("run_id").alias("run_id"),
        F.col("state").alias("state"),
    )


def latest_states(runs: DataFrame) -> DataFrame:
    """The latest record of every task instance, whatever the arrival order.

    ``max`` over a struct compares fields left to right, so one hash
    aggregation (partial per task, then merged) picks the record with the
    highest try, then state rank, then ``logged_at``, then ``run_id``.  Copies
    are equal structs and collapse by themselves.
    """
    best = runs.groupBy(*INSTANCE_KEY).agg(F.max(latest_record_struct()).alias("_best"))
    return best.select(
        *INSTANCE_KEY,
        F.col("_best.run_id").alias("run_id"),
        F.col("_best.try_number").alias("try_number"),
        F.col("_best.state").alias("state"),
        F.col("_best.logged_at").alias("logged_at"),
    )


def daily_outcomes(runs: DataFrame) -> DataFrame:
    """Distinct successful and failed runs per workflow and calendar day of ``logical_ts``."""
    run_id = F.col("run_id")
    return runs.groupBy("dag_id", F.to_date("logical_ts").alias("run_date")).agg(
        F.count_distinct(F.when(F.col("state") == "success", run_id)).alias("n_success"),
        F.count_distinct(F.when(F.col("state") == "failed", run_id)).alias("n_failed"),
    )


def retry_summary(runs: DataFrame) -> DataFrame:
    """Per workflow and calendar day of ``logical_ts``: task instances, how many
    needed more than one try, and the most tries any instance took.

    Two hash aggregations, both partial per task: the highest try of each
    instance, then counts per workflow and day.  Copies change no maximum.
    """
    tries = runs.groupBy(*INSTANCE_KEY).agg(F.max("try_number").alias("_tries"))
    return tries.groupBy("dag_id", F.to_date("logical_ts").alias("run_date")).agg(
        F.count(F.lit(1)).alias("n_instances"),
        F.count(F.when(F.col("_tries") > 1, 1)).alias("n_retried"),
        F.max("_tries").alias("max_tries"),
    )


# States that mean an attempt finished with an outcome.
FINISHED_STATES = ("success", "failed", "up_for_retry", "upstream_failed", "skipped")


def host_failures(runs: DataFrame) -> DataFrame:
    """Per worker and calendar day of ``start_ts``: failed attempts and finished attempts.

    Attempts are distinct ``run_id``; records without a host or a start time
    are left out.  One hash aggregation with partial counts per task.
    """
    started = runs.where(F.col("hostname").isNotNull() & F.col("start_ts").isNotNull())
    run_id = F.col("run_id")
    state = F.col("state")
    return started.groupBy("hostname", F.to_date("start_ts").alias("run_date")).agg(
        F.count_distinct(F.when(state == "failed", run_id)).alias("n_failed"),
        F.count_distinct(F.when(state.isin(*FINISHED_STATES), run_id)).alias("n_finished"),
    )


def duration_percentiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of attempt duration in seconds, per workflow and task.

    Only attempts with both a start and an end count, each ``run_id`` once.
    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1 / accuracy``), so a workflow owning a third of the log needs no more
    memory than a small one.
    """
    finished = (
        runs.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
        .select(
            "dag_id", "task_id", "run_id",
            # Difference of the wall-clock times themselves: no time zone, so no
            # daylight-saving hour is gained or lost.
            F.timestamp_diff("MICROSECOND", "start_ts", "end_ts").alias("_micros"),
        )
        .dropDuplicates(["run_id"])
    )
    seconds = F.col("_micros") / 1_000_000
    return finished.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.percentile_approx(seconds, 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx(seconds, 0.95, accuracy).alias("p95_seconds"),
    )


def dashboard(runs: DataFrame) -> DataFrame:
    """Per workflow: its runs by outcome, and the tasks of its last run by current state.

    A run (one logical time) failed if any task is failed or upstream_failed, succeeded if
    all tasks are success or skipped, and is running otherwise.
    """
    state, known = F.col("state"), ("queued", "running", *FINAL_STATES)
    tasks = [F.count_if(state == s).alias(f"last_{s}") for s in known]
    tasks.append(F.count_if(state.isNull() | ~state.isin(*known)).alias("last_other"))
    per_run = latest_states(runs).groupBy("dag_id", "logical_ts").agg(*tasks, F.count("*").alias("_all"))
    failed = F.col("last_failed") + F.col("last_upstream_failed") > 0
    succeeded = F.col("last_success") + F.col("last_skipped") == F.col("_all")
    names = [f"last_{s}" for s in (*known, "other")]
    return per_run.groupBy("dag_id").agg(
        F.count_if(succeeded).alias("runs_success"),
        F.count_if(failed).alias("runs_failed"),
        F.count_if(~succeeded & ~failed).alias("runs_running"),
        F.max(F.struct(F.col("logical_ts").alias("last_run"), *names)).alias("_last"),
    ).select("dag_id", "runs_success", "runs_failed", "runs_running", "_last.*")


def incidents(runs: DataFrame) -> DataFrame:
    """Consecutive failed instances of a task as one row, with the next success, if any.

    Instances in other states than failed and success neither end nor lengthen an incident.
    """
    ended = latest_states(runs).where(F.col("state").isin("failed", "success"))
    time = F.col("logical_ts")
    series = unbroken_series(ended, ["dag_id", "task_id"], "state", time, F.date_trunc("month", time))
    # Failures and successes take turns, so what follows an incident is its recovery.
    after = F.lead("first").over(Window.partitionBy("dag_id", "task_id").orderBy("first"))
    return series.withColumn("recovered_at", after).where("value = 'failed'").select(
        "dag_id", "task_id", F.col("first").alias("first_failed"), F.col("last").alias("last_failed"),
        F.col("n").alias("n_failed"), "recovered_at",
    )


def peak_load(runs: DataFrame) -> DataFrame:
    """The most attempts that each worker ran at once, and the first moment of that many.

    An attempt runs from its earliest start up to its latest end, in which moment it no longer
    runs; those without both, in that order, and records without a worker are left out.  Every start adds
    one and every end takes one away.  The changes are summed up by worker and day first, and the
    days then follow each other, so a worker that ran a third of all attempts is spread over tasks.
    """
    attempts = runs.where("hostname is not null").groupBy("hostname", *INSTANCE_KEY, "try_number").agg(
        F.min("start_ts").alias("start"), F.max("end_ts").alias("end")
    ).where(F.col("end") > F.col("start"))
    change = F.explode(F.array(*(F.struct(F.col(t).alias("at"), F.lit(n).alias("n"), F.lit(max(n, 0)).alias("starts")) for t, n in (("start", 1), ("end", -1)))))
    changes = attempts.select("hostname", change.alias("c")).groupBy("hostname", "c.at").agg(F.sum("c.n").alias("n"), F.sum("c.starts").alias("starts"))
    by_day = Window.partitionBy("hostname", "day").orderBy("at")
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    running = changes.withColumn("day", F.to_date("at")).withColumn("running", F.sum("n").over(by_day))
    # The largest load, and the earliest moment among equal ones.
    best = F.max(F.struct("running", (-F.timestamp_diff("MICROSECOND", epoch, F.col("at"))).alias("before_at")))
    days = running.groupBy("hostname", "day").agg(F.sum("n").alias("n"), F.sum("starts").alias("starts"), best.alias("best"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("hostname").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    peaks = days.withColumn("peak", F.struct((F.col("best.running") + earlier).alias("n"), F.col("best.before_at").alias("before_at")))
    return peaks.groupBy("hostname").agg(F.sum("starts").alias("n_attempts"), F.max("peak").alias("peak")).select(
        "hostname", "n_attempts", F.col("peak.n").alias("peak"),
        F.timestamp_add("MICROSECOND", -F.col("peak.before_at"), epoch).alias("peak_at"),
    )


def shifts(runs: DataFrame) -> DataFrame:
    """The run from which each task became slower or faster, with its typical duration before and after.

    Successful runs are taken in order of their start.  Of all places to cut them in two, the shift is where the
    means of the durations' logarithms explain most of the variance; ``explained`` is its share, near zero if nothing changed.
    Tasks whose runs all took the same time, or with a single run, have no row.  Durations are summed up by month first and the
    months then follow each other, so a task with a third of all runs is spread over tasks of the job.
    """
    keys, month = ["dag_id", "task_id"], ["dag_id", "task_id", "month"]
    took = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")) / 1_000_000
    ended = runs.where((F.col("state") == "success") & (F.col("end_ts") > F.col("start_ts")))
    timed = ended.select(*keys, F.date_trunc("month", "start_ts").alias("month"), "start_ts", "run_id", F.log(took).alias("x"))
    # Copies are removed and sums taken within the partitions of this shuffle.
    each = timed.repartition(*month).dropDuplicates([*month, "run_id"])
    sums = [F.count("*").alias("n"), F.sum("x").alias("s"), F.min("x").alias("low"), F.max("x").alias("high"), F.sum(F.col("x") * F.col("x")).alias("squares")]
    months = each.groupBy(*month).agg(*sums)
    task = Window.partitionBy(*keys)
    earlier = task.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = months.select(
        *month, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("n", "s")),
        *(F.sum(c).over(task).alias(f"{c}_all") for c in ("n", "s", "squares")),
        F.min("low").over(task).alias("low"), F.max("high").over(task).alias("high"),
    ).where("low < high")
    before = Window.partitionBy(*month).orderBy("start_ts", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = each.select("*", F.count("*").over(before).alias("n"), F.coalesce(F.sum("x").over(before), F.lit(0)).alias("s")).join(known, month)
    n_1, s_1 = F.col("n") + F.col("n_earlier"), F.col("s") + F.col("s_earlier")
    n_2, s_2 = F.col("n_all") - n_1, F.col("s_all") - s_1
    split = placed.where(n_1 > 0).select(
        *keys, "run_id", n_1.alias("n_1"), n_2.alias("n_2"), (s_1 / n_1).alias("m_1"), (s_2 / n_2).alias("m_2"),
        (F.col("squares_all") - F.col("s_all") * F.col("s_all") / F.col("n_all")).alias("deviation"),
    )
    gain = F.round(F.col("n_1") * F.col("n_2") / (F.col("n_1") + F.col("n_2")) * F.pow(F.col("m_1") - F.col("m_2"), 2), 9)
    best = F.max(F.struct(gain.alias("gain"), (-F.col("n_1")).alias("earliest"), "run_id", "n_1", "n_2", "m_1", "m_2", "deviation"))
    return split.groupBy(*keys).agg(best.alias("b")).select(
        *keys, F.col("b.run_id").alias("shift_run"), F.col("b.n_1").alias("n_before"), F.col("b.n_2").alias("n_after"),
        F.exp("b.m_1").alias("seconds_before"), F.exp("b.m_2").alias("seconds_after"), (F.col("b.gain") / F.col("b.deviation")).alias("explained"),
    )
