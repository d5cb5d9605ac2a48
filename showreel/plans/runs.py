"""Reports over the task-run log table ``task_runs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showreel.operators.runs import (
    daily_outcomes,
    dashboard,
    duration_percentiles,
    host_failures,
    incidents,
    latest_states,
    peak_load,
    retry_summary,
    shifts,
    status_events,
)
from showreel.plans.tables import read_table

# Application named in every event's tags.
APPLICATION = "shows-report"


def run_status_events(spark: SparkSession, tables: str) -> DataFrame:
    """One monitoring event per failed or successful task-run record."""
    return status_events(read_table(spark, tables, "task_runs"), APPLICATION)


def task_state_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Current state of every task instance."""
    return latest_states(read_table(spark, tables, "task_runs"))


def run_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily successful and failed runs per workflow."""
    return daily_outcomes(read_table(spark, tables, "task_runs"))


def run_retry_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Daily task instances, retried instances and most tries per workflow."""
    return retry_summary(read_table(spark, tables, "task_runs"))


def host_failure_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Failed and finished attempts per worker and day, to spot bad workers."""
    return host_failures(read_table(spark, tables, "task_runs"))


def run_duration_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 95th percentile attempt duration per workflow and task."""
    return duration_percentiles(read_table(spark, tables, "task_runs"))


def workflow_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of each workflow by outcome, and the task states of its last run."""
    return dashboard(read_table(spark, tables, "task_runs"))


def failure_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Outages of each task, from the first failed run to the recovery, for one alert each."""
    return incidents(read_table(spark, tables, "task_runs"))


def duration_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """The run from which each task became slower or faster."""
    return shifts(read_table(spark, tables, "task_runs"))


def host_peak_load(spark: SparkSession, tables: str) -> DataFrame:
    """The most attempts that each worker ran at once, and when, to plan the number of workers."""
    return peak_load(read_table(spark, tables, "task_runs"))


# ---------------------------------------------------------------- DuckDB SQL

RUN_STATUS_EVENTS_SQL = """
SELECT DISTINCT run_id,
       CASE state WHEN 'failed'
            THEN 'Heeey!, something went wrong with dag: ' || dag_id || '; failed task: ' || task_id
            ELSE 'Dag: ' || dag_id || ' update, task successfully completed: ' || task_id END
         AS title,
       'Task ' || task_id || ' of workflow ' || dag_id || ', run of '
         || strftime(logical_ts, '%Y-%m-%d %H:%M:%S') || ', ended ' || state
         || ' (attempt ' || try_number || ').' AS text,
       ['application:shows-report', 'process:' || dag_id] AS tags,
       CASE state WHEN 'failed' THEN 'error' ELSE 'success' END AS alert_type
FROM task_runs WHERE state IN ('failed', 'success')
"""

TASK_STATE_LATEST_SQL = """
WITH ranked AS (
  SELECT dag_id, task_id, logical_ts, run_id, try_number, state, logged_at,
         row_number() OVER (
           PARTITION BY dag_id, task_id, logical_ts
           ORDER BY try_number DESC,
                    CASE WHEN state = 'queued' THEN 1 WHEN state = 'running' THEN 2
                         WHEN state IN ('up_for_retry', 'success', 'failed', 'skipped',
                                        'upstream_failed') THEN 3 ELSE 0 END DESC,
                    logged_at DESC, run_id DESC) AS rn
  FROM task_runs
)
SELECT dag_id, task_id, logical_ts, run_id, try_number, state, logged_at FROM ranked WHERE rn = 1
"""

RUN_OUTCOME_COUNTS_SQL = """
SELECT dag_id, CAST(logical_ts AS DATE) AS run_date,
       count(DISTINCT CASE WHEN state = 'success' THEN run_id END) AS n_success,
       count(DISTINCT CASE WHEN state = 'failed' THEN run_id END) AS n_failed
FROM task_runs GROUP BY 1, 2
"""

RUN_RETRY_SUMMARY_SQL = """
WITH tries AS (
  SELECT dag_id, task_id, logical_ts, max(try_number) AS tries
  FROM task_runs GROUP BY dag_id, task_id, logical_ts
)
SELECT dag_id, CAST(logical_ts AS DATE) AS run_date, count(*) AS n_instances,
       count(*) FILTER (WHERE tries > 1) AS n_retried, max(tries) AS max_tries
FROM tries GROUP BY 1, 2
"""

HOST_FAILURE_COUNTS_SQL = """
SELECT hostname, CAST(start_ts AS DATE) AS run_date,
       count(DISTINCT CASE WHEN state = 'failed' THEN run_id END) AS n_failed,
       count(DISTINCT CASE WHEN state IN ('success', 'failed', 'up_for_retry', 'upstream_failed',
                                          'skipped') THEN run_id END) AS n_finished
FROM task_runs WHERE hostname IS NOT NULL AND start_ts IS NOT NULL
GROUP BY 1, 2
"""

_CURRENT = """
current AS (
  SELECT dag_id, task_id, logical_ts, state FROM task_runs
  QUALIFY row_number() OVER (PARTITION BY dag_id, task_id, logical_ts ORDER BY try_number DESC,
    CASE WHEN state = 'queued' THEN 1 WHEN state = 'running' THEN 2
         WHEN state IN ('up_for_retry', 'success', 'failed', 'skipped', 'upstream_failed') THEN 3 ELSE 0 END DESC,
    logged_at DESC, run_id DESC) = 1
)
"""

WORKFLOW_DASHBOARD_SQL = f"""
WITH {_CURRENT}, outcomes AS (
  SELECT dag_id, logical_ts, bool_or(coalesce(state IN ('failed', 'upstream_failed'), false)) AS bad,
         bool_and(coalesce(state IN ('success', 'skipped'), false)) AS good
  FROM current GROUP BY ALL
), counts AS (
  SELECT dag_id, count(*) FILTER (good) AS runs_success, count(*) FILTER (bad) AS runs_failed,
         count(*) FILTER (NOT good AND NOT bad) AS runs_running, max(logical_ts) AS last_run
  FROM outcomes GROUP BY dag_id
)
SELECT c.*, count(*) FILTER (state = 'queued') AS last_queued, count(*) FILTER (state = 'running') AS last_running,
  count(*) FILTER (state = 'up_for_retry') AS last_up_for_retry, count(*) FILTER (state = 'success') AS last_success,
  count(*) FILTER (state = 'failed') AS last_failed, count(*) FILTER (state = 'skipped') AS last_skipped,
  count(*) FILTER (state = 'upstream_failed') AS last_upstream_failed,
  count(*) FILTER (coalesce(state NOT IN ('queued', 'running', 'up_for_retry', 'success', 'failed', 'skipped', 'upstream_failed'), true)) AS last_other
FROM counts c JOIN current t ON t.dag_id = c.dag_id AND t.logical_ts = c.last_run
GROUP BY ALL
"""

FAILURE_INCIDENTS_SQL = f"""
WITH {_CURRENT}, ended AS (
  SELECT *, count(*) FILTER (state = 'success') OVER (PARTITION BY dag_id, task_id ORDER BY logical_ts) AS successes
  FROM current WHERE state IN ('failed', 'success')
), recoveries AS (SELECT * FROM ended WHERE state = 'success')
SELECT e.dag_id, e.task_id, min(e.logical_ts) AS first_failed, max(e.logical_ts) AS last_failed, count(*) AS n_failed,
       any_value(r.logical_ts) AS recovered_at
FROM ended e LEFT JOIN recoveries r
  ON r.dag_id = e.dag_id AND r.task_id = e.task_id AND r.successes = e.successes + 1
WHERE e.state = 'failed' GROUP BY e.dag_id, e.task_id, e.successes
"""

HOST_PEAK_LOAD_SQL = """
WITH attempts AS (
  SELECT hostname, dag_id, task_id, logical_ts, try_number, min(start_ts) AS s, max(end_ts) AS e
  FROM task_runs WHERE hostname IS NOT NULL GROUP BY ALL HAVING max(end_ts) > min(start_ts)
), loads AS (
  SELECT m.hostname, m.s AS t, count(*) AS n
  FROM (SELECT DISTINCT hostname, s FROM attempts) m JOIN attempts a ON a.hostname = m.hostname AND a.s <= m.s AND a.e > m.s
  GROUP BY ALL
), counts AS (SELECT hostname, count(*) AS n_attempts FROM attempts GROUP BY hostname)
SELECT l.hostname, n_attempts, n AS peak, min(t) AS peak_at FROM loads l JOIN counts USING (hostname)
WHERE n = (SELECT max(n) FROM loads o WHERE o.hostname = l.hostname) GROUP BY ALL
"""

DURATION_SHIFTS_SQL = """
WITH runs AS (
  SELECT DISTINCT dag_id, task_id, run_id, start_ts, ln((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000) AS x
  FROM task_runs WHERE state = 'success' AND end_ts > start_ts
), placed AS (
  SELECT *, count(*) OVER t AS n, avg(x) OVER t AS m, var_pop(x) OVER t AS v, min(x) OVER t AS low, max(x) OVER t AS high,
    count(*) OVER b AS n1, avg(x) OVER b AS m1
  FROM runs WINDOW t AS (PARTITION BY dag_id, task_id),
    b AS (PARTITION BY dag_id, task_id ORDER BY start_ts, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), splits AS (
  SELECT *, n - n1 AS n2, (n * m - n1 * m1) / (n - n1) AS m2, round(n1 * n2 / n * (m1 - m2) ** 2, 9) AS gain
  FROM placed WHERE n1 > 0 AND low < high
)
SELECT dag_id, task_id, run_id AS shift_run, n1 AS n_before, n2 AS n_after, exp(m1) AS seconds_before, exp(m2) AS seconds_after, gain / (n * v) AS explained
FROM splits QUALIFY row_number() OVER (PARTITION BY dag_id, task_id ORDER BY gain DESC, n1) = 1
"""
