"""Pipeline-health jobs over the run and task ledgers.

Runs are recorded as append-only status events; the current state of a run
is a fold of its events (``run_ledger``), never an in-place update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.functions.labels import run_duration
from pricewake.functions.timeparse import seconds_between
from pricewake.operators.ranking import global_rank
from pricewake.session import use_utc
from pricewake.sources.landed import read_landed

TERMINAL = ("SUCCESS", "FAILED")
RUN_LEDGER_COLUMNS = ["run_id", "source_name", "trigger_type", "status", "start_time", "end_time"]


def _status_rank(status):
    """At equal times a terminal status beats RUNNING, and FAILED beats SUCCESS."""
    return F.when(status == "FAILED", 2).when(status == "SUCCESS", 1).when(status == "RUNNING", 0).otherwise(-1)


def run_state(events: DataFrame) -> DataFrame:
    """Fold status events into one current row per run.

    All parts are order-independent aggregates, so events may arrive in any
    order or twice and the fold gives the same row; partial aggregation keeps
    a run with many events cheap.
    """
    e = events.withColumn("_st", F.upper("status"))
    terminal = F.col("_st").isin(*TERMINAL)
    agg = e.groupBy("run_id").agg(
        F.min("source_name").alias("source_name"),
        F.min("trigger_type").alias("trigger_type"),
        F.min(F.when(F.col("_st") == "RUNNING", F.col("changed_at"))).alias("_running_start"),
        F.min("changed_at").alias("_first"),
        F.max(F.struct(F.col("changed_at"), _status_rank(F.col("_st")).alias("r"), F.col("_st").alias("s"))).alias("_latest"),
        F.max(F.when(terminal, F.col("changed_at"))).alias("end_time"),
    )
    return agg.select(
        "run_id", "source_name", "trigger_type", F.col("_latest.s").alias("status"),
        F.coalesce("_running_start", "_first").alias("start_time"), "end_time",
    )


def run_history(runs: DataFrame) -> DataFrame:
    """Runs newest first with a readable duration ('Actif' while unfinished)."""
    ranked = global_rank(runs, [F.col("start_time").desc(), F.col("run_id").asc()], "history_rank")
    return ranked.select(
        "history_rank", "run_id", "source_name", "status", "start_time", "end_time",
        run_duration("start_time", "end_time").alias("duration"),
    )


def task_history(tasks: DataFrame) -> DataFrame:
    """Every task attempt with normalized status and defaults applied."""
    return tasks.select(
        "task_id", "run_id", "task_name", F.upper("status").alias("status"), "start_time", "end_time",
        seconds_between("start_time", "end_time").alias("duration_s"),
        F.coalesce(F.col("records_count"), F.lit(0)).cast("int").alias("records_count"), "error_message",
    )


def successful_ingestions(tasks: DataFrame) -> DataFrame:
    ok = F.lower("task_name").contains("ingestion") & (F.upper("status") == "SUCCESS")
    return tasks.filter(ok).select("task_id", "task_name", "records_count", "start_time")


def failed_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.filter(F.upper("status") == "FAILED").select("task_id", "run_id", "task_name", "start_time", "error_message")


def ingestion_volume(tasks: DataFrame) -> DataFrame:
    s = successful_ingestions(tasks)
    return s.select(
        "task_id", F.date_format("start_time", "yyyy-MM-dd HH:mm").alias("time_label"),
        F.coalesce(F.col("records_count"), F.lit(0)).cast("bigint").alias("records"),
    )


def source_health(runs: DataFrame) -> DataFrame:
    """Per feed: run outcomes, success rate and the last successful end."""
    st = F.col("status")
    return runs.groupBy("source_name").agg(
        F.count("*").alias("runs"),
        F.count_if(st == "SUCCESS").cast("bigint").alias("succeeded"),
        F.count_if(st == "FAILED").cast("bigint").alias("failed"),
        F.count_if(st == "RUNNING").cast("bigint").alias("unfinished"),
        (F.count_if(st == "SUCCESS") / F.count("*")).alias("success_rate"),
        F.max(F.when(st == "SUCCESS", F.col("end_time"))).alias("last_success_end"),
    )


def error_kind(message):
    """First line of an error message, cut before its first ':', trimmed."""
    first_line = F.regexp_extract(message, r"^[^\n]*", 0)
    head = F.substring_index(first_line, ":", 1)
    return F.when(message.isNotNull(), F.regexp_replace(head, r"^\s+|\s+$", ""))


def error_digest(tasks: DataFrame) -> DataFrame:
    f = failed_tasks(tasks).withColumn("error_kind", error_kind(F.col("error_message")))
    return f.groupBy("task_name", "error_kind").agg(
        F.count("*").alias("tasks"), F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen")
    )


def task_retries(tasks: DataFrame) -> DataFrame:
    """Per run: ingestion attempts, failures and whether a retry recovered."""
    ing = tasks.filter(F.lower("task_name") == "ingestion")
    st = F.upper("status")
    agg = ing.groupBy("run_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(st == "FAILED").cast("bigint").alias("failures"),
        F.count_if(st == "SUCCESS").alias("_ok"),
        F.min("start_time").alias("first_start"),
    )
    return agg.select("run_id", "attempts", "failures", ((F.col("failures") > 0) & (F.col("_ok") > 0)).alias("recovered"), "first_start")


def constraint_violations(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Rows breaking the primary-key, not-null and foreign-key rules of the ledger."""
    def row(table, rule, column, key):
        return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), key.cast("string").alias("key_value")]

    dup = tasks.filter(F.col("task_id").isNotNull()).groupBy("task_id").count().filter(F.col("count") > 1)
    parts = [dup.select(*row("task_log", "primary_key", "task_id", F.col("task_id")))]
    for c in ("task_id", "run_id", "task_name", "status"):
        parts.append(tasks.filter(F.col(c).isNull()).select(*row("task_log", "not_null", c, F.col("task_id"))))
    known = events.select("run_id").filter(F.col("run_id").isNotNull()).distinct()
    orphans = tasks.filter(F.col("run_id").isNotNull()).join(known, "run_id", "left_anti")
    parts.append(orphans.select(*row("task_log", "foreign_key", "run_id", F.col("task_id"))))
    for c in ("run_id", "source_name", "status"):
        parts.append(events.filter(F.col(c).isNull()).select(*row("run_events", "not_null", c, F.col("run_id"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ jobs
def _events(spark, root):
    use_utc(spark)
    return read_landed(spark, root, "run_events")


def _tasks(spark, root):
    use_utc(spark)
    return read_landed(spark, root, "task_log")


def run_run_ledger(spark: SparkSession, root: str) -> DataFrame:
    return run_state(_events(spark, root))


def run_run_history(spark: SparkSession, root: str) -> DataFrame:
    return run_history(run_state(_events(spark, root)))


def run_task_ledger(spark: SparkSession, root: str) -> DataFrame:
    return task_history(_tasks(spark, root))


def run_successful_ingestions(spark: SparkSession, root: str) -> DataFrame:
    return successful_ingestions(_tasks(spark, root))


def run_failed_tasks(spark: SparkSession, root: str) -> DataFrame:
    return failed_tasks(_tasks(spark, root))


def run_ingestion_volume(spark: SparkSession, root: str) -> DataFrame:
    return ingestion_volume(_tasks(spark, root))


def run_source_health(spark: SparkSession, root: str) -> DataFrame:
    return source_health(run_state(_events(spark, root)))


def run_error_digest(spark: SparkSession, root: str) -> DataFrame:
    return error_digest(_tasks(spark, root))


def run_task_retries(spark: SparkSession, root: str) -> DataFrame:
    return task_retries(_tasks(spark, root))


def run_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return constraint_violations(_tasks(spark, root), _events(spark, root))


# Independent DuckDB statements of these queries over the landed ledger tables (session zone UTC).
RUN_LEDGER_CTE_SQL = r"""
ev AS (SELECT run_id, source_name, trigger_type, upper(status) AS st, changed_at::TIMESTAMP AS changed_at FROM run_events),
runs AS (
  SELECT run_id, min(source_name) AS source_name, min(trigger_type) AS trigger_type,
    (list(st ORDER BY changed_at DESC,
      CASE st WHEN 'FAILED' THEN 2 WHEN 'SUCCESS' THEN 1 WHEN 'RUNNING' THEN 0 ELSE -1 END DESC, st DESC))[1] AS status,
    coalesce(min(changed_at) FILTER (WHERE st = 'RUNNING'), min(changed_at)) AS start_time,
    max(changed_at) FILTER (WHERE st IN ('SUCCESS', 'FAILED')) AS end_time
  FROM ev GROUP BY run_id
)
"""

RUN_LEDGER_SQL = "WITH " + RUN_LEDGER_CTE_SQL + "SELECT * FROM runs"

RUN_HISTORY_SQL = "WITH " + RUN_LEDGER_CTE_SQL + r"""
SELECT row_number() OVER (ORDER BY start_time DESC, run_id) AS history_rank, run_id, source_name, status,
  start_time, end_time,
  CASE WHEN end_time IS NULL THEN 'Actif' ELSE
    (s // 60)::VARCHAR || 'm ' || (s % 60)::VARCHAR || 's' END AS duration
FROM (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS s FROM runs)
"""

SOURCE_HEALTH_SQL = "WITH " + RUN_LEDGER_CTE_SQL + r"""
SELECT source_name, count(*) AS runs,
  count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
  count(*) FILTER (WHERE status = 'FAILED') AS failed,
  count(*) FILTER (WHERE status = 'RUNNING') AS unfinished,
  count(*) FILTER (WHERE status = 'SUCCESS') / count(*) AS success_rate,
  max(end_time) FILTER (WHERE status = 'SUCCESS') AS last_success_end
FROM runs GROUP BY source_name
"""

TASK_LEDGER_SQL = r"""
SELECT task_id, run_id, task_name, upper(status) AS status, start_time::TIMESTAMP AS start_time,
  end_time::TIMESTAMP AS end_time, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s,
  coalesce(records_count, 0) AS records_count, error_message
FROM task_log
"""

SUCCESSFUL_INGESTIONS_SQL = r"""
SELECT task_id, task_name, records_count, start_time::TIMESTAMP AS start_time FROM task_log
WHERE lower(task_name) LIKE '%ingestion%' AND upper(status) = 'SUCCESS'
"""

FAILED_TASKS_SQL = r"""
SELECT task_id, run_id, task_name, start_time::TIMESTAMP AS start_time, error_message FROM task_log
WHERE upper(status) = 'FAILED'
"""

INGESTION_VOLUME_SQL = r"""
SELECT task_id, strftime(start_time::TIMESTAMP, '%Y-%m-%d %H:%M') AS time_label,
  coalesce(records_count, 0)::BIGINT AS records
FROM task_log WHERE lower(task_name) LIKE '%ingestion%' AND upper(status) = 'SUCCESS'
"""

ERROR_DIGEST_SQL = r"""
SELECT task_name, error_kind, count(*) AS tasks, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM (SELECT task_name, start_time::TIMESTAMP AS start_time,
        CASE WHEN error_message IS NULL THEN NULL ELSE
          regexp_replace(split_part(split_part(error_message, chr(10), 1), ':', 1), '^\s+|\s+$', '', 'g') END AS error_kind
      FROM task_log WHERE upper(status) = 'FAILED')
GROUP BY task_name, error_kind
"""

TASK_RETRIES_SQL = r"""
SELECT run_id, count(*) AS attempts, count(*) FILTER (WHERE upper(status) = 'FAILED') AS failures,
  count(*) FILTER (WHERE upper(status) = 'FAILED') > 0 AND count(*) FILTER (WHERE upper(status) = 'SUCCESS') > 0 AS recovered,
  min(start_time)::TIMESTAMP AS first_start
FROM task_log WHERE lower(task_name) = 'ingestion' GROUP BY run_id
"""

CONSTRAINT_VIOLATIONS_SQL = r"""
SELECT 'task_log' AS table_name, 'primary_key' AS rule, 'task_id' AS column_name, task_id AS key_value
FROM task_log WHERE task_id IS NOT NULL GROUP BY task_id HAVING count(*) > 1
UNION ALL SELECT 'task_log', 'not_null', 'task_id', task_id FROM task_log WHERE task_id IS NULL
UNION ALL SELECT 'task_log', 'not_null', 'run_id', task_id FROM task_log WHERE run_id IS NULL
UNION ALL SELECT 'task_log', 'not_null', 'task_name', task_id FROM task_log WHERE task_name IS NULL
UNION ALL SELECT 'task_log', 'not_null', 'status', task_id FROM task_log WHERE status IS NULL
UNION ALL SELECT 'task_log', 'foreign_key', 'run_id', task_id FROM task_log t
  WHERE run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM run_events e WHERE e.run_id = t.run_id)
UNION ALL SELECT 'run_events', 'not_null', 'run_id', run_id FROM run_events WHERE run_id IS NULL
UNION ALL SELECT 'run_events', 'not_null', 'source_name', run_id FROM run_events WHERE source_name IS NULL
UNION ALL SELECT 'run_events', 'not_null', 'status', run_id FROM run_events WHERE status IS NULL
"""
