"""Event-log queries over the ``event_lines`` table (the whole log as one batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import events as ops
from tallyframe.operators import applications, task_health, task_load
from tallyframe.sources import event_log as src
from tallyframe.sources.tables import EVENT_LINES, read_table


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENT_LINES)


def events(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("log_path", "line_no")) -> DataFrame:
    """Typed fields of every JSON-object line."""
    return src.events(event_lines(spark, tables_dir), keep)


def read_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_event_log(event_lines(spark, tables_dir))


def event_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.quarantine(event_lines(spark, tables_dir))


def select_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.select_events(events(spark, tables_dir))


def app_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.app_count(events(spark, tables_dir))


def event_type_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.event_type_count(events(spark, tables_dir))


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.event_type_counts(events(spark, tables_dir))


def open_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.open_tasks(events(spark, tables_dir))


def open_task_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.open_task_count(events(spark, tables_dir))


def open_tasks_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.open_tasks_arrival_order(events(spark, tables_dir, keep=("log_path", "line_no", "landed_ts")))


def open_tasks_by_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tasks keyed by application too, the application taken from the log path."""
    by_log = events(spark, tables_dir).withColumn("app", src.log_app("log_path"))
    return ops.open_tasks(by_log, key=("app", "stage_id", "task_id", "launch_ms"))


def mean_run_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mean_run_time(events(spark, tables_dir))


def run_time_by_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-time sum, count and mean per application log (apps with no run time give 0)."""
    lines = src.parse_lines(event_lines(spark, tables_dir))
    return ops.run_time_totals(lines.withColumn("app", src.log_app("log_path")), "app")


def run_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile run time per application log."""
    by_log = events(spark, tables_dir).withColumn("app", src.log_app("log_path"))
    return ops.run_time_percentiles(by_log, "app")


def above_mean_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.above_mean_tasks(events(spark, tables_dir))


def retained_slow_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks above the running mean when their file landed and ever since."""
    return ops.retained_slow_tasks(events(spark, tables_dir, keep=("landed_ts",)))


def approx_app_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct applications (exactly 0 when there are none)."""
    ev = events(spark, tables_dir).where("app_id IS NOT NULL AND app_name IS NOT NULL")
    return ev.agg(
        F.approx_count_distinct(F.xxhash64("app_id", "app_name"), 0.01).cast("double").alias("app_count_estimate")
    )


def approx_event_type_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events(spark, tables_dir).agg(
        F.approx_count_distinct("event", 0.01).cast("double").alias("event_type_count_estimate")
    )


def approx_above_mean_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_above_mean_count(events(spark, tables_dir))


def task_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(app, stage_id, task_id, launch_ms, finish_ms)`` of every line about a task with a finish after its launch."""
    fields = ("stage_id", "task_id", "launch_ms", "finish_ms")
    lines = src.events(event_lines(spark, tables_dir), ("log_path",), fields)
    return lines.where("finish_ms > launch_ms").select(src.log_app().alias("app"), *fields)


def cluster_load_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the time tasks spent on the cluster and the most that ran at once; logs delivered twice count once."""
    return task_load.hourly_load(task_runs(spark, tables_dir).dropna().distinct())


def application_idle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which an application ran no task between its first and its last one."""
    return task_load.idle_periods(task_runs(spark, tables_dir).select("app", "launch_ms", "finish_ms").distinct())


def stage_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application and stage, the slowest task's run time against the median."""
    fields = ("stage_id", "task_id", "launch_ms", "run_ms")
    lines = src.events(event_lines(spark, tables_dir), ("log_path",), fields).dropna()
    timed = lines.select(src.log_app().alias("app"), *fields).distinct()
    return applications.stage_skew(timed, "app", "stage_id")


def slow_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, how long its tasks take against the same stages' tasks on all machines."""
    fields = ("stage_id", "task_id", "launch_ms", "host", "run_ms")
    lines = src.events(event_lines(spark, tables_dir), ("log_path",), fields).dropna()
    return applications.slow_hosts(lines.select(src.log_app().alias("app"), *fields).distinct())


def application_core_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application, the share of its reserved core time that tasks used."""
    lines = src.events(event_lines(spark, tables_dir), ("log_path",), applications.CORE_USE_FIELDS)
    return applications.core_use(lines.withColumn("app", src.log_app()))


def failed_task_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of task ends that failed or were killed, per application."""
    parsed = src.events(event_lines(spark, tables_dir), ("log_path",), ("event", "end_reason"))
    return task_health.failed_task_share(parsed.withColumn("app", src.log_app()))


def task_duration_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time that finished tasks spent outside execution."""
    parsed = events(spark, tables_dir, keep=("log_path",))
    return task_health.task_duration_gap(parsed.withColumn("app", src.log_app()))
