"""Final answers of the running metrics, read from the monitor's state.

After any number of batches, these give the metric over every line seen so
far. For all but the retained-task set the answer does not depend on how the
lines were split into batches or in which order they came.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.event_fields import TASK_KEY, TIMED_TASK
from tallyframe.operators.events import mean_of
from tallyframe.streaming import monitor


def _count_names(spark: SparkSession, root: str, kind: str, column: str) -> DataFrame:
    return monitor.stored_names(spark, root).where(F.col("kind") == kind).agg(F.count("*").alias(column))


def app_count(spark: SparkSession, root: str) -> DataFrame:
    return _count_names(spark, root, "app", "app_count")


def event_type_count(spark: SparkSession, root: str) -> DataFrame:
    return _count_names(spark, root, "event", "event_type_count")


def open_tasks(spark: SparkSession, root: str) -> DataFrame:
    return monitor.current_tasks(spark, root, monitor.STATUS).where("ended IS NULL").select(*TASK_KEY)


def mean_run_time(spark: SparkSession, root: str) -> DataFrame:
    totals = spark.read.parquet(os.path.join(root, monitor.TOTALS)).orderBy(F.desc("version")).limit(1)
    return totals.select("run_ms_sum", "run_ms_count", mean_of(F.col("run_ms_sum"), F.col("run_ms_count")).alias("mean_run_ms"))


def above_mean_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Every timed task seen so far with run time above the current mean.

    All timed tasks are kept in state, so a task below the mean at one time
    is listed again once the mean falls below it.
    """
    mean = mean_run_time(spark, root).select("mean_run_ms").scalar()
    return monitor.current_tasks(spark, root, monitor.TIMED, monitor.SLOW).where(F.col("run_ms") > mean).select(*TIMED_TASK)


def retained_slow_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Tasks admitted above the mean of their batch and never below a later mean.

    Only tasks stored as slow are read, with the batch that last admitted
    them. The means of the batches since then (one row per batch) tell which stay.
    """
    later = Window.orderBy("batch_id").rowsBetween(0, Window.unboundedFollowing)
    highest = monitor.report(spark, root).select(F.col("batch_id").alias("slow_since"), F.max("mean_run_ms").over(later).alias("highest"))
    slow = monitor.current_tasks(spark, root, monitor.SLOW).join(highest, "slow_since")
    return slow.where(F.col("run_ms") >= F.col("highest")).select(*TIMED_TASK)


def task_status(spark: SparkSession, root: str) -> DataFrame:
    """``(stage_id, task_id, launch_ms, status, first_batch, last_batch)`` after the last batch."""
    rows = monitor.current_tasks(spark, root, monitor.STATUS)
    return rows.select(*TASK_KEY, F.when(F.col("ended").isNull(), "open").otherwise("ended").alias("status"), "first_batch", "last_batch")
