"""Where applications lose task time: failed tasks, and time outside execution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_END = "SparkListenerTaskEnd"


def failed_task_share(events: DataFrame) -> DataFrame:
    """``(app, task_ends, failed, killed, failed_share)`` per application with task ends.

    ``events`` holds ``app``, ``event`` and ``end_reason``. Every task end with a reason counts, repeats too.
    """
    ends = events.where((F.col("event") == TASK_END) & F.col("end_reason").isNotNull()).withColumnRenamed("end_reason", "reason")
    counted = ends.groupBy("app").agg(
        F.count("*").alias("task_ends"),
        F.count_if(~F.col("reason").isin("Success", "TaskKilled")).alias("failed"),
        F.count_if(F.col("reason") == "TaskKilled").alias("killed"),
    )
    return counted.withColumn("failed_share", (F.col("failed") + F.col("killed")) / F.col("task_ends"))


def task_duration_gap(events: DataFrame) -> DataFrame:
    """Per finished task, its duration and how much of it was not execution; repeated records count once."""
    needed = ("stage_id", "task_id", "launch_ms", "finish_ms", "run_ms")
    done = events.dropna(subset=list(needed)).where("finish_ms <> 0")
    duration = (F.col("finish_ms") - F.col("launch_ms")).alias("duration_ms")
    distinct = done.select("app", "stage_id", "task_id", "launch_ms", duration, "run_ms").distinct()
    return distinct.withColumn("gap_ms", F.col("duration_ms") - F.col("run_ms"))
