"""How many tasks run at once, and when none does.

A task counts from its launch up to its finish. Each launch adds one to the
number of running tasks and each finish takes one away, so a running sum over
these changes gives the number at any time. Changes are first added up per
millisecond and cut into hours: one small row per hour carries the sum over from
earlier hours, and each hour is then summed by itself. However many tasks an
hour or an application has, no task of the job sorts more than the 3,600,000
milliseconds of one hour, or one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def _hour(ms: Column) -> Column:
    return ms - F.pmod(ms, F.lit(HOUR_MS))


def running_tasks(tasks: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, from_ms, until_ms, running)``: the number of running tasks between changes of it.

    ``tasks`` holds ``launch_ms`` and ``finish_ms``, finish after launch. The periods
    of one key follow each other without gap from its first launch to its last finish.
    """
    ends = F.array(F.struct(F.col("launch_ms").alias("at"), F.lit(1).alias("change")), F.struct(F.col("finish_ms").alias("at"), F.lit(-1).alias("change")))
    changes = tasks.select(*keys, F.inline(ends)).groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change <> 0")
    changes = changes.withColumn("hour", _hour(F.col("at")))
    hours = Window.partitionBy(*keys).orderBy("hour")
    carried = (
        changes.groupBy(*keys, "hour")
        .agg(F.sum("change").alias("sum"), F.min("at").alias("first"))
        .select(
            *keys,
            "hour",
            F.coalesce(F.sum("sum").over(hours.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
            F.lead("first").over(hours).alias("next"),
        )
    )
    within = Window.partitionBy(*keys, "hour").orderBy("at")
    return (
        changes.join(carried, [*keys, "hour"])
        .select(
            *keys,
            F.col("at").alias("from_ms"),
            F.coalesce(F.lead("at").over(within), "next").alias("until_ms"),
            (F.col("before") + F.sum("change").over(within)).alias("running"),
        )
        .where("until_ms IS NOT NULL")
    )


def hourly_load(tasks: DataFrame) -> DataFrame:
    """``(hour_start_ms, task_ms, peak_tasks)`` for every hour in which a task runs.

    ``task_ms`` adds up the running time of all tasks within the hour, and
    ``peak_tasks`` is the largest number that run at the same instant.
    """
    busy = running_tasks(tasks).where("running > 0")
    hours = F.sequence(_hour(F.col("from_ms")), _hour(F.col("until_ms") - 1), F.lit(HOUR_MS))
    parts = busy.select("from_ms", "until_ms", "running", F.explode(hours).alias("hour_start_ms"))
    length = F.least("until_ms", F.col("hour_start_ms") + HOUR_MS) - F.greatest("from_ms", "hour_start_ms")
    return parts.groupBy("hour_start_ms").agg(
        F.sum(length * F.col("running")).alias("task_ms"), F.max("running").cast("long").alias("peak_tasks")
    )


def idle_periods(tasks: DataFrame, key: str = "app") -> DataFrame:
    """``(key, idle_from_ms, idle_until_ms)``: when none of a key's tasks ran, between its first launch and last finish."""
    idle = running_tasks(tasks, key).where("running = 0")
    return idle.select(key, F.col("from_ms").alias("idle_from_ms"), F.col("until_ms").alias("idle_until_ms"))
