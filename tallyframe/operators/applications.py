"""What ran in applications, stages and on machines, and how evenly and how fast."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
TASK_EVENTS = ("SparkListenerTaskStart", "SparkListenerTaskEnd")

# The columns of events that an application's history is made from.
HISTORY_FIELDS = ("event", "app_name", "timestamp_ms", "executor_id", "stage_id", "task_id")

CORE_USE_FIELDS = ("event", "timestamp_ms", "executor_id", "executor_cores", "stage_id", "task_id", "launch_ms", "finish_ms")
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"

MEDIAN_BUCKET_MS = 1024
SLOWNESS_BUCKET = 1 / 64


def application_history(events: DataFrame) -> DataFrame:
    """``(app, app_name, start_ms, end_ms, executors, stages, tasks)`` per application.

    ``events`` holds ``app`` and ``HISTORY_FIELDS``. Repeated events change nothing. Names and
    times are NULL, and numbers 0, where no event gives them.
    """
    of = lambda column, *kinds: F.when(F.col("event").isin(*kinds), F.col(column))
    return events.groupBy("app").agg(
        F.min(of("app_name", APPLICATION_START)).alias("app_name"),
        F.min(of("timestamp_ms", APPLICATION_START)).alias("start_ms"),
        F.max(of("timestamp_ms", APPLICATION_END)).alias("end_ms"),
        F.count_distinct(of("executor_id", EXECUTOR_ADDED)).alias("executors"),
        F.count_distinct(of("stage_id", *TASK_EVENTS)).alias("stages"),
        F.count_distinct(of("task_id", *TASK_EVENTS)).alias("tasks"),
    )


def exact_medians(values: DataFrame, column: str, width: float, *keys: str) -> DataFrame:
    """``(*keys, n, median, most)``: number, exact median and largest of the values in ``column`` per key.

    Equal values are counted first, then all values per bucket of ``width``. The bucket
    counts tell which bucket holds the median; only that one is looked at in
    order. So no task of the job sees all values of a frequent key.
    """
    counts = values.groupBy(*keys, F.col(column).alias("value")).agg(F.count("*").alias("n"))
    counts = counts.withColumn("bucket", F.floor(F.col("value") / width))
    group = Window.partitionBy(*keys)
    before = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        counts.groupBy(*keys, "bucket")
        .agg(F.sum("n").alias("bucket_n"), F.max("value").alias("bucket_most"))
        .select(
            *keys, "bucket", "bucket_n",
            F.coalesce(F.sum("bucket_n").over(before), F.lit(0)).alias("below"),
            F.sum("bucket_n").over(group).alias("total"), F.max("bucket_most").over(group).alias("most"),
        )
        # The middle ranks, counted from 1: one if the number of values is odd, else two.
        .withColumns({"lower": F.floor((F.col("total") + 1) / 2), "upper": F.floor(F.col("total") / 2) + 1})
        .where("below < upper AND below + bucket_n >= lower")
    )
    in_bucket = Window.partitionBy(*keys, "bucket").orderBy("value")
    ranked = counts.join(buckets, [*keys, "bucket"]).withColumn("last", F.col("below") + F.sum("n").over(in_bucket))
    holds = lambda rank: F.when((F.col("last") >= F.col(rank)) & (F.col("last") - F.col("n") < F.col(rank)), F.col("value"))
    median = (F.max(holds("lower")) + F.max(holds("upper"))) / 2
    return ranked.groupBy(*keys, "total", "most").agg(median.alias("median")).select(*keys, F.col("total").alias("n"), "median", "most")


def stage_skew(timed: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, tasks, median_run_ms, max_run_ms, skew)``: the slowest task of every stage against the median.

    ``timed`` holds one row per task with ``run_ms``.
    """
    medians = exact_medians(timed, "run_ms", MEDIAN_BUCKET_MS, *keys)
    skew = F.when(F.col("median") != 0, F.col("most") / F.col("median"))
    return medians.select(*keys, F.col("n").alias("tasks"), F.col("median").alias("median_run_ms"), F.col("most").alias("max_run_ms"), skew.alias("skew"))


def slow_hosts(timed: DataFrame) -> DataFrame:
    """``(host, tasks, slowness)``: how long each machine's tasks run, as a multiple of the median of their stages.

    ``timed`` holds one row per task with ``app``, ``stage_id``, ``host`` and ``run_ms``. A stage that ran on
    one machine only, or whose median is 0, tells nothing and is left out.
    ``slowness`` is the median over the machine's tasks.
    """
    stage = ["app", "stage_id"]
    spread = timed.groupBy(*stage).agg(F.min("host").alias("first"), F.max("host").alias("last")).where("first <> last").select(*stage)
    usual = exact_medians(timed, "run_ms", MEDIAN_BUCKET_MS, *stage).where("median > 0").join(spread, stage).select(*stage, "median")
    compared = timed.join(usual, stage).select("host", (F.col("run_ms") / F.col("median")).alias("slowness"))
    return exact_medians(compared, "slowness", SLOWNESS_BUCKET, "host").select("host", F.col("n").alias("tasks"), F.col("median").alias("slowness"))


def core_use(events: DataFrame) -> DataFrame:
    """``(app, core_ms, task_ms, used_share)``: the core time an application's executors held, and its tasks used.

    ``events`` holds ``app`` and ``CORE_USE_FIELDS``. An executor counts from its start to its
    removal or, without one, to the last time in the application's events.
    Repeated events change nothing. Applications without executors are left out.
    """
    task = ("stage_id", "task_id", "launch_ms", "finish_ms")
    is_task = (F.col("finish_ms") > F.col("launch_ms")) & F.col("stage_id").isNotNull() & F.col("task_id").isNotNull()
    added = F.col("event") == EXECUTOR_ADDED
    executor = F.when(added | (F.col("event") == EXECUTOR_REMOVED), F.col("executor_id"))
    # One row per executor, per task and for all other events of an application.
    facts = events.groupBy("app", executor.alias("executor"), *(F.when(is_task, F.col(c)).alias(c) for c in task)).agg(
        F.max(added.cast("int")).alias("added"), F.max(F.when(added, F.col("executor_cores"))).alias("cores"),
        F.min(F.when(added, F.col("timestamp_ms"))).alias("begin"), F.max(F.when(F.col("event") == EXECUTOR_REMOVED, F.col("timestamp_ms"))).alias("end"),
        F.max(F.greatest("timestamp_ms", events["finish_ms"])).alias("latest"),
    )
    ends = facts.groupBy("app").agg(F.max("latest").alias("app_end"))
    amount = lambda c: F.greatest(F.coalesce(c, F.lit(0)), F.lit(0))
    held = facts.where("executor IS NOT NULL AND added = 1").groupBy("app", "executor").agg(*(F.max(c).alias(c) for c in ("cores", "end")), F.min("begin").alias("begin"))
    core_ms = amount(F.col("cores")) * amount(F.coalesce("end", "app_end") - F.col("begin"))
    reserved = held.join(ends, "app").groupBy("app").agg(F.sum(core_ms).alias("core_ms"))
    tasks = facts.where("launch_ms IS NOT NULL").select("app", *task).distinct()
    used = tasks.groupBy("app").agg(F.sum(F.col("finish_ms") - F.col("launch_ms")).alias("task_ms"))
    both = reserved.join(used, "app", "left").withColumn("task_ms", F.coalesce("task_ms", F.lit(0)))
    return both.select("app", "core_ms", "task_ms", F.when(F.col("core_ms") != 0, F.col("task_ms") / F.col("core_ms")).alias("used_share"))


def _compare_with_earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to every run the number and the median duration of earlier runs of its name; runs come by name and start."""
    name, start = None, None
    earlier: list[int] = []
    together: list[int] = []  # durations of runs with the current start, which do not count for each other
    for batch in batches:
        counts, medians = [], []
        for run_name, run_start, duration in zip(*(batch.column(c).to_pylist() for c in ("app_name", "start_ms", "duration_ms"))):
            if run_name != name:
                name, start, earlier, together = run_name, run_start, [], []
            elif run_start != start:
                for done in together:
                    insort(earlier, done)
                start, together = run_start, []
            together.append(duration)
            size = len(earlier)
            counts.append(size)
            medians.append((earlier[(size - 1) // 2] + earlier[size // 2]) / 2 if size else None)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64()), pa.array(medians, pa.float64())], [*batch.schema.names, "earlier_runs", "usual_ms"])


def run_regressions(history: DataFrame) -> DataFrame:
    """``(app, app_name, start_ms, duration_ms, earlier_runs, usual_ms, slowdown)``: every run against earlier ones of its name.

    ``history`` is the result of ``application_history``; applications without name, start
    or end, or that end before they start, are left out. The runs of one name
    pass through one task in order of start, which keeps a number for each.
    """
    runs = history.where("app_name IS NOT NULL AND end_ms >= start_ms").select("app", "app_name", "start_ms", (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"))
    in_order = runs.repartition("app_name").sortWithinPartitions("app_name", "start_ms", "app")
    schema = "app string, app_name string, start_ms long, duration_ms long, earlier_runs long, usual_ms double"
    compared = in_order.mapInArrow(_compare_with_earlier, schema)
    return compared.withColumn("slowdown", F.when(F.col("usual_ms") != 0, F.col("duration_ms") / F.col("usual_ms")))
