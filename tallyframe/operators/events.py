"""Event-log metrics over a table of typed events.

Input is the output of ``sources.event_log.events``: one row per JSON-object
line with ``event, app_id, app_name, stage_id, task_id, launch_ms, finish_ms,
run_ms``. Every line counts, repeats included.

* Applications: distinct ``(app_id, app_name)`` with both present.
* Event types: distinct non-null ``event``.
* Open tasks: task keys ``(stage_id, task_id, launch_ms)``, all present, whose
  every line has finish time 0; a NULL or other finish time closes the key
  whatever the order of the lines.
* Mean run time: over every non-null run time, 0.0 before any.
* Timed tasks: distinct ``(stage_id, task_id, launch_ms, run_ms)`` with launch
  and run time present (NULLs compare equal).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.event_fields import TASK_KEY, TIMED_TASK

# Selections of ``select_events``: a name and the lines it keeps.
SELECTIONS = (
    ("apps", "app_id IS NOT NULL AND app_name IS NOT NULL"),
    ("tasks", "task_id IS NOT NULL"),
    ("timed", "run_ms IS NOT NULL"),
    ("timed_tasks", "launch_ms IS NOT NULL AND run_ms IS NOT NULL"),
)


def select_events(events: DataFrame) -> DataFrame:
    """``(selection, log_path, line_no)``: each line under every selection that keeps it.

    One pass: each line builds the list of its selections, which is exploded.
    """
    names = F.array_compact(F.array(*[F.when(F.expr(cond), F.lit(name)) for name, cond in SELECTIONS]))
    return events.select(F.explode(names).alias("selection"), "log_path", "line_no")


def app_count(events: DataFrame) -> DataFrame:
    """One row: ``app_count``, distinct (app_id, app_name) pairs with both present."""
    return events.agg(F.count_distinct("app_id", "app_name").alias("app_count"))


def event_type_count(events: DataFrame) -> DataFrame:
    """One row: ``event_type_count``, distinct non-null event strings."""
    return events.agg(F.count_distinct("event").alias("event_type_count"))


def event_type_counts(events: DataFrame) -> DataFrame:
    """``(event, lines)``: lines per non-null event type."""
    return events.where(F.col("event").isNotNull()).groupBy("event").agg(F.count(F.lit(1)).alias("lines"))


def _closes(finish_ms: Column) -> Column:
    """1 when a line ends its task (any finish time but 0, NULL included), else 0."""
    return F.when(finish_ms == 0, F.lit(0)).otherwise(F.lit(1))


def task_status(events: DataFrame, key: tuple[str, ...] = TASK_KEY, batch_col: str | None = None) -> DataFrame:
    """One row per complete task key: ``(*key, closed)`` plus first and last batch.

    ``closed`` is 1 when any line of the key has a finish time other than 0.
    """
    complete = events.where(" AND ".join(f"{c} IS NOT NULL" for c in key))
    aggs = [F.max(_closes(F.col("finish_ms"))).alias("closed")]
    if batch_col:
        aggs += [F.min(batch_col).alias("first_batch"), F.max(batch_col).alias("last_batch")]
    return complete.groupBy(*key).agg(*aggs)


def open_tasks(events: DataFrame, key: tuple[str, ...] = TASK_KEY) -> DataFrame:
    """Task keys whose every line has finish time 0."""
    return task_status(events, key).where(F.col("closed") == 0).select(*key)


def open_task_count(events: DataFrame) -> DataFrame:
    """One row: ``open_task_count``."""
    return open_tasks(events).agg(F.count(F.lit(1)).alias("open_task_count"))


def open_tasks_arrival_order(events: DataFrame) -> DataFrame:
    """Open tasks as a set updated line by line in arrival order.

    A line with finish time 0 adds its key and any other line removes it, so
    the final set holds the keys whose last line in arrival order (landing
    time, path, line) has finish time 0. That last line is found with one
    ``max_by`` aggregate per key instead of replaying the sequence. Lines need
    a task id; other key parts may be NULL and compare equal.
    """
    arrival = F.struct("landed_ts", "log_path", "line_no")
    last = (
        events.where(F.col("task_id").isNotNull())
        .groupBy(*TASK_KEY)
        .agg(F.max_by(F.coalesce(F.col("finish_ms") == 0, F.lit(False)), arrival).alias("opens"))
    )
    return last.where("opens").select(*TASK_KEY)


def run_time_totals(events: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, run_ms_sum, run_ms_count, mean_run_ms)`` over non-null run times."""
    grouped = events.groupBy(*keys) if keys else events
    totals = grouped.agg(
        F.coalesce(F.sum("run_ms"), F.lit(0)).cast("bigint").alias("run_ms_sum"),
        F.count("run_ms").alias("run_ms_count"),
    )
    return totals.withColumn("mean_run_ms", mean_of(F.col("run_ms_sum"), F.col("run_ms_count")))


def mean_of(total: Column, count: Column) -> Column:
    """``total / count`` as DOUBLE, 0.0 when the count is 0."""
    return F.when(count > 0, total.cast("double") / count).otherwise(F.lit(0.0))


# Run-time percentiles reported per application, and the sketch accuracy
# (relative rank error about 1/accuracy).
PERCENTILES = (0.5, 0.9, 0.99)
PERCENTILE_ACCURACY = 10_000


def run_time_percentiles(events: DataFrame, key: str = "app") -> DataFrame:
    """``(key, run_ms_count, p50_ms, p90_ms, p99_ms, max_ms)`` per application.

    Percentiles come from a mergeable quantile sketch per group, so a very
    large application is summarised with partial aggregates on every task
    instead of being sorted on one. A p99 far above the median marks
    straggler-heavy applications.
    """
    timed = events.where(F.col("run_ms").isNotNull())
    q = F.percentile_approx("run_ms", list(PERCENTILES), PERCENTILE_ACCURACY)
    per_app = timed.groupBy(key).agg(
        F.count(F.lit(1)).alias("run_ms_count"), q.alias("q"), F.max("run_ms").alias("max_ms")
    )
    return per_app.select(
        key,
        "run_ms_count",
        F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p90_ms"),
        F.col("q")[2].alias("p99_ms"),
        "max_ms",
    )


def mean_run_time(events: DataFrame) -> DataFrame:
    """One row: ``run_ms_sum, run_ms_count, mean_run_ms``."""
    return run_time_totals(events)


def timed_lines(events: DataFrame, *more_keys: str) -> DataFrame:
    """``(stage_id, task_id, launch_ms, run_ms, *more_keys, lines)`` over lines with a run time.

    Both the mean run time and the timed tasks can be read off this one
    aggregate (launch time may be NULL here; timed tasks need it), so queries
    that need both share its shuffle instead of parsing the input twice.
    """
    return events.where(F.col("run_ms").isNotNull()).groupBy(*TIMED_TASK, *more_keys).agg(F.count(F.lit(1)).alias("lines"))


def _mean_of_timed_lines(timed: DataFrame) -> Column:
    totals = timed.agg(
        F.sum(F.col("run_ms") * F.col("lines")).alias("s"), F.sum("lines").alias("c")
    )
    return totals.select(mean_of(F.col("s"), F.coalesce(F.col("c"), F.lit(0)))).scalar()


def timed_tasks(events: DataFrame) -> DataFrame:
    """Distinct ``(stage_id, task_id, launch_ms, run_ms)`` with launch and run time present."""
    return timed_lines(events).where(F.col("launch_ms").isNotNull()).select(*TIMED_TASK)


def above_mean_tasks(events: DataFrame) -> DataFrame:
    """Timed tasks whose run time is strictly above the mean of the whole log.

    The mean is a scalar subquery over the same aggregate as the tasks, so the
    exchange is reused and the input is read once; the mean then acts as a
    constant in the filter, with no join or broadcast.
    """
    timed = timed_lines(events)
    mean = _mean_of_timed_lines(timed)
    return timed.where(_above_aggregate(F.col("launch_ms").isNotNull() & (F.col("run_ms") > mean))).select(
        *TIMED_TASK
    )


def _above_aggregate(condition: Column) -> Column:
    """``condition``, tied to the aggregate's ``lines`` output so it stays above it.

    A filter on grouping keys alone would be pushed below the aggregate; kept
    above, the aggregate's subtree equals the one in the mean's subquery and
    the two share one exchange, so the input is read once.
    """
    return F.when(F.col("lines") > 0, condition).otherwise(F.lit(False))


# Relative width of the run-time histogram buckets used to summarise run
# times: 0.1%, about 21,000 buckets from 1 ms to 10^9 ms.
BUCKET_GROWTH = 1.001


def run_time_histogram(timed: DataFrame, growth: float = BUCKET_GROWTH) -> DataFrame:
    """``(bucket, n, lo, hi)``: distinct timed tasks per log-scale run-time bucket.

    A fixed-size, mergeable summary: its row count depends on the range of run
    times, not on the number of tasks. ``lo`` and ``hi`` are the smallest and
    largest run time in each bucket.
    """
    value = F.greatest(F.col("run_ms"), F.lit(0)) + 1
    bucket = F.floor(F.log(value) / F.log(F.lit(growth))).cast("bigint")
    return timed.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.min("run_ms").alias("lo"), F.max("run_ms").alias("hi")
    )


def approx_above_mean_count(events: DataFrame, growth: float = BUCKET_GROWTH) -> DataFrame:
    """One row: the estimated number of timed tasks above the mean, and the exact mean.

    Distinct timed tasks are summarised by a log-scale run-time histogram.
    Buckets wholly above the mean count in full; the one bucket that straddles
    it contributes its share above the mean, taking its values as spread
    evenly between its smallest and largest. The error is at most that one
    bucket, whose width is 0.1% of the mean.
    """
    timed = timed_lines(events)
    mean = _mean_of_timed_lines(timed)
    hist = run_time_histogram(timed.where(_above_aggregate(F.col("launch_ms").isNotNull())), growth)
    # Run times are integers, so "above the mean" is "above floor(mean)".
    cut = F.floor(mean)
    share = (
        F.when(F.col("lo") > cut, F.col("n").cast("double"))
        .when(F.col("hi") <= cut, F.lit(0.0))
        .otherwise(F.col("n") * (F.col("hi") - cut) / (F.col("hi") - F.col("lo") + 1))
    )
    return hist.agg(F.coalesce(F.sum(share), F.lit(0.0)).alias("above_mean_count_estimate")).select(
        F.col("above_mean_count_estimate").cast("double"), mean.alias("mean_run_ms")
    )


def batch_means(timed: DataFrame, batch_col: str) -> DataFrame:
    """``(batch_col, mean, later_max)`` per batch of timed lines, batches taken in order of ``batch_col``.

    ``mean`` is the mean run time up to and including the batch, and
    ``later_max`` the largest such mean from it to the last batch. The table has
    one row per batch, so its running windows are cheap.
    """
    per_batch = timed.groupBy(batch_col).agg(F.sum(F.col("run_ms") * F.col("lines")).alias("s"), F.sum("lines").alias("c"))
    upto = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    with_mean = per_batch.select(batch_col, mean_of(F.sum("s").over(upto), F.sum("c").over(upto)).alias("mean"))
    later = Window.orderBy(batch_col).rowsBetween(0, Window.unboundedFollowing)
    return with_mean.select(batch_col, "mean", F.max("mean").over(later).alias("later_max"))


def retained_slow_tasks(events: DataFrame, batch_col: str = "landed_ts") -> DataFrame:
    """Timed tasks admitted above the running mean and never evicted since.

    A task is admitted after batch b if its run time exceeds mean[b], and
    evicted when a later mean rises above it, so it remains after the last
    batch when, for some batch b holding it, ``run_ms > mean[b]`` and
    ``run_ms >= max(mean[b..last])``. Lines with equal ``batch_col`` form a
    batch. Tasks and means come from one aggregate of the lines.
    """
    timed = timed_lines(events, batch_col)
    held = timed.where(_above_aggregate(F.col("launch_ms").isNotNull()))
    kept = held.join(batch_means(timed, batch_col), batch_col).where(
        (F.col("run_ms") > F.col("mean")) & (F.col("run_ms") >= F.col("later_max"))
    )
    return kept.select(*TIMED_TASK).distinct()
