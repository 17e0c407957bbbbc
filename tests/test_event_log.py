"""Event-log parsing, batch metrics and the streaming monitor on hand-made logs.

All applications, tasks and run times below are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random
import shutil
import statistics
import time

import pytest

from tallyframe.operators import applications, task_load
from tallyframe.operators import events as ops
from tallyframe.operators.report import monitor_lines
from tallyframe.sources import event_log as src


def app(app_id, name):
    return json.dumps({"Event": "SparkListenerApplicationStart", "App ID": app_id, "App Name": name})


def start(i):
    return json.dumps({"Event": "SparkListenerTaskStart", "Stage ID": 0,
                       "Task Info": {"Task ID": i, "Launch Time": 1000 + i, "Finish Time": 0}})


def end(i, run):
    return json.dumps({"Event": "SparkListenerTaskEnd", "Stage ID": 0,
                       "Task Info": {"Task ID": i, "Launch Time": 1000 + i, "Finish Time": 2000 + i},
                       "Task Metrics": {"Executor Run Time": run}})


BATCHES = [
    [app("a1", "x"), start(1), start(2), start(3), end(1, 10), end(2, 30)],
    [app("a1", "x"), app("a2", "x"), start(4), start(5), end(3, 1), end(4, 1), end(5, 3)],
    [app("a3", None), end(6, 135), json.dumps({"Event": "SparkListenerApplicationEnd"})],
    [start(6)],
]
# (apps, event types, open tasks, mean, above-mean task ids, retained task ids) after each batch.
EXPECTED = [
    (1, 3, 1, 20.0, {2}, {2}),
    (2, 3, 0, 9.0, {1, 2}, {2}),
    (2, 4, 0, 30.0, {6}, {2, 6}),
    (2, 4, 0, 30.0, {6}, {2, 6}),
]


def lines_frame(spark, batches):
    rows = [(f"/logs/b{b}", n + 1, b, line) for b, batch in enumerate(batches) for n, line in enumerate(batch)]
    df = spark.createDataFrame(rows, "log_path string, line_no bigint, day int, value string")
    return df.selectExpr("log_path", "line_no", "timestamp_seconds(day * 86400) AS landed_ts", "value")


@pytest.mark.parametrize("upto", [0, 1, 2, 3])
def test_batch_metrics_follow_the_trace(spark, upto):
    ev = src.events(lines_frame(spark, BATCHES[: upto + 1]), keep=("landed_ts",))
    apps, types, open_count, mean, above, retained = EXPECTED[upto]
    assert ops.app_count(ev).first()[0] == apps
    assert ops.event_type_count(ev).first()[0] == types
    assert ops.open_task_count(ev).first()[0] == open_count
    assert ops.mean_run_time(ev).first().mean_run_ms == mean
    assert {r.task_id for r in ops.above_mean_tasks(ev).collect()} == above
    assert {r.task_id for r in ops.retained_slow_tasks(ev).collect()} == retained
    assert ops.approx_above_mean_count(ev).first().above_mean_count_estimate == len(above)


def test_start_after_end_stays_open_in_arrival_order(spark):
    lines = lines_frame(spark, BATCHES)
    ev = src.events(lines, keep=("log_path", "line_no", "landed_ts"))
    assert [r.task_id for r in ops.open_tasks_arrival_order(ev).collect()] == [6]
    assert ops.open_tasks(ev).count() == 0


def test_malformed_and_ill_typed_lines(spark):
    # Made-up damaged log lines: torn, empty, not objects, wrong JSON types.
    values = [
        '{"Event":"SparkListenerJobEnd","Job ID":1,"Completion Ti',
        "",
        "[1, 2]",
        '"text"',
        '{"App ID": "a9", "App Name": "n"}',
        '{"Event": 12, "App ID": "a8", "App Name": 5}',
        '{"Event": "E", "Stage ID": "3", "Task Info": {"Task ID": 1.5, "Launch Time": 7, "Finish Time": null}}',
        '{"Event": "E", "Task Info": {"Task ID": 2, "Launch Time": 8, "Finish Time": 0}}',
    ]
    lines = spark.createDataFrame([("/l", i + 1, v) for i, v in enumerate(values)], "log_path string, line_no bigint, value string")
    parsed = {r.line_no: r for r in src.read_event_log(lines).collect()}
    assert [n for n, r in parsed.items() if r.corrupt_record is not None] == [1, 2, 3, 4]
    assert parsed[6].event is None and parsed[6].app_id == "a8" and parsed[6].app_name is None
    assert parsed[7].stage_id is None and parsed[7].task_id is None and parsed[7].launch_ms == 7
    assert parsed[7].finish_ms is None
    reasons = {r.line_no: r.reason for r in src.quarantine(lines).collect()}
    assert reasons == {1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 5: "no_event", 6: "no_event"}
    ev = src.events(lines)
    assert ops.app_count(ev).first()[0] == 1
    # Task 2 lacks a stage id, so its key is incomplete and it is not counted.
    assert ops.open_task_count(ev).first()[0] == 0
    assert ops.mean_run_time(ev).first().mean_run_ms == 0.0


def test_log_app_names(spark):
    paths = ["/logs/spark/app-1.inprogress", "/logs/spark/redelivered/app-2",
             "/logs/spark/eventlog_v2_app-3/events_1_app-3", "local-4"]
    df = spark.createDataFrame([(p,) for p in paths], "log_path string")
    assert [r.app for r in df.select(src.log_app().alias("app")).collect()] == ["app-1", "app-2", "app-3", "local-4"]


def test_monitor_lines_format(spark):
    row = spark.createDataFrame([(0, 1, 3, 1, 20.0, 1)], "batch_id bigint, app_count bigint, event_type_count bigint, "
                                "open_task_count bigint, mean_run_ms double, above_mean_count bigint")
    texts = [r.text for r in monitor_lines(row).orderBy("line").collect()]
    assert texts == ["Number of applications seen so far: 1", "Number of types of events seen so far: 3",
                     "Number of Tasks Not Ended: 1", "Average Running Time: 20.0",
                     "Greater Than Average Tasks number: 1", "#############"]


def _land(watch, holding, name, lines):
    staged = os.path.join(holding, name)
    with open(staged, "w", encoding="utf-8") as handle:
        handle.write("".join(line + "\n" for line in lines))
    shutil.move(staged, os.path.join(watch, name))
    time.sleep(0.05)


def test_run_time_percentiles_match_exact_ranks(spark):
    # Made-up run times: 1..100 ms in one application, a single 7 ms task in another.
    rows = [(f"/logs/app-a", i, end(i, i)) for i in range(1, 101)] + [("/logs/app-b", 1, end(1, 7))]
    lines = spark.createDataFrame(rows, "log_path string, line_no bigint, value string")
    ev = src.events(lines).withColumn("app", src.log_app("log_path"))
    got = {r.app: tuple(r)[1:] for r in ops.run_time_percentiles(ev).collect()}
    assert got == {"app-a": (100, 50, 90, 99, 100), "app-b": (1, 7, 7, 7, 7)}


def test_load_and_idle_times_equal_a_count_per_instant(spark):
    # Made-up tasks: over several hours, nested, touching, repeated, and none in between.
    hour = 3_600_000
    draw = random.Random(4)
    tasks = [("a", hour - 5, 3 * hour + 7), ("a", 3 * hour + 7, 3 * hour + 9), ("a", 9 * hour, 9 * hour + 1), ("b", hour, 2 * hour), ("b", hour, 2 * hour)]
    tasks += [("c", start, start + draw.randint(1, 9)) for start in (draw.randint(20 * hour - 40, 20 * hour + 40) for _ in range(60))]
    frame = spark.createDataFrame(tasks, "app string, launch_ms long, finish_ms long")
    changes = sorted({t for _, *ends in tasks for t in ends} | {h * hour for h in range(22)})
    expected, idle = {}, set()
    for begin, end in zip(changes, changes[1:]):
        running = sum(a <= begin < b for _, a, b in tasks)
        if running:
            total, peak = expected.get(begin // hour * hour, (0, 0))
            expected[begin // hour * hour] = (total + running * (end - begin), max(peak, running))
    assert {r.hour_start_ms: (r.task_ms, r.peak_tasks) for r in task_load.hourly_load(frame).collect()} == expected
    for app in "abc":
        own = sorted((a, b) for name, a, b in tasks if name == app)
        end = own[0][1]
        for a, b in own:
            if a > end:
                idle.add((app, end, a))
            end = max(end, b)
    assert {tuple(r) for r in task_load.idle_periods(frame).collect()} == idle


@pytest.mark.parametrize("run_times", [[7], [0, 0, 5], [1, 3000], [5, 5, 5000, 5000], list(range(0, 20_000, 3)), [4] * 5000 + [9] * 4999, [4] * 50 + [9_000_000] * 50])
def test_median_of_a_stage(spark, run_times):
    timed = spark.createDataFrame([(1, t) for t in run_times] + [(2, 10)], "stage_id long, run_ms long")
    found = {r.stage_id: tuple(r)[1:] for r in applications.stage_skew(timed, "stage_id").collect()}
    median = statistics.median(run_times)
    assert found == {1: (len(run_times), median, max(run_times), max(run_times) / median if median else None), 2: (1, 10, 10, 1)}
