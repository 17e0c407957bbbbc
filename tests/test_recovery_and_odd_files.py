"""Replays, empty batches, unusual CSV files and malformed lines; all rows are made up."""

import datetime

from pyspark.sql import functions as F

from tallyframe.operators import task_health, visits
from tallyframe.sources import event_log

START = '{"Event":"SparkListenerTaskStart","Stage ID":1,"Task Info":{"Task ID":%d,"Launch Time":5,"Finish Time":0}}'


def test_text_after_an_object_is_malformed(spark):
    values = ['{"Event":"E"} trash', '{"Event":"E"}{"Event":"F"}', '{"Event":"E"},{"Event":"F"}', ' {"Event":"E"} ']
    lines = spark.createDataFrame([("p", i, v) for i, v in enumerate(values)], "log_path string, line_no long, value string")
    assert [r.line_no for r in event_log.events(lines).collect()] == [3]


def test_daily_counts_with_bad_dates(spark):
    texts = ["1/5/2026 9:30", " 01/05/2026 23:59\t", "2/30/2026 9:30", "1/5/2026 24:00", "1/5/2026", "", None]
    found = visits.visitor_daily_counts(spark.createDataFrame([(t,) for t in texts], "APPT_START_DATE string"))
    assert {r.day: r.visits for r in found.collect()} == {datetime.date(2026, 1, 5): 2, None: 5}


def test_failed_tasks_and_lost_time(spark):
    end = lambda reason: '{"Event":"SparkListenerTaskEnd","Task End Reason":{"Reason":%s}}' % reason
    values = [end(r) for r in ('"Success"', '"Success"', '"TaskKilled"', '"ExceptionFailure"', "5", "null")]
    lines = spark.createDataFrame([("a", v) for v in values], "app string, value string")
    events = event_log.events(lines, ("app",), ("event", "end_reason"))
    assert [tuple(r) for r in task_health.failed_task_share(events).collect()] == [("a", 4, 1, 1, 0.5)]
    rows = [("a", 1, 1, 10, 50, 30), ("a", 1, 1, 10, 50, 30), ("a", 1, 2, 10, 0, 30), ("a", 1, 3, 10, 50, None)]
    schema = "app string, stage_id long, task_id long, launch_ms long, finish_ms long, run_ms long"
    found = task_health.task_duration_gap(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [("a", 1, 1, 10, 40, 30, 10)]
