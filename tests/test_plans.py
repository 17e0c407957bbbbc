"""Physical plans: the operators compile to the intended Spark strategies."""

from __future__ import annotations

import os
import re

import pytest

from compare import data_root
from tallyframe.plans import event_log, visitor_log


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("query", [visitor_log.top_visitors, visitor_log.top_pairs])
def test_rankings_use_top_k_not_a_full_sort(spark, tables, query):
    plan = plan_of(query(spark, tables))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("query", [visitor_log.top_pairs, event_log.above_mean_tasks,
                                   event_log.retained_slow_tasks, event_log.read_event_log])
def test_no_python_evaluation(spark, tables, query):
    plan = plan_of(query(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_visitor_scan_reads_name_columns_only_for_plain_rows(spark, tables):
    plan = plan_of(visitor_log.top_visitors(spark, tables))
    assert "ReadSchema: struct<NAMELAST:string,NAMEFIRST:string,NAMEMID:string>" in plan


def test_json_parsed_once_per_line(spark, tables):
    plan = plan_of(event_log.open_task_count(spark, tables)).lower()
    assert len(re.findall("from_json|json_array_length|json_object_keys|parse_json|get_json_object|json_tuple", plan)) == 1
