"""Visitor-log reading and rankings on small hand-made CSV files.

All names below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import visits as ops
from tallyframe.operators.report import visitor_report
from tallyframe.sources.visitor_log import (
    HEADER_FLAG,
    MissingColumnsError,
    clean_names,
    read_delimited,
    read_visitor_files,
)

HEADER = "NAMELAST,NAMEFIRST,NAMEMID,visitee_namelast,visitee_namefirst,ROOM"
ROWS = [
    "DOE,JO,A,Lee,Sam,1",
    " DOE , JO ,A,Lee,Sam,2",
    "DOE,JO,,Lee,Sam,1",
    HEADER,
    "doe,jo,a,,,3",
    "ROE,AL,B,Kim,Pat,1",
    "ROE,AL,B,Lee,Sam,1",
]


def write(path: str, lines: list[str]) -> str:
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))
    return path


def visits_of(spark, folder):
    records = read_visitor_files(spark, folder, keep_all_columns=True, mark_headers=True)
    return ops.names_to_visits(clean_names(records.where(~F.col(HEADER_FLAG))))


def test_rankings_match_worked_example(spark, scratch_dir):
    write(os.path.join(scratch_dir, "a.csv"), [HEADER, *ROWS])
    visits = visits_of(spark, scratch_dir)
    assert [(r.visitor, r.visits) for r in ops.top_visitors(visits).collect()] == [
        ("DOE, JO, A", 2), ("ROE, AL, B", 2), ("DOE, JO, ", 1), ("doe, jo, a", 1)]
    assert [(r.visitee, r.visits) for r in ops.top_visitees(visits).collect()] == [
        ("Lee, Sam", 4), (", ", 1), ("Kim, Pat", 1)]
    assert [(r.rank, r.visitor, r.visitee, r.visits) for r in ops.top_pairs(visits, k=2).collect()] == [
        (1, "DOE, JO, A", "Lee, Sam", 2), (2, "DOE, JO, ", "Lee, Sam", 1)]


def test_quoted_comma_blank_line_short_row_and_reordered_file(spark, scratch_dir):
    write(os.path.join(scratch_dir, "a.csv"), [HEADER, '"SMITH, JR",BO,C,Lee,Sam,1', "", "   ", "ROE,AL"])
    write(os.path.join(scratch_dir, "b.csv"), [
        "visitee_namefirst,visitee_namelast,NAMEMID,NAMEFIRST,NAMELAST",
        "Sam,Lee,A,JO,DOE",
        "visitee_namefirst,visitee_namelast,NAMEMID,NAMEFIRST,NAMELAST",
    ])
    names = read_delimited(spark, scratch_dir)
    rows = sorted(tuple(r) for r in names.collect())
    assert rows == sorted([
        ("SMITH, JR", "BO", "C", "Lee", "Sam"),
        ("ROE", "AL", "", "", ""),
        ("DOE", "JO", "A", "Lee", "Sam"),
        ("NAMELAST", "NAMEFIRST", "NAMEMID", "visitee_namelast", "visitee_namefirst"),
    ])
    visits = sorted(tuple(r) for r in visits_of(spark, scratch_dir).collect())
    assert visits == sorted([("SMITH, JR, BO, C", "Lee, Sam"), ("ROE, AL, ", ", "), ("DOE, JO, A", "Lee, Sam")])


def test_header_only_file_gives_no_rows(spark, scratch_dir):
    write(os.path.join(scratch_dir, "a.csv"), [HEADER])
    assert read_delimited(spark, scratch_dir).count() == 0


def test_missing_name_column_fails(spark, scratch_dir):
    write(os.path.join(scratch_dir, "a.csv"), ["NAMELAST,NAMEFIRST,visitee_namelast,visitee_namefirst", "A,B,C,D"])
    with pytest.raises(MissingColumnsError):
        read_delimited(spark, scratch_dir)


def test_no_input_file_fails(spark, scratch_dir):
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with pytest.raises(Exception):
        read_delimited(spark, empty)


def test_tabs_and_control_characters_are_trimmed(spark):
    records = spark.createDataFrame(
        [("\tDOE\r", " JO", None, "Lee\t", "Sam")],
        "NAMELAST string, NAMEFIRST string, NAMEMID string, visitee_namelast string, visitee_namefirst string",
    )
    assert [tuple(r) for r in ops.to_visits(records).collect()] == [("DOE, JO, ", "Lee, Sam")]


def test_null_cell_is_not_a_header_name(spark):
    records = spark.createDataFrame(
        [("NAMELAST", "NAMEFIRST", None, "visitee_namelast", "visitee_namefirst"),
         ("NAMELAST", "NAMEFIRST", "NAMEMID", "visitee_namelast", "visitee_namefirst")],
        "NAMELAST string, NAMEFIRST string, NAMEMID string, visitee_namelast string, visitee_namefirst string",
    )
    assert ops.to_visits(records).count() == 1


def test_distinct_counts_and_visitors_per_visitee(spark, scratch_dir):
    write(os.path.join(scratch_dir, "a.csv"), [HEADER, *ROWS])
    visits = visits_of(spark, scratch_dir)
    row = ops.distinct_visitor_count(visits).collect()[0]
    assert (row.visitors, row.visitees, row.pairs) == (4, 3, 5)
    per = {r.visitee: (r.visits, r.visitors) for r in ops.visitors_per_visitee(visits).collect()}
    assert per["Lee, Sam"] == (4, 3)


def test_sketch_estimates_are_close(spark, scratch_dir):
    write(os.path.join(scratch_dir, "a.csv"), [HEADER, *ROWS])
    visits = visits_of(spark, scratch_dir)
    est = ops.approx_distinct_visitors(visits).collect()[0]
    assert abs(est.visitors_estimate - 4) <= 0.2 and abs(est.visitees_estimate - 3) <= 0.15
    top = {r.visitee: r.visits_estimate for r in ops.approx_top_visitees(visits).collect()}
    assert top == {"Lee, Sam": 4.0, ", ": 1.0, "Kim, Pat": 1.0}


def test_report_sections(spark, scratch_dir):
    write(os.path.join(scratch_dir, "a.csv"), [HEADER, *ROWS])
    visits = visits_of(spark, scratch_dir)
    rows = visitor_report(ops.top_visitors(visits), ops.top_visitees(visits), ops.top_pairs(visits)).collect()
    assert sorted((r.section, r.position) for r in rows)[:2] == [(1, 0), (1, 1)]
