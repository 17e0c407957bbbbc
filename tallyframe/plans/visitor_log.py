"""Visitor-log queries over the ``visit_records`` table of a tables folder.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import blank_if_null, trim_control
from tallyframe.operators import visits as ops
from tallyframe.operators.name_matches import visitor_name_matches as matches
from tallyframe.sources import visitor_log as src
from tallyframe.sources.tables import VISIT_RECORDS, read_table


def visit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VISIT_RECORDS)


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(visitor, visitee)`` per non-header record."""
    return ops.to_visits(visit_records(spark, tables_dir))


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.drop_header_rows(visit_records(spark, tables_dir))


def to_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits(spark, tables_dir)


def visitor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.visitor_counts(visits(spark, tables_dir))


def visitee_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.visitee_counts(visits(spark, tables_dir))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pair_counts(visits(spark, tables_dir))


def top_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_visitors(visits(spark, tables_dir))


def top_visitees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_visitees(visits(spark, tables_dir))


def top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_pairs(visits(spark, tables_dir))


def distinct_visitor_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_visitor_count(visits(spark, tables_dir))


def visitors_per_visitee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.visitors_per_visitee(visits(spark, tables_dir))


def approx_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_visitors(visits(spark, tables_dir))


def approx_top_visitees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_top_visitees(visits(spark, tables_dir))


def visitor_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per appointment start day."""
    return ops.visitor_daily_counts(ops.without_headers(visit_records(spark, tables_dir), "APPT_START_DATE"))


def co_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of visitors who came together on two appointments or more."""
    records = ops.without_headers(visit_records(spark, tables_dir), *src.NAME_COLUMNS, "UIN")
    cells = records.select(trim_control(blank_if_null("UIN")).alias("appointment"), *(trim_control(blank_if_null(c)).alias(c) for c in src.VISITOR_PARTS))
    attendance = cells.where("appointment <> ''").select("appointment", F.concat_ws(ops.SEPARATOR, *src.VISITOR_PARTS).alias("visitor"))
    return ops.co_visitors(attendance)


def visitor_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of differently written visitor names that are probably one person."""
    records = ops.without_headers(visit_records(spark, tables_dir), *src.VISITOR_PARTS)
    last, first, middle = (trim_control(blank_if_null(c)) for c in src.VISITOR_PARTS)
    name = F.concat_ws(ops.SEPARATOR, last, first)
    return matches(records.select(F.concat_ws(ops.SEPARATOR, last, first, middle).alias("visitor"), name.alias("name"), middle.alias("middle")))
