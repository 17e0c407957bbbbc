"""Loading the raw-input tables kept as Parquet.

The four inputs are stored as tables of raw records so that the jobs can be
run and checked without the original text files:

* ``visit_records``: one row per visitor-log CSV record, every cell a string;
* ``title_lines``: ``(line_no, line)``, one row per line of the page-titles file;
* ``link_lines``: ``(line_no, line)``, one row per ``src: t1 t2 ...`` line;
* ``event_lines``: ``(log_path, line_no, landed_ts, value)``, one row per line
  of a Spark event-log file, with the time the file landed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

VISIT_RECORDS = "visit_records"
TITLE_LINES = "title_lines"
LINK_LINES = "link_lines"
EVENT_LINES = "event_lines"


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
