"""Spark event logs: JSON lines, one listener event per line.

``read_event_log`` turns raw lines into the typed fields the metrics read. A line that is not a JSON object (torn, empty, an array, a bare value)
gives NULL fields and keeps its text in ``corrupt_record``. A field that is
absent, null or of the wrong JSON type is NULL; integer fields take JSON
integers only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.event_fields import FLAT_NAMES, flat_columns, is_json_object, parsed_elements
from tallyframe.sources.files import source_path

# Why a line cannot feed the metrics.
MALFORMED = "malformed"
NO_EVENT = "no_event"


def parse_lines(
    lines: DataFrame, keep: tuple[str, ...] = ("log_path", "line_no"), fields: tuple[str, ...] = FLAT_NAMES
) -> DataFrame:
    """Typed event fields for every line of ``lines`` (a frame with a ``value`` column).

    Output: the ``keep`` columns, the ``fields``, ``is_object`` and
    ``corrupt_record``. Parsing happens once per line; the JSON reader skips
    the fields it is not asked for.
    """
    # The parsed event comes out of a generator (one row per line): Catalyst
    # cannot push later filters below a Generate, so it never copies the JSON
    # parse into those filters and each line is parsed exactly once.
    value = F.col("value")
    read = lines.select(*keep, *([] if "value" in keep else ["value"]), F.inline(F.array(F.struct(parsed_elements(value, fields).alias("_read")))))
    flagged = read.withColumn("is_object", is_json_object(value, F.col("_read")))
    event = F.when(F.col("is_object"), F.get("_read", 0))
    return flagged.withColumn("_event", event).select(
        *keep, *flat_columns(F.col("_event"), fields), "is_object", F.when(~F.col("is_object"), value).alias("corrupt_record")
    )


def read_log_files(spark: SparkSession, logs_dir: str) -> DataFrame:
    """``(log_path, value)``: the lines of every event-log file below ``logs_dir``."""
    lines = spark.read.options(recursiveFileLookup="true", lineSep="\n").text(logs_dir)
    return lines.select(source_path().alias("log_path"), "value")


def read_event_log(lines: DataFrame) -> DataFrame:
    """``(log_path, line_no, <eight fields>, corrupt_record)``, one row per line."""
    return parse_lines(lines).drop("is_object")


def events(
    lines: DataFrame, keep: tuple[str, ...] = ("log_path", "line_no"), fields: tuple[str, ...] = FLAT_NAMES
) -> DataFrame:
    """The typed ``fields`` of the lines that are JSON objects; other lines are ignored."""
    return parse_lines(lines, keep, fields).where("is_object").select(*keep, *fields)


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot feed the metrics: ``(log_path, line_no, value, reason)``.

    Reason ``malformed`` for a line that is not a JSON object, ``no_event`` for
    an object whose ``Event`` is absent, null or not a string.
    """
    parsed = parse_lines(lines, keep=("log_path", "line_no", "value"))
    return parsed.where(~F.col("is_object") | F.col("event").isNull()).select(
        "log_path",
        "line_no",
        "value",
        F.when(~F.col("is_object"), F.lit(MALFORMED)).otherwise(F.lit(NO_EVENT)).alias("reason"),
    )


def log_name(log_path: str = "log_path") -> Column:
    """The name of a log file: the last path segment without a ``.inprogress`` suffix."""
    return F.regexp_replace(F.element_at(F.split(F.col(log_path), "/"), -1), r"\.inprogress$", "")


def log_app(log_path: str = "log_path") -> Column:
    """The application a log file belongs to.

    The last path segment without a ``.inprogress`` suffix; for a rolled log
    ``.../eventlog_v2_<app>/events_<n>_<app>`` it is ``<app>``.
    """
    segments = F.split(F.col(log_path), "/")
    last = log_name(log_path)
    parent = F.when(F.size(segments) > 1, F.element_at(segments, -2))
    rolled = parent.startswith("eventlog_v2_") & last.rlike(r"^events_[0-9]+_")
    return F.when(rolled, F.regexp_extract(last, r"^events_[0-9]+_(.*)$", 1)).otherwise(last)
