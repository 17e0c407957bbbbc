"""The Spark event-log fields the jobs read, and how they are typed.

A listener event is one JSON object per line. A parse names only the fields it
needs, so the JSON reader skips the rest of each line (environment events can be
very long) without building it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where each column is found in an event, as Spark's event-log writer spells it, and its type.
FIELDS = {
    "event": (("Event",), "string"),
    "app_id": (("App ID",), "string"),
    "app_name": (("App Name",), "string"),
    "stage_id": (("Stage ID",), "bigint"),
    "task_id": (("Task Info", "Task ID"), "bigint"),
    "launch_ms": (("Task Info", "Launch Time"), "bigint"),
    "finish_ms": (("Task Info", "Finish Time"), "bigint"),
    "run_ms": (("Task Metrics", "Executor Run Time"), "bigint"),
    "timestamp_ms": (("Timestamp",), "bigint"),
    "executor_id": (("Executor ID",), "string"),
    "executor_cores": (("Executor Info", "Total Cores"), "bigint"),
    "host": (("Task Info", "Host"), "string"),
    "end_reason": (("Task End Reason", "Reason"), "string"),
}

# The columns of a flat event table, in order.
FLAT_NAMES = ("event", "app_id", "app_name", "stage_id", "task_id", "launch_ms", "finish_ms", "run_ms")

# The task key of the open-task metric, and the identity of a timed task.
TASK_KEY = ("stage_id", "task_id", "launch_ms")
TIMED_TASK = ("stage_id", "task_id", "launch_ms", "run_ms")


def parse_schema(names: tuple[str, ...]) -> str:
    """The part of an event that holds the columns ``names``.

    String fields are read as VARIANT so that a number or object in their place
    can be told apart from a real JSON string; integer fields as BIGINT, which the
    reader fills from JSON integers only.
    """
    top: dict[str, dict[str, str] | str] = {}
    for name in names:
        path, kind = FIELDS[name]
        kind = "variant" if kind == "string" else kind
        if len(path) == 1:
            top[path[0]] = kind
        else:
            top.setdefault(path[0], {})[path[1]] = kind
    struct = lambda fields: ", ".join(f"`{f}`: {k if isinstance(k, str) else f'struct<{struct(k)}>'}" for f, k in fields.items())
    return f"struct<{struct(top)}>"


def parsed_elements(value: Column, names: tuple[str, ...]) -> Column:
    """Raw lines read as the contents of a JSON array.

    The reader stops after the first JSON value of a line. Inside brackets, text
    after it makes a second element or an error, so one parse tells all.
    """
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<{parse_schema(names)}>")


def is_json_object(value: Column, elements: Column) -> Column:
    """True when the raw line is one JSON object and nothing else."""
    # Trimming a set of characters walks the whole line, so only odd line ends get that far.
    closed = value.endswith("}") | F.rtrim(value, F.lit(" \t\r\n")).endswith("}")
    return F.coalesce((F.size(elements) == 1) & F.get(elements, 0).isNotNull() & closed, F.lit(False))


def flat_columns(event: Column, names: tuple[str, ...]) -> list[Column]:
    """The typed columns ``names`` of a parsed event, NULL for values of another JSON type."""
    columns = []
    for name in names:
        path, kind = FIELDS[name]
        field = event
        for part in path:
            field = field[part]
        if kind == "string":
            field = F.when(F.schema_of_variant(field) == F.lit("STRING"), field.cast("string"))
        columns.append(field.alias(name))
    return columns
