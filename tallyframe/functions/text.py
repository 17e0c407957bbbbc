"""Column expressions for cleaning the raw text the three workloads receive.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020: what Java's String.trim strips, so tabs,
# carriage returns and other control characters go as well as spaces.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Java regex: one or more ASCII digits and nothing else (\z is the true end).
DIGITS_ONLY = r"^[0-9]+\z"


def trim_control(col: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_SPACE))


def blank_if_null(col: Column | str) -> Column:
    """NULL becomes the empty string; other values pass unchanged."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def decimal_id(col: Column | str) -> Column:
    """A token of ASCII digits that fits in BIGINT, as BIGINT; anything else is NULL.

    "007" is 7. Signs, spaces and digits beyond BIGINT's range give NULL, so a bad
    token never fails the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DIGITS_ONLY), c.try_cast("bigint"))


def decimal_ids(tokens: Column) -> Column:
    """Keep the valid ids of an array of tokens, in order, repeats kept."""
    as_ids = F.transform(tokens, lambda t: F.when(t.rlike(DIGITS_ONLY), t.try_cast("bigint")))
    return F.filter(as_ids, lambda x: x.isNotNull())


def invalid_tokens(tokens: Column) -> Column:
    """The non-empty tokens of an array that are not valid ids, in order."""
    return F.filter(
        tokens,
        lambda t: (t != F.lit("")) & (~t.rlike(DIGITS_ONLY) | t.try_cast("bigint").isNull()),
    )
