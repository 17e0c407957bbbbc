"""Column expressions shared by the sources and operators."""

from tallyframe.functions.text import (
    CONTROL_AND_SPACE,
    blank_if_null,
    decimal_id,
    decimal_ids,
    invalid_tokens,
    trim_control,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "blank_if_null",
    "decimal_id",
    "decimal_ids",
    "invalid_tokens",
    "trim_control",
]
