"""Column expressions shared by the operators."""

from fleetlake.functions.text import (
    NUMBER_PATTERN,
    TIMESTAMP_LAYOUTS,
    numeric_value,
    parse_sample_time,
    serial_from_member,
    serial_from_unit_name,
)
from fleetlake.functions.calendar import month_start, second_of

__all__ = [
    "NUMBER_PATTERN",
    "TIMESTAMP_LAYOUTS",
    "numeric_value",
    "parse_sample_time",
    "serial_from_member",
    "serial_from_unit_name",
    "month_start",
    "second_of",
]
