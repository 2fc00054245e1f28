"""Text cells to typed values, all as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven sample-time layouts the loggers write, in the order they are
# tried; the first that matches the whole text wins.  Dates are month first,
# fields take one or two digits, ``yy`` is 2000 plus the two digits.
TIMESTAMP_LAYOUTS = (
    "yyyy-M-d H:m:s",     # 2024-03-05 07:04:09
    "M/d/yy H:m:s",       # 3/5/24 7:04:09
    "M/d/yy h:m a",       # 3/5/24 7:04 AM
    "M/d/yyyy H:m:s",     # 03/05/2024 07:04:09
    "M/d/yyyy h:m:s a",   # 03/05/2024 07:04:09 PM
    "M/d/yy H:m",         # 3/5/24 7:04
    "M/d/yyyy H:m",       # 3/5/2024 7:04
)

# Cheap shape tests run before each layout is tried: each accepts every
# text its layout can parse (and more), so a failed parse attempt - which
# is costly - only happens for texts of the right shape.
_LAYOUT_SHAPES = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z",
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z",
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4} [0-9]{1,2}:[0-9]{1,2} [AaPp][Mm]\z",
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z",
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [AaPp][Mm]\z",
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4} [0-9]{1,2}:[0-9]{1,2}\z",
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4} [0-9]{1,2}:[0-9]{1,2}\z",
)

# A plain decimal number: optional sign, digits with an optional fraction or
# a fraction alone, optional exponent.  Words such as NaN or Infinity, type
# suffixes (1d, 1F) and decimal commas are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The engine serial: eight ASCII letters or digits right before a final
# ``.csv`` of the member name (extension in any case).
SERIAL_PATTERN = r"([A-Za-z0-9]{8})\.(?i:csv)\z"


def parse_sample_time(raw: Column) -> Column:
    """Timestamp from the first layout that fits ``raw`` exactly, else null."""
    return F.coalesce(
        *[
            F.when(raw.rlike(shape), F.try_to_timestamp(raw, F.lit(layout)))
            for shape, layout in zip(_LAYOUT_SHAPES, TIMESTAMP_LAYOUTS)
        ]
    )


def numeric_value(raw: Column) -> Column:
    """The double a cell writes, judged on its own; null for anything else."""
    text = F.trim(raw)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def serial_from_member(member: Column) -> Column:
    """Engine serial from a log member name, keeping its case; null if absent."""
    return F.nullif(F.regexp_extract(member, SERIAL_PATTERN, 1), F.lit(""))


def serial_from_unit_name(unit_name: Column) -> Column:
    """Engine serial of an alarm sheet: the last eight characters of its name."""
    return F.right(unit_name, F.lit(8))
