"""Access to the small, fixed rule sheets.

A few rule sheets (sentinel lists, the essential-signal list, port headers)
are turned into literal lists so that per-cell tests stay inside generated
code instead of becoming joins over every cell.  Their size is checked: a
sheet that outgrows ``max_rows`` is refused rather than pulled whole to the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import numeric_value

MAX_RULE_ROWS = 10_000


class RuleSheetTooLarge(ValueError):
    """A rule sheet meant to become a literal list has too many values."""


def rule_values(df: DataFrame, column: str, max_rows: int = MAX_RULE_ROWS) -> list:
    """Distinct non-null values of ``column``, refusing sheets above ``max_rows``."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct().limit(max_rows + 1).collect()
    if len(values) > max_rows:
        raise RuleSheetTooLarge(f"{column}: more than {max_rows} distinct values")
    return sorted(row[0] for row in values)


class Sentinels:
    """An invalid-value list, matched as exact trimmed text or as an equal number.

    Each list is built once as an array literal and tested with
    ``array_contains``, so a job that checks twenty signal columns does not
    rebuild the list twenty times on the driver.  Null cells stay null, as
    with ``isin``.
    """

    def __init__(self, invalid_values: DataFrame, list_name: str):
        listed = invalid_values.where(F.col("list_name") == list_name)
        self.texts = rule_values(listed, "value")
        numbers = rule_values(listed.select(numeric_value(F.col("value")).alias("n")), "n")
        self.numbers = [float(n) for n in numbers]
        self._text_array = F.array(*[F.lit(t) for t in self.texts]) if self.texts else None
        self._number_array = F.array(*[F.lit(n) for n in self.numbers]) if self.numbers else None

    def _listed_text(self, text):
        return F.array_contains(self._text_array, text) if self._text_array is not None else F.lit(False)

    def _listed_number(self, number):
        return F.array_contains(self._number_array, number) if self._number_array is not None else F.lit(False)

    def is_sentinel(self, raw):
        """True when the cell is a listed marker; null for a null cell."""
        return self.is_sentinel_parsed(raw, numeric_value(raw))

    def is_sentinel_parsed(self, raw, number):
        """As ``is_sentinel``, given the cell's already parsed number."""
        by_text = self._listed_text(F.trim(raw))
        by_number = self._listed_number(number)
        return F.when(raw.isNotNull(), by_text | F.coalesce(by_number, F.lit(False)))

    def value_parsed(self, number):
        """The parsed number, null when it equals a listed number."""
        if self._number_array is None:
            return number
        return F.when(~self._listed_number(number), number)

    def value(self, raw):
        """The cell as a double, null when empty, not a number or a sentinel."""
        return self.value_parsed(numeric_value(raw))

    def text(self, raw):
        """The cell as text, null when it equals a listed value exactly."""
        if self._text_array is None:
            return raw
        return F.when(~self._listed_text(raw), raw)
