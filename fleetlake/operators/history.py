"""The stored history: keep-last de-duplication, retention and derived signals.

A history holds one row per (asset, second).  When a delivery re-sends a
second, the most recently delivered line wins whole, nulls included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.calendar import second_of
from fleetlake.schema import HISTORY_COLUMNS, LINE_KEY


def newest_first() -> list[Column]:
    """Line-key ordering that puts the most recently delivered line first."""
    return [F.col(c).desc() for c in LINE_KEY]


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per (asset, ts to the second); the greatest line key wins.

    Lines are compared by (batch_no, archive, member, line_no), text in
    code-point order.  Null ts forms one key per asset.  The ``row_number``
    filter is planned with a group limit before and after the shuffle, so a
    key repeated many times is cut down map-side.
    """
    keyed = readings.withColumn("ts", second_of(F.col("ts")))
    newest = Window.partitionBy("asset", "ts").orderBy(*newest_first())
    return keyed.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def retention_cutoff(latest: Column, retention_days: int | None) -> Column | None:
    if retention_days is None:
        return None
    return latest - F.make_dt_interval(days=F.lit(int(retention_days)))


def retain_recent(history: DataFrame, retention_days: int | None = 180) -> DataFrame:
    """Rows at or after the fleet-wide latest ts minus ``retention_days``.

    The cutoff is one value for the whole table (a scalar subquery); rows
    with null ts go.  ``retention_days=None`` keeps every row with a ts.
    """
    kept = history.where(F.col("ts").isNotNull())
    if retention_days is None:
        return kept
    latest = history.select(F.max("ts")).scalar()
    return kept.where(F.col("ts") >= retention_cutoff(latest, retention_days))


def exhaust_bank_diff() -> Column:
    """|exh_l - exh_r|, null when either is null."""
    return F.abs(F.col("exh_l") - F.col("exh_r"))


def port_values(port_headers: list[str]) -> Column:
    """The row's non-null exhaust-port temperatures among its extras."""
    if not port_headers:
        return F.array().cast("array<double>")
    return F.map_values(F.map_filter(F.col("extras"), lambda k, v: k.isin(port_headers) & v.isNotNull()))


def cylinder_spread(port_headers: list[str]) -> Column:
    """Hottest minus coldest port; 0 with one port, null with none."""
    ports = port_values(port_headers)
    return F.array_max(ports) - F.array_min(ports)


def with_derived_signals(history: DataFrame, port_headers: list[str]) -> DataFrame:
    """Add ``exh_diff`` and ``cyl_spread`` and order the columns as stored."""
    return history.withColumns(
        {"exh_diff": exhaust_bank_diff(), "cyl_spread": cylinder_spread(port_headers)}
    ).select(*HISTORY_COLUMNS)


def fold_deliveries(readings: DataFrame, sensor_lines: DataFrame, retention_days: int | None = 180) -> DataFrame:
    """The history after folding every delivery in batch_no order, in one pass.

    Folding delivery by delivery drops, before each delivery, the stored rows
    older than the stored latest ts minus the retention (and stored rows
    with null ts), then keeps the last line per key.  The stored latest ts
    only grows, and a newer delivery always wins its keys, so the outcome
    equals: the overall keep-last winner of each key, kept when it belongs to
    the last delivery, or when its ts is at or after the cutoff computed from
    the latest ts of all deliveries before the last one.
    """
    last_delivery = sensor_lines.select(F.max("batch_no")).scalar()
    latest_before_last = readings.where(F.col("batch_no") < last_delivery).select(F.max(second_of(F.col("ts")))).scalar()
    winners = dedup_readings(readings)
    survives = F.col("ts").isNotNull()
    if retention_days is not None:
        survives = survives & (latest_before_last.isNull() | (F.col("ts") >= retention_cutoff(latest_before_last, retention_days)))
    return winners.where((F.col("batch_no") == last_delivery) | survives)

