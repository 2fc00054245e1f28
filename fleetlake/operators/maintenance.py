"""Maintenance forecast: when each planned service falls due by hours and by fuel.

All lookups are joins against small dimensions (registry, plan, service
records); nothing loops over assets.  The hours and fuel sides are the same
expression built twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Due dates further than this from the reference date are blanked
# (356-day years times 50, as the maintenance sheets have always used).
CLAMP_DAYS = 356 * 50

# The calendar that a date column holds; a forecast beyond it has no date.
FIRST_DATE, LAST_DATE = "0001-01-01", "9999-12-31"


def registry_dimension(asset_registry: DataFrame) -> DataFrame:
    """One row per serial: the model and row of its first listed row, and its row count."""
    return asset_registry.groupBy("serial").agg(
        F.min_by(F.struct("model", "row_no"), "row_no").alias("first"), F.count(F.lit(1)).alias("n_rows")
    ).select("serial", F.col("first.model").alias("model"), F.col("first.row_no").alias("row_no"), "n_rows")


def plan_dimension(service_plan: DataFrame) -> DataFrame:
    """One plan row per (model, service_name): the one with the lowest plan_row."""
    return service_plan.groupBy("model", "service_name").agg(
        F.min_by(F.struct("plan_row", "service_type", "target_smh", "target_fuel"), "plan_row").alias("p")
    ).select("model", "service_name", "p.service_type", "p.target_smh", "p.target_fuel")


def plan_cycle_length(service_plan: DataFrame) -> DataFrame:
    """Per model: the largest hours target and the largest fuel target of its plan."""
    return plan_dimension(service_plan).groupBy("model").agg(
        F.max("target_smh").alias("cycle_smh"), F.max("target_fuel").alias("cycle_fuel")
    )


def asset_plan(history_assets: DataFrame, registry: DataFrame, plan: DataFrame) -> DataFrame:
    """Each registered asset with history, expanded into its model's plan rows."""
    models = registry.select(F.col("serial").alias("asset"), "model").where(F.col("model").isNotNull())
    return (
        history_assets.select("asset")
        .distinct()
        .join(models, "asset")
        .join(plan, "model")
        .select("asset", "model", "service_name", "service_type", "target_smh", "target_fuel")
    )


def last_service(service_records: DataFrame, plan_rows: DataFrame) -> DataFrame:
    """Each planned asset's first listed service record, with that service's targets."""
    first = service_records.groupBy(F.col("serial").alias("asset")).agg(
        F.min_by(F.struct("service_name", "run_hours", "total_fuel", "service_date"), "row_no").alias("r")
    ).select("asset", "r.*")
    planned = plan_rows.select("asset").distinct()
    targets = plan_rows.select(
        "asset", "service_name", F.col("target_smh").alias("ts_smh"), F.col("target_fuel").alias("ts_fuel")
    )
    return first.join(planned, "asset", "left_semi").join(targets, ["asset", "service_name"], "left").select(
        "asset", "service_name", "run_hours", "total_fuel", "service_date", "ts_smh", "ts_fuel"
    )


def _usable(last: Column, rate: Column) -> Column:
    return last.isNotNull() & rate.isNotNull() & (rate != 0)


def trunc_toward_zero(x: Column) -> Column:
    return F.signum(x) * F.floor(F.abs(x))


def completed_cycles(profile: DataFrame, plan_rows: DataFrame, cycles: DataFrame) -> DataFrame:
    """Full cycles completed by hours and by fuel, per planned asset with a counter."""
    assets = plan_rows.select("asset", "model").distinct()
    joined = assets.join(profile, "asset").join(cycles, "model", "left")
    joined = joined.where(F.col("last_smh").isNotNull() | F.col("last_fuel").isNotNull())

    def cycles_of(last: str, rate: str, length: str) -> Column:
        ok = _usable(F.col(last), F.col(rate)) & (F.col(length) > 0)
        return F.when(ok, trunc_toward_zero(F.col(last) / F.col(length))).cast("long")

    return joined.select(
        "asset",
        cycles_of("last_smh", "smh_by_day", "cycle_smh").alias("n_smh"),
        cycles_of("last_fuel", "fuel_by_day", "cycle_fuel").alias("n_fuel"),
    )


def service_readings(joined: DataFrame) -> tuple[Column, Column]:
    """Hour-meter and fuel readings of service records joined with their engine's usage.

    A reading that is missing or 0 is estimated from the record's date.
    """
    days = (F.unix_seconds(F.col("last_ts")) - F.unix_seconds(F.col("service_date").cast("timestamp"))) / F.lit(86400.0)

    def reading(recorded: str, last: str, rate: str) -> Column:
        estimate = F.col("service_date").isNotNull() & (F.col(recorded).isNull() | (F.col(recorded) == 0))
        return F.when(estimate, F.col(last) - days * F.col(rate)).otherwise(F.col(recorded))

    return reading("run_hours", "last_smh", "smh_by_day"), reading("total_fuel", "last_fuel", "fuel_by_day")


def backfill_service_reading(service: DataFrame, profile: DataFrame) -> DataFrame:
    """Counter readings at the last service; estimated from its date when not recorded."""
    joined = service.join(profile, "asset", "left")
    hours, fuel = service_readings(joined)
    return joined.select("asset", hours.alias("m_smh"), fuel.alias("m_fuel"))


def services_overdue(plan_rows: DataFrame, service_records: DataFrame, profile: DataFrame) -> DataFrame:
    """Planned services whose interval has run out since they were last done, by hours or by litres.

    Of several records of a service, the greatest reading counts; a service
    without any is due after its first interval.
    """
    records = service_records.withColumnRenamed("serial", "asset").join(profile, "asset")
    hours, fuel = service_readings(records)
    done = records.groupBy("asset", "service_name").agg(F.max(hours).alias("done_smh"), F.max(fuel).alias("done_fuel"))

    def over(last: str, done_at: str, target: str) -> Column:
        beyond = F.col(last) - F.coalesce(F.col(done_at), F.lit(0.0)) - F.col(target)
        return F.when(beyond > 0, beyond)

    planned = plan_rows.join(done, ["asset", "service_name"], "left").join(profile, "asset")
    return planned.select(
        "asset", "service_name", "done_smh", over("last_smh", "done_smh", "target_smh").alias("overdue_hours"),
        "done_fuel", over("last_fuel", "done_fuel", "target_fuel").alias("overdue_litres"),
    ).where(F.col("overdue_hours").isNotNull() | F.col("overdue_litres").isNotNull())


def service_offset(
    cycles_done: DataFrame,
    backfilled: DataFrame,
    service: DataFrame,
    plan_rows: DataFrame,
    cycles: DataFrame,
    offset_mode: str = "reference",
) -> DataFrame:
    """How far the last service shifts each asset's position in its cycle.

    ``offset_mode='reference'`` subtracts ``m * n`` as the maintenance sheets
    do; ``'cycle'`` subtracts ``L * n``.  Both agree before the first full
    cycle.  Assets without a service record get 0.
    """
    if offset_mode not in ("reference", "cycle"):
        raise ValueError("offset_mode must be 'reference' or 'cycle'")
    models = plan_rows.select("asset", "model").distinct()
    joined = (
        cycles_done.join(backfilled, "asset", "left")
        .join(service.select("asset", "ts_smh", "ts_fuel", F.lit(True).alias("_has_service")), "asset", "left")
        .join(models, "asset", "left")
        .join(cycles, "model", "left")
    )

    def shift(m: str, n: str, target: str, length: str) -> Column:
        step = F.col(m) if offset_mode == "reference" else F.col(length)
        value = F.col(m) - step * F.col(n) - F.col(target)
        return F.when(F.col("_has_service").isNull(), F.lit(0.0)).otherwise(value)

    return joined.select(
        "asset",
        shift("m_smh", "n_smh", "ts_smh", "cycle_smh").alias("shift_smh"),
        shift("m_fuel", "n_fuel", "ts_fuel", "cycle_fuel").alias("shift_fuel"),
    )


def due_dates(
    plan_rows: DataFrame,
    profile: DataFrame,
    cycles: DataFrame,
    cycles_done: DataFrame,
    offsets: DataFrame,
    fractional_days: bool = False,
) -> DataFrame:
    """Per asset_plan row: days left and due date by hours and by fuel, before clamping."""
    joined = (
        plan_rows.join(profile, "asset", "left")
        .join(cycles, "model", "left")
        .join(cycles_done, "asset", "left")
        .join(offsets, "asset", "left")
    )

    def side(last: str, rate: str, length: str, n: str, shift: str, target: str, tag: str) -> list[Column]:
        T = F.col(target)
        c = F.col(last) - F.col(length) * F.col(n) - F.col(shift)
        left = F.abs(c - T * trunc_toward_zero(c / T) - T)
        ok = T.isNotNull() & (T != 0) & F.col(rate).isNotNull() & (F.col(rate) != 0)
        left = F.when(ok, left)
        days = left / F.col(rate)
        day = F.to_date(F.col("last_ts"))
        in_range = days.between(F.datediff(F.lit(FIRST_DATE).cast("date"), day), F.datediff(F.lit(LAST_DATE).cast("date"), day))
        if fractional_days:
            due = F.to_date(F.col("last_ts") + F.make_dt_interval(secs=F.when(in_range, days * F.lit(86400.0))))
        else:
            due = F.date_add(F.to_date(F.col("last_ts")), F.when(in_range, trunc_toward_zero(days)).cast("int"))
        return [left.alias(f"left_{tag}"), days.alias(f"days_{tag}"), F.when(in_range, due).alias(f"due_{tag}")]

    return joined.select(
        "asset",
        "service_name",
        "service_type",
        "target_smh",
        "target_fuel",
        "last_ts",
        "smh_by_day",
        "fuel_by_day",
        *side("last_smh", "smh_by_day", "cycle_smh", "n_smh", "shift_smh", "target_smh", "smh"),
        *side("last_fuel", "fuel_by_day", "cycle_fuel", "n_fuel", "shift_fuel", "target_fuel", "fuel"),
    )


def clamp(due: Column, as_of: dt.date, limit_days: int = CLAMP_DAYS) -> Column:
    """Null a date more than ``limit_days`` before or after ``as_of``; the limits stay."""
    lo = F.date_sub(F.lit(as_of), limit_days)
    hi = F.date_add(F.lit(as_of), limit_days)
    return F.when(due.between(lo, hi), due)


def services_due_within(forecast: DataFrame, as_of: dt.date, horizon_days: int = 30) -> DataFrame:
    """Services due by either counter within [as_of, as_of + horizon_days]."""
    start = F.lit(as_of)
    end = F.date_add(F.lit(as_of), int(horizon_days))
    smh_in = F.when(F.col("due_smh").between(start, end), F.col("due_smh"))
    fuel_in = F.when(F.col("due_fuel").between(start, end), F.col("due_fuel"))
    picked = forecast.select("asset", "service_name", smh_in.alias("s"), fuel_in.alias("f")).where(
        F.col("s").isNotNull() | F.col("f").isNotNull()
    )
    use_smh = F.col("s").isNotNull() & (F.col("f").isNull() | (F.col("s") <= F.col("f")))
    first_due = F.when(use_smh, F.col("s")).otherwise(F.col("f"))
    return picked.select(
        "asset",
        "service_name",
        first_due.alias("first_due"),
        F.when(use_smh, F.lit("smh")).otherwise(F.lit("fuel")).alias("basis"),
        F.datediff(first_due, start).cast("int").alias("days_to_due"),
    )


def schedule_projection(due: DataFrame, as_of: dt.date, horizon_days: int = 365) -> DataFrame:
    """Every occurrence of each service on the hours basis up to the horizon.

    Days are compared as numbers before they become dates, so a service that
    is due beyond the calendar is left out instead of failing.  Engines that
    stand still have no interval: divisions by their usage give null, as Spark
    may evaluate them before it drops their rows.
    """
    room = F.datediff(F.date_add(F.lit(as_of), int(horizon_days)), F.to_date("last_ts")).cast("double")
    first_day = F.datediff(F.lit(FIRST_DATE).cast("date"), F.to_date("last_ts"))
    rows = due.select(
        "asset", "service_name", F.to_date("last_ts").alias("last_day"), "days_smh",
        F.try_divide("target_smh", "smh_by_day").alias("interval"), room.alias("room"), first_day.alias("first"),
    ).where(trunc_toward_zero(F.col("days_smh")).between(F.col("first"), F.col("room")))
    # A day is counted once it is full, so an occurrence less than a day past the horizon still falls on it.
    more = F.greatest(F.ceil(F.try_divide(F.col("room") + 1 - F.col("days_smh"), "interval")), F.lit(1)).cast("int")
    dated = rows.withColumn("occurrence", F.explode(F.sequence(F.lit(1), more)))
    days = trunc_toward_zero(F.col("days_smh") + (F.col("occurrence") - 1) * F.col("interval"))
    dated = dated.withColumn("days", days).where(F.col("days") <= F.col("room"))
    return dated.select("asset", "service_name", "occurrence", F.date_add("last_day", F.col("days").cast("int")).alias("due_date"))
