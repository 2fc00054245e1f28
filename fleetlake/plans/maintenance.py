"""Maintenance jobs: usage rates and service due dates per engine."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import maintenance as M
from fleetlake.operators import usage as U
from fleetlake.plans.telemetry import history
from fleetlake.session import scratch_path
from fleetlake.sources.stage import stage
from fleetlake.sources.tables import open_tables

DEFAULT_AS_OF = dt.date(2024, 7, 1)


# Reference statements for DuckDB over the input tables, registered as views
# under their table names; the tests compare the dimension jobs with them.
SCAN_DIMENSIONS_SQL = """
SELECT serial, model, row_no, n_rows
FROM (
  SELECT serial, model, row_no, count(*) OVER (PARTITION BY serial) AS n_rows,
         row_number() OVER (PARTITION BY serial ORDER BY row_no) AS pick
  FROM asset_registry
)
WHERE pick = 1
"""

PLAN_CYCLE_LENGTH_SQL = """
WITH first_rows AS (
  SELECT model, target_smh, target_fuel,
         row_number() OVER (PARTITION BY model, service_name ORDER BY plan_row) AS pick
  FROM service_plan
)
SELECT model, max(target_smh) AS cycle_smh, max(target_fuel) AS cycle_fuel
FROM first_rows
WHERE pick = 1
GROUP BY model
"""


def _as_date(value) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


class Forecast:
    """The forecast chain over the counter ranges of a history; every step is a named DataFrame."""

    def __init__(self, ranges: DataFrame, tables, offset_mode: str = "reference", fractional_days: bool = False):
        self.ranges = ranges
        self.tables = tables
        self.offset_mode = offset_mode
        self.fractional_days = fractional_days

    @cached_property
    def registry(self) -> DataFrame:
        return M.registry_dimension(self.tables.asset_registry)

    @cached_property
    def plan(self) -> DataFrame:
        return M.plan_dimension(self.tables.service_plan)

    @cached_property
    def cycles(self) -> DataFrame:
        return M.plan_cycle_length(self.tables.service_plan)

    @cached_property
    def profile(self) -> DataFrame:
        """Latest counters with median daily usage, staged: every later step joins it."""
        return stage(U.usage_profile(self.ranges), "usage-profile")

    @cached_property
    def plan_rows(self) -> DataFrame:
        return M.asset_plan(self.profile, self.registry, self.plan)

    @cached_property
    def service(self) -> DataFrame:
        return M.last_service(self.tables.service_records, self.plan_rows)

    @cached_property
    def cycles_done(self) -> DataFrame:
        return M.completed_cycles(self.profile, self.plan_rows, self.cycles)

    @cached_property
    def backfilled(self) -> DataFrame:
        return M.backfill_service_reading(self.service, self.profile)

    @cached_property
    def offsets(self) -> DataFrame:
        return M.service_offset(
            self.cycles_done, self.backfilled, self.service, self.plan_rows, self.cycles, self.offset_mode
        )

    @cached_property
    def due(self) -> DataFrame:
        return M.due_dates(self.plan_rows, self.profile, self.cycles, self.cycles_done, self.offsets, self.fractional_days)

    def forecast(self, as_of=None) -> DataFrame:
        as_of = _as_date(as_of)
        return self.due.select(
            "asset",
            "service_name",
            "service_type",
            M.clamp(F.col("due_smh"), as_of).alias("due_smh"),
            M.clamp(F.col("due_fuel"), as_of).alias("due_fuel"),
            "smh_by_day",
            "fuel_by_day",
        )

    def logged_forecast(self, as_of=None) -> DataFrame:
        """The forecast without engines that never logged a counter."""
        return self.forecast(as_of).join(self.cycles_done.select("asset"), "asset", "left_semi")

    def skipped(self) -> DataFrame:
        """Registered engines left out of the forecast: without data or without a plan."""
        hist_assets = self.profile.select("asset")
        registered = self.registry.select(F.col("serial").alias("asset"), "model")
        no_data = registered.join(hist_assets, "asset", "left_anti").select(
            "asset", F.lit("no_data").alias("reason"), F.lit(1).cast("long").alias("n")
        )
        planned_models = self.plan.select("model").distinct()
        with_data = registered.join(hist_assets, "asset", "left_semi")
        no_plan = with_data.join(planned_models, "model", "left_anti").select(
            "asset", F.lit("no_plan").alias("reason"), F.lit(1).cast("long").alias("n")
        )
        return no_data.unionByName(no_plan)


def _forecast(spark, data_dir, **kw) -> Forecast:
    return Forecast(U.counter_ranges(history(spark, data_dir)), open_tables(spark, data_dir), **kw)


def maintenance_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    offset_mode: str = "reference",
    fractional_days: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Due dates by hours and by fuel per engine and planned service.

    Writes the maintenance table and the skipped-assets report under
    ``out_dir``.
    """
    f = _forecast(spark, data_dir, offset_mode=offset_mode, fractional_days=fractional_days)
    out_dir = out_dir or scratch_path(spark, "maintenance")
    f.skipped().write.mode("overwrite").parquet(f"{out_dir}/skipped_assets")
    return stage(f.logged_forecast(as_of), "maintenance", f"{out_dir}/maintenance")


def daily_counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours run and fuel burnt per engine and day."""
    return U.daily_counter_delta(history(spark, data_dir))


def median_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median daily hours and fuel per engine."""
    return U.median_daily_usage(U.daily_counter_delta(history(spark, data_dir)))


def approx_daily_usage_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median daily hours and fuel per engine."""
    return U.approx_daily_usage_median(U.daily_counter_delta(history(spark, data_dir)))


def latest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest hour-meter and fuel readings and last sample time per engine."""
    return U.latest_counters(history(spark, data_dir))


def usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest counters with median daily usage per engine."""
    return U.usage_profile(U.counter_ranges(history(spark, data_dir)))


def fuel_per_run_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres burnt per hour run per engine and month."""
    return U.fuel_per_run_hour(U.daily_counter_delta(history(spark, data_dir)))


def fleet_usage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and litres per model and month across the registered fleet."""
    tables = open_tables(spark, data_dir)
    return U.fleet_usage_monthly(U.daily_counter_delta(history(spark, data_dir)), M.registry_dimension(tables.asset_registry))


def usage_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares hour-meter rate per engine."""
    return U.usage_rate_fit(history(spark, data_dir))


def scan_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry as a dimension: one model per serial, first listed row winning."""
    return M.registry_dimension(open_tables(spark, data_dir).asset_registry)


def distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engines in the history with model, first and last sample and row count."""
    h = history(spark, data_dir)
    dim = M.registry_dimension(open_tables(spark, data_dir).asset_registry).select(F.col("serial").alias("asset"), "model")
    stats = h.groupBy("asset").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_rows")
    )
    return stats.join(dim, "asset", "left").select("asset", "model", "first_ts", "last_ts", "n_rows")


def asset_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned services of each registered engine with history."""
    return _forecast(spark, data_dir).plan_rows


def plan_cycle_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest hours and fuel interval of each model's plan."""
    return M.plan_cycle_length(open_tables(spark, data_dir).service_plan)


def last_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listed service record of each planned engine, with its plan targets."""
    return _forecast(spark, data_dir).service


def completed_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed maintenance cycles by hours and by fuel."""
    return _forecast(spark, data_dir).cycles_done


def backfill_service_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter readings at the last service, estimated from its date when missing."""
    return _forecast(spark, data_dir).backfilled


def service_offset(spark: SparkSession, data_dir: str, offset_mode: str = "reference") -> DataFrame:
    """Shift of each engine's cycle position caused by its last service."""
    return _forecast(spark, data_dir, offset_mode=offset_mode).offsets


def due_by_hours(spark: SparkSession, data_dir: str, fractional_days: bool = False) -> DataFrame:
    """Days left and due date by run hours per engine and service, before clamping."""
    due = _forecast(spark, data_dir, fractional_days=fractional_days).due
    return due.select("asset", "service_name", "left_smh", "days_smh", "due_smh")


def due_by_fuel(spark: SparkSession, data_dir: str, fractional_days: bool = False) -> DataFrame:
    """Days left and due date by fuel burnt per engine and service, before clamping."""
    due = _forecast(spark, data_dir, fractional_days=fractional_days).due
    return due.select("asset", "service_name", "left_fuel", "days_fuel", "due_fuel")


def clamp_due_dates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Due dates with those absurdly far from ``as_of`` blanked."""
    return _forecast(spark, data_dir).forecast(as_of).select("asset", "service_name", "due_smh", "due_fuel")


def services_due_within_horizon(spark: SparkSession, data_dir: str, as_of=None, horizon_days: int = 30) -> DataFrame:
    """Services falling due within the next ``horizon_days`` by either counter."""
    as_of = _as_date(as_of)
    return M.services_due_within(_forecast(spark, data_dir).forecast(as_of), as_of, horizon_days)


def service_schedule_projection(spark: SparkSession, data_dir: str, as_of=None, horizon_days: int = 365) -> DataFrame:
    """Every occurrence of each planned service up to the horizon, hours basis."""
    return M.schedule_projection(_forecast(spark, data_dir).due, _as_date(as_of), horizon_days)


def service_overdue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned services that an engine's counters have passed since they were last done."""
    forecast = _forecast(spark, data_dir)
    return M.services_overdue(forecast.plan_rows, forecast.tables.service_records, forecast.profile)
