"""CSV export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.usage import counter_ranges
from fleetlake.plans.events import build_events
from fleetlake.plans.maintenance import Forecast
from fleetlake.plans.telemetry import history
from fleetlake.plans.trends import BASELINE_COLUMNS, MONTHLY_COLUMNS, TrendReport
from fleetlake.session import scratch_path
from fleetlake.sources import export as X
from fleetlake.sources.tables import open_tables


def history_csv_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the history as a CSV folder; return each row's position and time text."""
    return X.export_history(history(spark, data_dir), out_path or scratch_path(spark, "history-csv"))


def events_csv_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the events as a CSV folder; return each event's position."""
    return X.export_events(build_events(open_tables(spark, data_dir)), out_path or scratch_path(spark, "events-csv"))


def maintenance_csv_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the maintenance forecast as a CSV folder; return each row's position."""
    forecast = Forecast(counter_ranges(history(spark, data_dir)), open_tables(spark, data_dir)).logged_forecast()
    return X.export_maintenance(forecast, out_path or scratch_path(spark, "maintenance-csv"))


def trend_report_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write baseline, monthly and comments tables as CSV folders; return the comments' positions."""
    report = TrendReport(history(spark, data_dir))
    tables = report.write(scratch_path(spark, "trends"))
    return X.export_trend_tables(
        tables["baseline_stats"].select(*BASELINE_COLUMNS),
        tables["monthly_stats"].select(*MONTHLY_COLUMNS),
        tables["comments"],
        out_dir or scratch_path(spark, "trends-csv"),
    )
