"""Trend jobs: per-load statistics and month-by-month drift from the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import maintenance as M
from fleetlake.operators import sequences as SQ
from fleetlake.operators import trends as TR
from fleetlake.operators.peers import peer_benchmark
from fleetlake.operators.voyages import voyages
from fleetlake.plans.telemetry import TelemetryRun, history
from fleetlake.session import scratch_path
from fleetlake.sources.stage import stage
from fleetlake.sources.tables import open_tables

BASELINE_COLUMNS = ["asset", "parameter", "load_band", "mean", "median", "std", "n"]
MONTHLY_COLUMNS = ["asset", "parameter", "month", "load_band", "mean", "median", "std", "n"]


class TrendReport:
    """Baseline statistics, monthly statistics and the comments table of one history."""

    def __init__(self, history: DataFrame, tolerance: float = 0.10):
        self.history = history
        self.tolerance = tolerance

    def baseline_stats(self) -> DataFrame:
        return TR.band_statistics(self.history, ["asset"])

    def monthly_stats(self) -> DataFrame:
        return TR.band_statistics(self.history, ["asset", "month"])

    def comments(self, baseline: DataFrame, monthly: DataFrame) -> DataFrame:
        return TR.monthly_vs_baseline(
            TR.weighted_means(monthly, ["asset", "parameter", "month"]),
            TR.weighted_means(baseline, ["asset", "parameter"]),
            self.tolerance,
        )

    def write(self, out_dir: str) -> dict[str, DataFrame]:
        """Write the three tables under ``out_dir`` and return them read back."""
        baseline = stage(self.baseline_stats(), "baseline", f"{out_dir}/baseline_stats")
        monthly = stage(self.monthly_stats(), "monthly", f"{out_dir}/monthly_stats")
        comments = stage(self.comments(baseline, monthly), "comments", f"{out_dir}/comments")
        return {"baseline_stats": baseline, "monthly_stats": monthly, "comments": comments}


def trend_report(spark: SparkSession, data_dir: str, tolerance: float = 0.10, out_dir: str | None = None) -> DataFrame:
    """Drift status per engine, signal and month; writes baseline, monthly and comments tables."""
    tables = TrendReport(history(spark, data_dir), tolerance).write(out_dir or scratch_path(spark, "trends"))
    return tables["comments"]


def load_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct load value of the history with its band."""
    return TR.load_bands(history(spark, data_dir))


def stack_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history in long form: one row per sample and trend signal."""
    return TR.stack_parameters(history(spark, data_dir))


def baseline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline mean, median, std and count per engine, signal and load band."""
    return TrendReport(history(spark, data_dir)).baseline_stats().select(*BASELINE_COLUMNS)


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean, median, std and count per engine, signal and load band."""
    return TrendReport(history(spark, data_dir)).monthly_stats().select(*MONTHLY_COLUMNS)


def weighted_mean_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted monthly mean per engine and signal."""
    return TR.signal_means(history(spark, data_dir), ["asset", "month"])


def weighted_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted baseline mean per engine and signal."""
    return TR.signal_means(history(spark, data_dir), ["asset"])


def _comments(spark: SparkSession, data_dir: str, tolerance: float = 0.10) -> DataFrame:
    rows = history(spark, data_dir)
    return TR.monthly_vs_baseline(TR.signal_means(rows, ["asset", "month"]), TR.signal_means(rows, ["asset"]), tolerance)


def fleet_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engines above, below or within their baseline per month and signal."""
    return _comments(spark, data_dir).groupBy("month", "parameter", "status").agg(F.count(F.lit(1)).alias("n_assets"))


def approx_baseline_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 5th, 50th and 95th percentiles per engine, signal and load band."""
    return TR.approx_band_quantiles(history(spark, data_dir))


def drift_anomaly_detection(spark: SparkSession, data_dir: str, threshold: float = 4.0) -> DataFrame:
    """Samples scored against their engine's per-band normal behaviour, with a flag."""
    return TR.drift_anomalies(history(spark, data_dir), threshold=threshold)


def cylinder_spread_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest exhaust-port spread per cylinder-profile engine and month."""
    from fleetlake.plans.telemetry import cylinder_spread

    rows = cylinder_spread(spark, data_dir).where(F.col("cyl_spread").isNotNull())
    from fleetlake.functions.calendar import month_start

    return rows.groupBy("asset", month_start(F.col("ts")).alias("month")).agg(
        F.avg("cyl_spread").alias("mean_spread"),
        F.max("cyl_spread").alias("max_spread"),
        F.count(F.lit(1)).alias("n"),
    )


def load_profile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each engine's samples per load band and month."""
    return TR.load_profile(history(spark, data_dir))


def running_sessions(spark: SparkSession, data_dir: str, max_gap_minutes: int = 30) -> DataFrame:
    """Running sessions per engine, split at stops and silent gaps."""
    return SQ.sessions(history(spark, data_dir), max_gap_minutes)


def voyage_log(spark: SparkSession, data_dir: str, min_speed: float = 1.0, max_stop_minutes: int = 60) -> DataFrame:
    """Each vessel's voyages with distance sailed and fuel burnt."""
    return voyages(history(spark, data_dir), min_speed, max_stop_minutes)


def fleet_peer_benchmark(spark: SparkSession, data_dir: str, tolerance: float = 0.1) -> DataFrame:
    """Each engine's signals against those of the other engines of its model at the same load."""
    registry = M.registry_dimension(open_tables(spark, data_dir).asset_registry)
    return peer_benchmark(TR.band_means(history(spark, data_dir)), registry, tolerance)


def counter_reset_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-meter segments per engine between counter resets."""
    return SQ.counter_segments(history(spark, data_dir))


def data_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples, first and last time and longest gap per engine and day."""
    return SQ.daily_coverage(history(spark, data_dir))


def history_slice(spark: SparkSession, data_dir: str, assets=None, from_ts=None, to_ts=None) -> DataFrame:
    """History rows of the chosen engines in [from_ts, to_ts).

    Without ``assets`` it takes every engine of the registry, and a bound
    that is not given does not apply.  The asset filter is a semi-join with
    the chosen set.
    """
    h = history(spark, data_dir)
    if assets is None:
        chosen = TelemetryRun(spark, data_dir).tables.asset_registry.select(F.col("serial").alias("asset")).distinct()
    else:
        chosen = spark.createDataFrame([(a,) for a in assets], "asset string")
    h = h.where(F.col("ts").isNotNull())
    if from_ts is not None:
        h = h.where(F.col("ts") >= F.lit(from_ts).cast("timestamp"))
    if to_ts is not None:
        h = h.where(F.col("ts") < F.lit(to_ts).cast("timestamp"))
    return h.join(chosen, "asset", "left_semi")
