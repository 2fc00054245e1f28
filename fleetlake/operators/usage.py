"""Counter-based usage: daily ranges, medians, latest readings and fits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.calendar import month_start

# Origin of the time axis of the hour-meter fits: the first delivery week.
FIT_ORIGIN = "2023-01-02 00:00:00"


RANGES = ("low_smh", "high_smh", "low_fuel", "high_fuel", "last_ts")


def counter_ranges(rows: DataFrame, *more: str) -> DataFrame:
    """Per engine, day (null for undated rows) and ``more``: each counter's smallest and greatest reading, and the last time.

    The ranges hold all that usage figures need of a history, in a row a day.
    """
    return rows.groupBy("asset", F.to_date("ts").alias("day"), *more).agg(
        F.min("smh").alias("low_smh"), F.max("smh").alias("high_smh"),
        F.min("total_fuel").alias("low_fuel"), F.max("total_fuel").alias("high_fuel"), F.max("ts").alias("last_ts"),
    )


def join_ranges(ranges: DataFrame) -> DataFrame:
    """One row per engine and day out of several partial ones."""
    return ranges.groupBy("asset", "day").agg(*((F.min if name.startswith("low") else F.max)(name).alias(name) for name in RANGES))


def daily_usage(ranges: DataFrame) -> DataFrame:
    """Per (asset, day): each cumulative counter's range over the day."""
    return ranges.where(F.col("day").isNotNull()).select(
        "asset", "day", (F.col("high_smh") - F.col("low_smh")).alias("smh_delta"), (F.col("high_fuel") - F.col("low_fuel")).alias("fuel_delta")
    )


def daily_counter_delta(history: DataFrame) -> DataFrame:
    """Per (asset, day): each cumulative counter's range over the day."""
    return daily_usage(counter_ranges(history))


def median_daily_usage(daily: DataFrame) -> DataFrame:
    """Exact median of the daily ranges per asset (days without rows do not count)."""
    return daily.groupBy("asset").agg(
        F.median("smh_delta").alias("smh_by_day"), F.median("fuel_delta").alias("fuel_by_day")
    )


def approx_daily_usage_median(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median daily ranges from a fixed-size sketch: rank error at most 1/accuracy."""
    return daily.groupBy("asset").agg(
        F.percentile_approx("smh_delta", 0.5, accuracy).alias("smh_by_day"),
        F.percentile_approx("fuel_delta", 0.5, accuracy).alias("fuel_by_day"),
    )


def latest_readings(ranges: DataFrame) -> DataFrame:
    """Independent maxima of smh, total_fuel and ts per asset."""
    return ranges.groupBy("asset").agg(
        F.max("high_smh").alias("last_smh"), F.max("high_fuel").alias("last_fuel"), F.max("last_ts").alias("last_ts")
    )


def latest_counters(history: DataFrame) -> DataFrame:
    """Independent maxima of smh, total_fuel and ts per asset."""
    return latest_readings(counter_ranges(history))


def usage_profile(ranges: DataFrame) -> DataFrame:
    """Latest counters with the median daily usage of each asset."""
    return latest_readings(ranges).join(median_daily_usage(daily_usage(ranges)), "asset", "left").select(
        "asset", "last_smh", "last_fuel", "last_ts", "smh_by_day", "fuel_by_day"
    )


def fuel_per_run_hour(daily: DataFrame) -> DataFrame:
    """Litres per hour run per asset and month, from days with both ranges."""
    both = daily.where(F.col("smh_delta").isNotNull() & F.col("fuel_delta").isNotNull())
    monthly = both.groupBy("asset", month_start(F.col("day")).alias("month")).agg(
        F.sum("smh_delta").alias("hours"), F.sum("fuel_delta").alias("litres")
    )
    return monthly.withColumn("litres_per_hour", F.when(F.col("hours") != 0, F.col("litres") / F.col("hours")))


def fleet_usage_monthly(daily: DataFrame, registry_dim: DataFrame) -> DataFrame:
    """Hours and litres per model and month, with the number of reporting assets."""
    models = registry_dim.select(F.col("serial").alias("asset"), "model")
    with_model = daily.join(models, "asset", "left")
    reporting = F.when(F.col("smh_delta").isNotNull() | F.col("fuel_delta").isNotNull(), F.col("asset"))
    return with_model.groupBy("model", month_start(F.col("day")).alias("month")).agg(
        F.count_distinct(reporting).alias("assets"),
        F.sum("smh_delta").alias("hours"),
        F.sum("fuel_delta").alias("litres"),
    )


def usage_rate_fit(history: DataFrame) -> DataFrame:
    """Least-squares line smh = a + b * t per asset, t in days since the fit origin."""
    rows = history.where(F.col("ts").isNotNull() & F.col("smh").isNotNull())
    t = (F.unix_seconds(F.col("ts")) - F.unix_seconds(F.lit(FIT_ORIGIN).cast("timestamp"))) / F.lit(86400.0)
    points = rows.select("asset", t.alias("t"), F.col("smh").alias("y"))
    fit = points.groupBy("asset").agg(
        F.regr_slope("y", "t").alias("slope_per_day"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.regr_r2("y", "t").alias("_r2"),
        F.var_pop("y").alias("_vy"),
        F.count_distinct("t").alias("_nt"),
        F.count(F.lit(1)).alias("n_points"),
    )
    return fit.where(F.col("_nt") >= 2).select(
        "asset",
        "slope_per_day",
        "intercept",
        F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2"),
        F.col("n_points").cast("long"),
    )
