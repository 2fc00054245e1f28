"""Trend statistics: per-load-band baselines, monthly statistics and drift.

Statistics are aggregated in wide form - one grouping over the history with
the twelve signals side by side - and only the aggregated rows are stacked
into the long (parameter, value) shape.  The history itself is never
multiplied by the number of signals before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.bands import band_label, band_lower
from fleetlake.functions.calendar import month_start
from fleetlake.schema import TREND_PARAMETERS

STAT_FIELDS = ("mean", "median", "std", "n", "total")
# The share of a group's values on either side of its median among which the exact median is sought.
MEDIAN_MARGIN = 0.001


def with_trend_keys(history: DataFrame, band_width: float = 10.0) -> DataFrame:
    """Add ``month`` and ``load_band`` to history rows."""
    return history.withColumns(
        {"month": month_start(F.col("ts")), "load_band": band_label(F.col("load"), band_width)}
    )


def load_bands(history: DataFrame, band_width: float = 10.0) -> DataFrame:
    """Each distinct load value with its band edge and label."""
    loads = history.select("load").distinct()
    return loads.select(
        "load",
        F.when(F.col("load").isNotNull(), band_lower(F.col("load"), band_width)).alias("band_lower"),
        band_label(F.col("load"), band_width).alias("load_band"),
    )


def stack_parameters(history: DataFrame, parameters=TREND_PARAMETERS) -> DataFrame:
    """One row per history row and trend signal, null values kept."""
    keyed = with_trend_keys(history)
    return keyed.unpivot(
        ["asset", "ts", "month", "load_band"], list(parameters), "parameter", "value"
    ).select("asset", "ts", "month", "load_band", "parameter", F.col("value").cast("double"))


def _stats(c: str) -> Column:
    value = F.col(c)
    return F.struct(
        F.lit(c).alias("parameter"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.count(value).alias("n"),
        F.sum(value).alias("total"),
        F.percentile_approx(value, [0.5 - MEDIAN_MARGIN, 0.5 + MEDIAN_MARGIN], round(10 / MEDIAN_MARGIN)).alias("around"),
    ).alias(f"s_{c}")


def _median_within(c: str) -> Column:
    """The median of a signal whose values are first moved to the nearest end of the range around it."""
    around = F.col(f"s_{c}.around")
    return F.median(F.when(F.col(c).isNotNull(), F.greatest(F.least(F.col(c), around[1]), around[0]))).alias(f"m_{c}")


def band_statistics(history: DataFrame, keys: list[str], parameters=TREND_PARAMETERS) -> DataFrame:
    """Mean, exact median, sample std, count and sum per key, band and signal.

    ``keys`` is ``["asset"]`` for the baseline or ``["asset", "month"]`` for
    monthly statistics.  Groups whose values are all null stay, with n 0.

    Medians take two passes.  The first one finds, with a sketch of fixed
    size, a narrow range that holds each median.  The second one moves all
    values outside the range to its ends, which leaves the median where it
    is, and takes the exact median of what is left: at most one value in
    500 is counted apart, however many different readings a busy engine has.

    The rows of an engine and month are brought together first.  Otherwise
    every task would hold and send sketches of nearly all groups, which are
    larger than the few rows that it has of each.
    """
    keys = [*keys, "load_band"]
    keyed = with_trend_keys(history).select("asset", "month", "load_band", *parameters).repartition("asset", "month")
    wide = keyed.groupBy(*keys).agg(*[_stats(c) for c in parameters])
    first = wide.select(*(F.col(k).alias(f"of_{k}") for k in keys), *(f"s_{c}" for c in parameters))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys))
    # Within a group all first-pass figures are equal, so any of them stands for the group.
    both = keyed.select(*keys, *parameters).join(first, same).groupBy(*keys).agg(
        *(F.first(f"s_{c}").alias(f"s_{c}") for c in parameters), *(_median_within(c) for c in parameters)
    )
    signals = F.array(*(F.col(f"s_{c}").withField("median", F.col(f"m_{c}")).dropFields("around") for c in parameters))
    stacked = both.select(*keys, F.explode(signals).alias("s")).select(*keys, "s.*")
    return stacked.select("asset", "parameter", *[k for k in keys if k != "asset"], *STAT_FIELDS)


def signal_means(history: DataFrame, keys: list[str], parameters=TREND_PARAMETERS) -> DataFrame:
    """Mean and count of every signal per key: ``weighted_means`` of all bands, from sums and counts alone."""
    rows = history.withColumn("month", month_start(F.col("ts")))
    wide = rows.groupBy(*keys).agg(*(F.struct(F.lit(c).alias("parameter"), F.avg(c).alias("wmean"), F.count(c).alias("n")).alias(f"s_{c}") for c in parameters))
    stacked = wide.select(*keys, F.explode(F.array(*(f"s_{c}" for c in parameters))).alias("s"))
    return stacked.select("asset", "s.parameter", *(k for k in keys if k != "asset"), "s.wmean", "s.n")


def band_means(history: DataFrame, parameters=TREND_PARAMETERS) -> DataFrame:
    """Mean and count per engine, signal and load band: ``band_statistics`` without median and spread."""
    wide = history.groupBy("asset", band_label(F.col("load"), 10.0).alias("load_band")).agg(
        *(F.struct(F.lit(c).alias("parameter"), F.avg(c).alias("mean"), F.count(c).alias("n")).alias(f"s_{c}") for c in parameters)
    )
    return wide.select("asset", "load_band", F.explode(F.array(*(f"s_{c}" for c in parameters))).alias("s")).select("asset", "load_band", "s.*")


def weighted_means(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Count-weighted mean of band means per key and parameter; null without values."""
    return stats.groupBy(*keys).agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("wmean"), F.sum("n").cast("long").alias("n")
    ).withColumn("wmean", F.when(F.col("n") > 0, F.col("wmean")))


def drift_status(monthly: Column, baseline: Column, tolerance: float = 0.10) -> Column:
    """'above', 'below' or 'within' the signed baseline limits; 'no_data' without a month mean."""
    upper = baseline * F.lit(1.0 + tolerance)
    lower = baseline * F.lit(1.0 - tolerance)
    return (
        F.when(monthly.isNull(), F.lit("no_data"))
        .when(monthly > upper, F.lit("above"))
        .when(monthly < lower, F.lit("below"))
        .otherwise(F.lit("within"))
    )


def monthly_vs_baseline(monthly_means: DataFrame, baseline_means: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """The comments table: each month's mean against the engine's baseline mean."""
    base = baseline_means.select("asset", "parameter", F.col("wmean").alias("baseline_mean"))
    return (
        monthly_means.select("asset", "parameter", "month", F.col("wmean").alias("monthly_mean"))
        .join(base, ["asset", "parameter"], "left")
        .select(
            "month",
            "asset",
            "parameter",
            "baseline_mean",
            "monthly_mean",
            drift_status(F.col("monthly_mean"), F.col("baseline_mean"), tolerance).alias("status"),
        )
    )


def approx_band_quantiles(history: DataFrame, accuracy: int = 10_000, parameters=TREND_PARAMETERS) -> DataFrame:
    """5th, 50th and 95th percentiles per (asset, parameter, load band), bounded rank error.

    ``percentile_approx`` keeps a fixed-size sketch per group, so a group of
    any size fits in memory; ``accuracy`` 10,000 bounds the rank error at
    0.01 % of the group.
    """
    keyed = with_trend_keys(history)

    def q(c):
        return F.struct(
            F.lit(c).alias("parameter"),
            F.percentile_approx(F.col(c), [0.05, 0.5, 0.95], accuracy).alias("q"),
            F.count(F.col(c)).alias("n"),
        ).alias(f"q_{c}")

    wide = keyed.groupBy("asset", "load_band").agg(*[q(c) for c in parameters])
    stacked = wide.select("asset", "load_band", F.explode(F.array(*[F.col(f"q_{c}") for c in parameters])).alias("s"))
    return stacked.select(
        "asset",
        F.col("s.parameter").alias("parameter"),
        "load_band",
        F.col("s.q")[0].alias("p05"),
        F.col("s.q")[1].alias("p50"),
        F.col("s.q")[2].alias("p95"),
        F.col("s.n").cast("long").alias("n"),
    )


def drift_anomalies(
    history: DataFrame, parameters=TREND_PARAMETERS, threshold: float = 4.0, min_samples: int = 10
) -> DataFrame:
    """Score each sample against its engine's normal behaviour in the same load band.

    Per (asset, load band) the mean and standard deviation of every signal
    are learnt from the history; a sample's score is the largest absolute
    z-score over its signals (signals with fewer than ``min_samples`` values
    or no spread are ignored).  Samples scoring above ``threshold`` are
    flagged, and ``top_parameter`` names the signal that departs most.
    """
    keyed = with_trend_keys(history).where(F.col("ts").isNotNull())
    profile = keyed.groupBy("asset", "load_band").agg(
        *[F.avg(c).alias(f"mu_{c}") for c in parameters],
        *[F.stddev_samp(c).alias(f"sd_{c}") for c in parameters],
        *[F.count(c).alias(f"n_{c}") for c in parameters],
    )
    joined = keyed.join(
        profile, (keyed.asset == profile.asset) & keyed.load_band.eqNullSafe(profile.load_band)
    ).select(keyed["*"], *[profile[f"{p}_{c}"] for p in ("mu", "sd", "n") for c in parameters])
    zs = [
        F.struct(
            F.when(
                (F.col(f"n_{c}") >= min_samples) & (F.col(f"sd_{c}") > 0),
                F.abs(F.col(c) - F.col(f"mu_{c}")) / F.col(f"sd_{c}"),
            ).alias("z"),
            F.lit(c).alias("parameter"),
        )
        for c in parameters
    ]
    scored = joined.select(
        "asset", "ts", "load_band", F.filter(F.array(*zs), lambda s: s["z"].isNotNull()).alias("zs")
    ).select(
        "asset",
        "ts",
        "load_band",
        F.array_max("zs").alias("top"),
        F.size("zs").alias("n_signals"),
    )
    return scored.select(
        "asset",
        "ts",
        "load_band",
        F.col("top.z").alias("score"),
        F.col("top.parameter").alias("top_parameter"),
        F.col("n_signals").cast("int"),
        F.coalesce(F.col("top.z") > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )


def load_profile(history: DataFrame) -> DataFrame:
    """Samples per (asset, month, load band) and their share of the month."""
    keyed = with_trend_keys(history).where(F.col("ts").isNotNull())
    counts = keyed.groupBy("asset", "month", "load_band").agg(F.count(F.lit(1)).alias("n_samples"))
    month = Window.partitionBy("asset", "month")
    return counts.withColumn("share", F.col("n_samples") / F.sum("n_samples").over(month))
