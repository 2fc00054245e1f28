"""Trend statistics: band statistics, weighted means and drift status."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from fleetlake.operators import trends as TR
from fleetlake.schema import SIGNALS


def _history(spark, rows):
    """History rows (asset, ts, load, coolant_temp); other signals null."""
    full = []
    for asset, ts, load, coolant in rows:
        values = {c: None for c in SIGNALS}
        values.update(load=load, coolant_temp=coolant)
        full.append((asset, ts, *[values[c] for c in SIGNALS], None, None))
    schema = "asset string, ts timestamp, " + ", ".join(f"{c} double" for c in SIGNALS) + ", exh_diff double, cyl_spread double"
    return spark.createDataFrame(full, schema)


def test_band_statistics_match_python(spark):
    jan, feb = dt.datetime(2024, 1, 10), dt.datetime(2024, 2, 10)
    rows = [
        ("A", jan, 12.0, 80.0),
        ("A", jan + dt.timedelta(seconds=1), 15.0, 84.0),
        ("A", jan + dt.timedelta(seconds=2), 19.9, 90.0),
        ("A", feb, 55.0, 70.0),
        ("A", feb + dt.timedelta(seconds=1), 55.0, None),  # odd row: a null value still counts its band
        ("B", jan, None, 60.0),  # odd row: null load forms its own band
    ]
    stats = TR.band_statistics(_history(spark, rows), ["asset"], ["coolant_temp"])
    got = {(r["asset"], r["load_band"]): r for r in stats.collect()}
    a10 = got[("A", "10.0-20.0")]
    assert a10["n"] == 3 and abs(a10["mean"] - statistics.mean([80, 84, 90])) < 1e-9
    assert a10["median"] == 84.0 and abs(a10["std"] - statistics.stdev([80, 84, 90])) < 1e-9
    assert got[("A", "50.0-60.0")]["n"] == 1
    assert got[("B", None)]["mean"] == 60.0


def test_medians_of_many_different_values_are_exact(spark):
    chance = random.Random(5)
    day = dt.datetime(2024, 1, 10)
    # Made-up readings: all different, nearly all equal, two far values in equal numbers, and one odd row more.
    values = {
        "A": [chance.lognormvariate(0, 3) * chance.choice((-1, 1)) for _ in range(30_001)],
        "B": [chance.gauss(50, 9) for _ in range(20_000)],
        "C": [7.25] * 5_000 + [float(i) for i in range(4_000)],
        "D": [-1.0, 1e9] * 3_000,
        "E": [-1.0, 1e9] * 3_000 + [1e9],
    }
    rows = spark.createDataFrame([(a, day, 5.0, v) for a, own in values.items() for v in own], "asset string, ts timestamp, load double, rpm double")
    got = TR.band_statistics(rows.repartition(7), ["asset", "month"], ["rpm"]).collect()
    assert {r["asset"]: r["median"] for r in got} == {a: statistics.median(own) for a, own in values.items()}
    assert {r["asset"]: r["n"] for r in got} == {a: len(own) for a, own in values.items()}


def test_weighted_mean_is_count_weighted(spark):
    stats = spark.createDataFrame(
        [("A", "p", "0.0-10.0", 10.0, 1, 10.0), ("A", "p", "10.0-20.0", 20.0, 3, 60.0), ("B", "p", None, None, 0, None)],
        "asset string, parameter string, load_band string, mean double, n long, total double",
    )
    got = {r["asset"]: (r["wmean"], r["n"]) for r in TR.weighted_means(stats, ["asset", "parameter"]).collect()}
    assert got == {"A": (17.5, 4), "B": (None, 0)}


def test_drift_status_limits_are_strict_and_signed(spark):
    df = spark.createDataFrame(
        [(110.0, 100.0), (110.5, 100.0), (90.0, 100.0), (89.0, 100.0), (None, 100.0), (-12.0, -10.0), (5.0, None)],
        "m double, b double",
    )
    got = [r[0] for r in df.select(TR.drift_status(F.col("m"), F.col("b"))).collect()]
    assert got == ["within", "above", "within", "below", "no_data", "below", "within"]


def test_rows_are_gathered_before_sketches_are_made(spark):
    start = dt.datetime(2024, 1, 10)
    rows = [(f"E{i % 5}", start + dt.timedelta(seconds=i), 15.0, float(i)) for i in range(400)]
    first_pass = TR.band_statistics(_history(spark, rows), ["asset", "month"], ["coolant_temp"])
    assert {(r["asset"], r["n"], r["median"]) for r in first_pass.collect()} == {(f"E{i}", 80, 197.5 + i) for i in range(5)}
    plan = first_pass._jdf.queryExecution().executedPlan().toString()
    # The first exchange below an aggregate carries the rows themselves.
    lowest = [line for line in plan.splitlines() if "Exchange" in line][-1]
    assert "REPARTITION_BY_COL" in lowest
