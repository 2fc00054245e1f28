"""Due dates on small plans, against dates worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.headers import log_members
from fleetlake.operators.maintenance import due_dates, schedule_projection, services_overdue
from fleetlake.operators.usage import counter_ranges, usage_rate_fit
from fleetlake.plans.maintenance import Forecast
from fleetlake.sources.tables import open_tables

PROFILE = "asset string, last_smh double, last_fuel double, last_ts timestamp, smh_by_day double, fuel_by_day double"


def due(spark, profile, target):
    plan = spark.createDataFrame([("A", "M", "oil", "minor", target, None)], "asset string, model string, service_name string, service_type string, target_smh double, target_fuel double")
    cycles = spark.createDataFrame([("M", 4000.0, None)], "model string, cycle_smh double, cycle_fuel double")
    done = spark.createDataFrame([("A", 0, None)], "asset string, n_smh bigint, n_fuel bigint")
    shift = spark.createDataFrame([("A", 0.0, 0.0)], "asset string, shift_smh double, shift_fuel double")
    return due_dates(plan, spark.createDataFrame(profile, PROFILE), cycles, done, shift).first()


def test_due_date_by_run_hours(spark):
    row = due(spark, [("A", 1100.0, None, dt.datetime(2024, 3, 3, 18), 10.0, None)], 250.0)
    assert (row.left_smh, row.days_smh, row.due_smh) == (150.0, 15.0, dt.date(2024, 3, 18))
    assert row.due_fuel is None


def test_far_due_dates_are_kept_while_a_date_can_hold_them(spark):
    last = dt.datetime(2024, 3, 3)
    near = due(spark, [("A", 0.0, None, last, 0.0001, None)], 250.0)
    assert near.due_smh == last.date() + dt.timedelta(days=2_500_000)
    assert due(spark, [("A", 0.0, None, last, 0.00001, None)], 250.0).due_smh is None


def test_engines_without_counters_keep_their_plan_row(spark):
    row = due(spark, [("A", None, None, None, None, None)], 250.0)
    assert row.service_name == "oil" and row.left_smh is None and row.due_smh is None


def test_headers_are_read_apart_from_the_line_count(spark):
    lines = [("z", "m", 0, ["Time", "Load"]), ("z", "m", 1, ["1", "2"]), ("z", "m", 2, ["3", "4"]), ("z", "n", 1, ["5"])]
    members = log_members(spark.createDataFrame(lines, "archive string, member string, line_no bigint, cells array<string>"))
    found = {row.member: (row.n_lines, row.header_cells) for row in members.collect()}
    assert found == {"m": (2, ["Time", "Load"]), "n": (1, None)}


PLAN = [(1, "M", "PM1", "preventive", 250.0, 10_000.0), (2, "M", "PM2", "preventive", 1000.0, 40_000.0), (3, "M", "OVH", "overhaul", 4000.0, 160_000.0)]
SERVICES = {
    # engine: (last service, greatest hour-meter reading)
    "none": (None, 1100.0),
    "late": (("PM2", 1045.0, None), 1100.0),
    "dated": (("PM2", None, dt.date(2024, 2, 28)), 1100.0),
    "zero": (("PM2", 0.0, dt.date(2024, 2, 28)), 1100.0),
    "exact": (("PM2", 1100.0, None), 1100.0),
    "ahead": (("PM1", 1400.0, None), 1100.0),
    "second": (("PM2", 5045.0, None), 5100.0),
    "unplanned": (("other", 1045.0, None), 1100.0),
}


@pytest.fixture(scope="module")
def fleet(spark):
    """Engines that ran 8, 10 and 12 hours on three days, and burnt 40 litres an hour; two more without counters or a plan."""
    rows, records = [], []
    for serial, (service, last) in SERVICES.items():
        for day, (low, high) in enumerate([(30, 22), (22, 12), (12, 0)], 1):
            for hour, smh in ((6, last - low), (18, last - high)):
                rows.append((serial, dt.datetime(2024, 3, day, hour), smh, smh * 40))
        if service:
            name, hours, date = service
            records += [(len(records), serial, name, hours, hours and hours * 40, date), (len(records) + 100, serial, "PM1", 1.0, 1.0, None)]
    rows += [("silent", dt.datetime(2024, 3, 1), None, None), ("planless", dt.datetime(2024, 3, 1), 5.0, 5.0), ("late", None, 7.0, 7.0)]
    registry = [(serial, "N" if serial == "planless" else "M", n) for n, serial in enumerate([*SERVICES, "silent", "planless", "unused"])]
    registry.append(("late", "N", 99))
    tables = open_tables(
        spark, "", service_plan=spark.createDataFrame([*PLAN, (9, "M", "PM1", "again", 9.0, 9.0)], "plan_row long, model string, service_name string, service_type string, target_smh double, target_fuel double"),
        service_records=spark.createDataFrame(records, "row_no long, serial string, service_name string, run_hours double, total_fuel double, service_date date"),
        asset_registry=spark.createDataFrame(registry, "serial string, model string, row_no long"),
    )
    return counter_ranges(spark.createDataFrame(rows, "asset string, ts timestamp, smh double, total_fuel double")), tables


# Days until PM1 is due, worked out by hand.
DAYS = {"none": 15, "late": 19.5, "dated": 20.25, "zero": 20.25, "exact": 25, "ahead": 30, "second": 15}


def test_forecast_of_a_small_fleet_by_hours_and_by_fuel(fleet):
    forecast = Forecast(*fleet)
    due = {row.asset: row for row in forecast.due.where("service_name = 'PM1'").collect()}
    for serial, days in DAYS.items():
        assert due[serial].days_smh == pytest.approx(days) and due[serial].days_fuel == pytest.approx(days)
        assert due[serial].due_smh == due[serial].due_fuel == dt.date(2024, 3, 3) + dt.timedelta(days=int(days))
    assert due["silent"].days_smh is None and "planless" not in due
    assert {row.asset for row in forecast.logged_forecast().collect()} == set(SERVICES)
    assert {(row.asset, row.reason) for row in forecast.skipped().collect()} == {("planless", "no_plan"), ("unused", "no_data")}


def test_steps_of_the_forecast(fleet):
    forecast = Forecast(*fleet)
    usage = {row.asset: (row.last_smh, row.last_fuel, row.smh_by_day, row.fuel_by_day) for row in forecast.profile.collect()}
    assert usage["late"] == (1100.0, 44_000.0, 10.0, 400.0) and usage["silent"] == (None,) * 4
    assert {tuple(row) for row in forecast.cycles.collect()} == {("M", 4000.0, 160_000.0)}
    assert {row.asset: row.n_smh for row in forecast.cycles_done.collect()} == {serial: int(last // 4000) for serial, (_, last) in SERVICES.items()}
    assert {row.asset: row.service_name for row in forecast.service.collect()} == {serial: service[0] for serial, (service, _) in SERVICES.items() if service}
    read = {row.asset: (row.m_smh, row.m_fuel) for row in forecast.backfilled.collect()}
    assert read["dated"] == read["zero"] == (1052.5, 42_100.0) and read["late"] == (1045.0, 41_800.0)
    shift = {row.asset: row.shift_smh for row in forecast.offsets.collect()}
    assert shift == {"none": 0, "late": 45, "dated": 52.5, "zero": 52.5, "exact": 100, "ahead": 1150, "second": -1000, "unplanned": None}


def test_whole_cycles_and_part_days(fleet):
    forecast = Forecast(*fleet, offset_mode="cycle", fractional_days=True)
    due = {row.asset: row.due_smh for row in forecast.due.where("service_name = 'PM1'").collect()}
    assert due["second"] == due["late"] == dt.date(2024, 3, 23) and due["dated"] == dt.date(2024, 3, 24)


def test_projection_lists_every_occurrence_and_leaves_out_far_ones(spark):
    rows = [("A", 15.5, 250.0, 10.0), ("far", 3e9, 250.0, 10.0), ("none", None, 250.0, None), ("past", -40.0, 250.0, 10.0)]
    due = spark.createDataFrame(rows, "asset string, days_smh double, target_smh double, smh_by_day double")
    due = due.select("*", F.lit("PM1").alias("service_name"), F.lit(dt.datetime(2024, 3, 3, 18)).alias("last_ts"))
    found = sorted((r.asset, r.occurrence, r.due_date) for r in schedule_projection(due, dt.date(2024, 3, 1), 92).collect())
    day = lambda n: dt.date(2024, 3, 3) + dt.timedelta(days=n)
    assert found == [("A", 1, day(15)), ("A", 2, day(40)), ("A", 3, day(65)), ("A", 4, day(90))] + [("past", k + 1, day(25 * k - 40)) for k in range(6)]


def test_schedule_leaves_out_engines_that_stand_still(fleet):
    ranges, tables = fleet
    still = ranges.withColumn("low_smh", F.when(F.col("asset") == "late", F.col("high_smh")).otherwise(F.col("low_smh")))
    found = {r.asset for r in schedule_projection(Forecast(still, tables).due, dt.date(2024, 3, 1), 9000).collect()}
    assert "none" in found and "late" not in found


def test_rate_fit_of_an_engine_that_stands_still(spark):
    start = dt.datetime(2023, 1, 2)
    rows = [(asset, start + dt.timedelta(days=day), hours) for asset, series in
            {"runs": (100.0, 110.0, 120.0), "still": (70.0, 70.0, 70.0), "once": (5.0,)}.items() for day, hours in enumerate(series)]
    found = {r.asset: r for r in usage_rate_fit(spark.createDataFrame(rows, "asset string, ts timestamp, smh double")).collect()}
    assert found.keys() == {"runs", "still"}
    runs = found["runs"]
    assert (runs.slope_per_day, runs.intercept, runs.r2, runs.n_points) == pytest.approx((10.0, 100.0, 1.0, 3))
    assert (found["still"].slope_per_day, found["still"].intercept, found["still"].r2) == (0.0, 70.0, None)


def test_overdue_services_count_from_their_latest_record(fleet):
    forecast = Forecast(*fleet)
    found = {(r.asset, r.service_name): (r.done_smh, r.overdue_hours, r.overdue_litres) for r in services_overdue(forecast.plan_rows, forecast.tables.service_records, forecast.profile).collect()}
    # PM1 was recorded at one hour for engines with a record, and never for the one without.
    assert found[("none", "PM1")] == (None, 850.0, 34_000.0) and found[("none", "PM2")] == (None, 100.0, 4_000.0)
    assert found[("late", "PM1")] == (1.0, 849.0, 33_999.0) and ("late", "PM2") not in found
    assert ("ahead", "PM1") not in found and ("none", "OVH") not in found and ("silent", "PM1") not in found
    assert found[("second", "OVH")] == (None, 1100.0, 44_000.0)
