"""Cell-level expressions: sample times, numeric text, serials and load bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.functions import numeric_value, parse_sample_time, serial_from_member, serial_from_unit_name


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(expr(F.col("raw"))).collect()]


def test_every_layout_parses_and_first_layout_wins(spark):
    raws = [
        "2024-03-05 07:04:09",
        "3/5/24 7:04:09",
        "3/5/24 7:04 PM",
        "03/05/2024 07:04:09",
        "03/05/2024 07:04:09 PM",
        "3/5/24 7:04",
        "3/5/2024 7:04",
        # odd rows: not a time, empty, day-first text that no layout accepts
        "yesterday",
        "",
        "31/12/2024 10:00:00",
        None,
    ]
    got = _one_column(spark, raws, parse_sample_time)
    assert got[0] == dt.datetime(2024, 3, 5, 7, 4, 9)
    assert got[1] == dt.datetime(2024, 3, 5, 7, 4, 9)
    assert got[2] == dt.datetime(2024, 3, 5, 19, 4)
    assert got[3] == dt.datetime(2024, 3, 5, 7, 4, 9)
    assert got[4] == dt.datetime(2024, 3, 5, 19, 4, 9)
    assert got[5] == dt.datetime(2024, 3, 5, 7, 4)
    assert got[6] == dt.datetime(2024, 3, 5, 7, 4)
    assert got[7:] == [None, None, None, None]


def test_numeric_cells_are_judged_one_by_one(spark):
    raws = ["1", " 2.5 ", "-3e2", ".5", "5.", "NaN", "1,5", "1d", "abc", "", None, "Infinity"]
    got = _one_column(spark, raws, numeric_value)
    assert got == [1.0, 2.5, -300.0, 0.5, 5.0, None, None, None, None, None, None, None]


def test_serial_from_member_name(spark):
    names = ["logs/ENG_AB12CD34.csv", "x/AB12CD34.CSV", "short_AB12.csv", "AB12CD34.txt", None]
    assert _one_column(spark, names, serial_from_member) == ["AB12CD34", "AB12CD34", None, None, None]


def test_serial_from_unit_name(spark):
    assert _one_column(spark, ["Main engine AB12CD34", "XY"], serial_from_unit_name) == ["AB12CD34", "XY"]


def test_cells_with_extra_digits_or_line_breaks_do_not_parse(spark):
    rows = spark.createDataFrame([("3/5/24 7:004", "12\n"), ("003/5/24 7:04", "1e2"), ("3/5/24 7:04", "12")], "time string, number string")
    found = rows.select(parse_sample_time(F.col("time")).isNotNull().alias("t"), numeric_value(F.concat(F.col("number"), F.lit(""))).alias("n")).collect()
    assert [row.t for row in found] == [False, False, True]
    assert found[1].n == 100 and found[2].n == 12
