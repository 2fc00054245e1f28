"""Cells of log lines counted by quality."""

from __future__ import annotations

import datetime as dt

from fleetlake.operators.readings import TS_AND_SIGNALS, signal_quality_monthly
from fleetlake.operators.rules import Sentinels


def test_cells_are_counted_by_engine_month_and_signal(spark):
    """Made-up cells of two signals: valid, empty, absent, sentinel and unreadable ones."""
    lines = [
        ("E1", "2024-03-01 00:00:00", "1.5", "n/a"), ("E1", "2024-03-09 00:00:00", " ", "-999"), ("E1", "2024-03-09 00:00:01", None, "-999.0"),
        ("E1", "2024-03-01 00:00:09", "2", "7"), ("E1", "soon", "3", "x1"), ("E2", "2024-04-01 00:00:00", "4", None),
    ]
    cells = [
        (asset, *({"ts": ts, "load": load, "rpm": rpm}.get(c) for c in TS_AND_SIGNALS), *(
            {"ts": 0, "load": 1, "rpm": 2 if asset == "E1" else None}.get(c) for c in TS_AND_SIGNALS
        ))
        for asset, ts, load, rpm in lines
    ]
    columns = [f"raw_{c} string" for c in TS_AND_SIGNALS] + [f"pos_{c} int" for c in TS_AND_SIGNALS]
    frame = spark.createDataFrame(cells, ", ".join(["asset string", *columns]))
    invalid = spark.createDataFrame([("sensor", "-999")], "list_name string, value string")
    quality = signal_quality_monthly(frame, Sentinels(invalid, "sensor"))
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    assert {tuple(row) for row in quality.collect()} == {
        ("E1", march, "load", 4, 2, 0, 0, 2), ("E1", march, "rpm", 4, 0, 2, 1, 1), ("E1", None, "load", 1, 0, 0, 0, 1),
        ("E1", None, "rpm", 1, 0, 0, 1, 0), ("E2", april, "load", 1, 0, 0, 0, 1),
    }


def test_generated_methods_stay_below_what_the_jvm_compiles(spark):
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
