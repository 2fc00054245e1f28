"""History operators: keep-last de-duplication, retention and derived signals."""

from __future__ import annotations

import datetime as dt


from fleetlake.operators import history as HI
from fleetlake.schema import READING_COLUMNS, SIGNALS


def _readings(spark, rows):
    """Readings with every signal null except ``load`` and ``exh_l``/``exh_r``."""
    full = []
    for batch, archive, member, line, asset, ts, load, exh_l, exh_r in rows:
        values = {c: None for c in SIGNALS}
        values.update(load=load, exh_l=exh_l, exh_r=exh_r)
        full.append((batch, archive, member, line, asset, ts, *[values[c] for c in SIGNALS], {}))
    schema = (
        "batch_no long, archive string, member string, line_no long, asset string, ts timestamp, "
        + ", ".join(f"{c} double" for c in SIGNALS)
        + ", extras map<string,double>"
    )
    return spark.createDataFrame(full, schema).select(*READING_COLUMNS)


T = dt.datetime(2024, 1, 1, 12, 0, 0)


def test_newest_line_wins_whole_nulls_included(spark):
    rows = [
        (1, "a.zip", "m_AAAA0001.csv", 5, "AAAA0001", T, 10.0, 400.0, 410.0),
        # re-sent in a later delivery with a null load: the null wins
        (2, "b.zip", "m_AAAA0001.csv", 1, "AAAA0001", T.replace(microsecond=500000), None, 401.0, 400.0),
        # same delivery, later member name wins over earlier one
        (1, "a.zip", "m_AAAA0001.csv", 6, "AAAA0001", T + dt.timedelta(seconds=1), 20.0, None, None),
        (1, "a.zip", "n_AAAA0001.csv", 2, "AAAA0001", T + dt.timedelta(seconds=1), 30.0, None, None),
        # another asset, same second: its own key
        (1, "a.zip", "m_BBBB0002.csv", 1, "BBBB0002", T, 50.0, None, None),
        # odd row: null ts is its own key per asset
        (1, "a.zip", "m_BBBB0002.csv", 2, "BBBB0002", None, 1.0, None, None),
        (1, "a.zip", "m_BBBB0002.csv", 3, "BBBB0002", None, 2.0, None, None),
    ]
    got = {
        (r["asset"], r["ts"]): (r["load"], r["exh_l"], r["line_no"])
        for r in HI.dedup_readings(_readings(spark, rows)).collect()
    }
    assert got == {
        ("AAAA0001", T): (None, 401.0, 1),
        ("AAAA0001", T + dt.timedelta(seconds=1)): (30.0, None, 2),
        ("BBBB0002", T): (50.0, None, 1),
        ("BBBB0002", None): (2.0, None, 3),
    }


def test_dedup_matches_brute_force_on_repeated_keys(spark):
    rows = []
    for i in range(60):
        rows.append((i % 3, f"d{i % 4}.zip", f"m{i % 5}_CCCC0003.csv", i, "CCCC0003", T + dt.timedelta(seconds=i % 7), float(i), None, None))
    expected = {}
    for r in rows:
        key = (r[4], r[5])
        if key not in expected or r[:4] > expected[key][:4]:
            expected[key] = r
    got = {(r["asset"], r["ts"]): r["load"] for r in HI.dedup_readings(_readings(spark, rows)).collect()}
    assert got == {k: v[6] for k, v in expected.items()}


def test_retain_recent_keeps_180_days_before_latest(spark):
    latest = dt.datetime(2024, 7, 1)
    rows = [
        (1, "a", "m", 1, "A", latest, 1.0, None, None),
        (1, "a", "m", 2, "A", latest - dt.timedelta(days=180), 2.0, None, None),
        (1, "a", "m", 3, "B", latest - dt.timedelta(days=180, seconds=1), 3.0, None, None),
        (1, "a", "m", 4, "B", None, 4.0, None, None),
    ]
    kept = sorted(r["load"] for r in HI.retain_recent(_readings(spark, rows), 180).collect())
    assert kept == [1.0, 2.0]
    assert sorted(r["load"] for r in HI.retain_recent(_readings(spark, rows), None).collect()) == [1.0, 2.0, 3.0]


def test_exhaust_bank_diff_and_cylinder_spread(spark):
    df = spark.createDataFrame(
        [
            (400.0, 380.0, {"port1": 300.0, "port2": 340.0, "other": 999.0}),
            (None, 380.0, {"port1": 310.0}),
            (1.0, 1.0, {}),
        ],
        "exh_l double, exh_r double, extras map<string,double>",
    )
    got = df.select(HI.exhaust_bank_diff().alias("d"), HI.cylinder_spread(["port1", "port2"]).alias("s")).collect()
    assert [(r["d"], r["s"]) for r in got] == [(20.0, 40.0), (None, 0.0), (0.0, None)]


def test_fold_keeps_last_delivery_and_recent_rows(spark):
    old = dt.datetime(2023, 1, 1)
    new = dt.datetime(2024, 1, 1)
    rows = [
        (1, "a", "m", 1, "A", old, 1.0, None, None),
        (1, "a", "m", 2, "A", new, 2.0, None, None),
        # the last delivery always survives, even when old
        (2, "b", "m", 1, "B", old, 3.0, None, None),
    ]
    readings = _readings(spark, rows)
    lines = readings.select("batch_no")
    got = sorted(r["load"] for r in HI.fold_deliveries(readings, lines, 180).collect())
    assert got == [2.0, 3.0]
