"""Alarm operators: as-of look-up of readings, counts and top codes."""

from __future__ import annotations

import datetime as dt
import random

from fleetlake.operators import events as EV

EVENT_SCHEMA = "asset string, ts timestamp, code string, description string, severity string, source string, type string"
HISTORY_SCHEMA = "asset string, ts timestamp, load double, coolant_temp double, oil_press double, exh_diff double"


def _brute_force_context(events, history, span_s=3600):
    out = {}
    for e in events:
        best = None
        if e[1] is None:
            continue
        for h in history:
            if h[0] == e[0] and h[1] is not None and h[1] <= e[1] and (e[1] - h[1]).total_seconds() <= span_s:
                if best is None or h[1] > best[1]:
                    best = h
        out[e] = None if best is None else best[1:]
    return out


def test_alarm_context_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 5, 1, 0, 0, 0)
    history = []
    for asset in ("A0000001", "B0000002"):
        for _ in range(200):
            ts = base + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
            history.append((asset, ts, rng.random() * 100, 80.0, 4.0, rng.random() * 30))
    # odd rows: a reading with no time, and a reading exactly one hour before an event
    history.append(("A0000001", None, 1.0, 1.0, 1.0, 1.0))
    history.append(("A0000001", base + dt.timedelta(hours=10), 42.0, 42.0, 42.0, 42.0))
    history = list({(h[0], h[1]): h for h in history}.values())
    events = []
    for i in range(150):
        asset = rng.choice(["A0000001", "B0000002", "C0000003"])
        ts = base + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        events.append((asset, ts, f"C{i}", "d", "High", "s", "t"))
    events.append(("A0000001", base + dt.timedelta(hours=11), "EXACT", "d", "High", "s", "t"))
    events.append(("A0000001", None, "NOTIME", "d", "High", "s", "t"))
    got_df = EV.alarm_context(spark.createDataFrame(events, EVENT_SCHEMA), spark.createDataFrame(history, HISTORY_SCHEMA))
    got = {}
    for r in got_df.collect():
        key = tuple(r[c] for c in ("asset", "ts", "code", "description", "severity", "source", "type"))
        got[key] = None if r["reading_ts"] is None else (r["reading_ts"], r["load"], r["coolant_temp"], r["oil_press"], r["exh_diff"])
    assert got == _brute_force_context(events, history)
    exact = [v for k, v in got.items() if k[2] == "EXACT"][0]
    assert exact[0] >= base + dt.timedelta(hours=10)


def test_top_alarm_codes_ranks_with_ties_by_code(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("A0000001", t, code, None, None, None, None) for code in ["X", "X", "Y", "Y", "Z", "W"]]
    rows += [("N0000009", t, "Q", None, None, None, None)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    registry = spark.createDataFrame([("A0000001", "M1")], "serial string, model string")
    got = [tuple(r) for r in EV.top_alarm_codes(events, registry, k=3).orderBy("model", "rank").collect()]
    assert got == [(None, 1, "Q", 1), ("M1", 1, "X", 2), ("M1", 2, "Y", 2), ("M1", 3, "W", 1)]


def test_alarm_counts_by_month(spark):
    rows = [
        ("A0000001", dt.datetime(2024, 1, 31, 23, 59, 59), "c", None, "High", None, None),
        ("A0000001", dt.datetime(2024, 2, 1, 0, 0, 0), "c", None, "High", None, None),
        ("A0000001", dt.datetime(2024, 2, 3), "c", None, "High", None, None),
        ("A0000001", dt.datetime(2024, 2, 3), "c", None, None, None, None),
    ]
    got = sorted(
        (r["month"].isoformat(), r["severity"] or "", r["n"])
        for r in EV.alarm_counts_by_month(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    )
    assert got == [("2024-01-01", "High", 1), ("2024-02-01", "", 1), ("2024-02-01", "High", 2)]


def test_bursts_are_cut_by_gaps_longer_than_the_quiet_time(spark):
    draw, start = random.Random(3), dt.datetime(2024, 1, 1, 22)
    times = [(asset, start + dt.timedelta(minutes=draw.choice([1, 60, 61]) * n)) for asset in "AB" for n in range(40)]
    rows = [(asset, t, draw.choice("xyz"), None, "High", None, str(n)) for n, (asset, t) in enumerate(times + times[:9])] + [("A", None, "x", None, None, None, None)]
    found = sorted(tuple(r) for r in EV.alarm_bursts(spark.createDataFrame(rows, EVENT_SCHEMA)).collect())
    bursts = []
    for asset, t, code in sorted((r[0], r[1], r[2]) for r in rows if r[1]):
        if not bursts or bursts[-1][0] != asset or t - bursts[-1][2] > dt.timedelta(hours=1):
            bursts.append([asset, t, t, 0, set()])
        bursts[-1][2], bursts[-1][3] = t, bursts[-1][3] + 1
        bursts[-1][4].add(code)
    assert found == [(asset, a, b, n, sorted(codes)) for asset, a, b, n, codes in bursts] and len(found) > 3


def test_precursors_match_a_look_at_all_later_alarms(spark):
    draw, start = random.Random(9), dt.datetime(2024, 3, 1)
    times = [start + dt.timedelta(hours=draw.choice([0, 1, 23, 24, 25, 48, 90, 91]), seconds=draw.randint(0, 1)) for _ in range(70)]
    rows = {(draw.choice("AB"), t, draw.choice("vwxyz"), None, draw.choice(["High", "Low", None, None]), None, draw.choice("st")) for t in times}
    rows |= {("C", start, "lonely", None, "High", None, None), ("C", None, "x", None, "High", None, None)}
    found = {r.code: r for r in EV.alarm_precursors(spark.createDataFrame(list(rows), EVENT_SCHEMA)).collect()}
    dated = [r for r in rows if r[1]]
    day = dt.timedelta(hours=24)
    hits = [r[2] for r in dated if any(o[0] == r[0] and o[4] == "High" and o[2] != r[2] and dt.timedelta() < o[1] - r[1] <= day for o in dated)]
    assert found.keys() == {r[2] for r in dated} and 0 < len(hits) < len(dated) and found["lonely"].n_followed == 0
    for code, row in found.items():
        n = sum(r[2] == code for r in dated)
        assert (row.n_alarms, row.n_followed, row.share) == (n, hits.count(code), hits.count(code) / n)
        assert abs(row.lift - row.share / (len(hits) / len(dated))) < 1e-9
    quiet = EV.alarm_precursors(spark.createDataFrame([r for r in rows if r[0] == "C"], EVENT_SCHEMA)).collect()
    assert [(r.n_followed, r.lift) for r in quiet] == [(0, None)]
