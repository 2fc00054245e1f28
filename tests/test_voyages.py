"""Voyages against a plain walk along each track."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from fleetlake.operators.voyages import voyages


def test_voyages_match_a_walk_along_the_track(spark):
    draw, start, rows = random.Random(2), dt.datetime(2024, 1, 1, 12), []
    for asset in "AB":
        at, lat, lon = start, 50.0, 179.9
        for _ in range(150):
            at += dt.timedelta(minutes=draw.choice([5, 30, 60, 61]))
            lat, lon = lat + draw.uniform(-0.1, 0.1), (lon + draw.uniform(0, 0.1) + 180) % 360 - 180
            place = draw.choice([(lat, lon), (lat, lon), (None, lon), (91.0, lon)])
            rows.append((asset, at, draw.choice([0.5, 1.0, 20.0, 20.0, None]), *place, draw.choice([None, draw.uniform(0, 9)])))
    rows += [("C", start, 5.0, 1.0, 1.0, None), ("C", None, 5.0, 2.0, 2.0, 1.0)]
    history = spark.createDataFrame(rows, "asset string, ts timestamp, vessel_speed double, latitude double, longitude double, total_fuel double")

    trips = []
    for row in sorted((r for r in rows if r[1] and (r[2] or 0) >= 1), key=lambda r: r[:2]):
        if not trips or trips[-1][-1][0] != row[0] or row[1] - trips[-1][-1][1] > dt.timedelta(hours=1):
            trips.append([])
        trips[-1].append(row)

    def unit(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    found = {(r.asset, r.start_ts): r for r in voyages(history).collect()}
    assert len(found) == len(trips) > 10
    for trip in trips:
        row = found[trip[0][:2]]
        places = [unit(*r[3:5]) for r in trip if r[3] is not None and abs(r[3]) <= 90]
        km = [2 * 6371 * math.asin(math.dist(a, b) / 2) for a, b in zip(places, places[1:])]
        fuel = [r[5] for r in trip if r[5] is not None]
        litres = max(fuel) - min(fuel) if fuel else None
        assert (row.end_ts, row.n_rows, row.litres) == (trip[-1][1], len(trip), litres)
        assert row.distance_km == (pytest.approx(sum(km), abs=1e-6) if km else None)
        assert row.litres_per_km == (pytest.approx(litres / sum(km)) if km and fuel else None)
