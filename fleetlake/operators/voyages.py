"""Voyages: a vessel's track cut at long stops, with distance sailed and fuel burnt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.sequences import DAY, running_count, with_previous

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Distance on a sphere between two positions in degrees."""
    north, east = F.radians(to_lat - lat) / 2, F.radians(to_lon - lon) / 2
    chord = F.pow(F.sin(north), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def voyages(history: DataFrame, min_speed: float = 1.0, max_stop_minutes: int = 60) -> DataFrame:
    """Runs of moving rows at most ``max_stop_minutes`` apart, with distance, litres and litres per kilometre.

    Rows without a valid position are passed over when the distance is added
    up.  It is null with fewer than two positions, as are the litres without a
    fuel reading.
    """
    moving = history.where(F.col("ts").isNotNull() & (F.col("vessel_speed") >= min_speed))
    moving = moving.select("asset", "ts", "latitude", "longitude", "total_fuel")
    stop = F.unix_seconds("ts") - F.unix_seconds("prev_ts") > max_stop_minutes * 60
    rows = with_previous(moving, "asset", "ts", []).withColumn("sets_out", F.col("prev_ts").isNull() | stop)
    rows = running_count(rows, "asset", "ts", "sets_out", "voyage").drop(DAY)
    found = rows.groupBy("asset", "voyage").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_rows"),
        (F.max("total_fuel") - F.min("total_fuel")).alias("litres"),
    )
    placed = rows.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    legs = with_previous(placed.select("asset", "ts", "voyage", "latitude", "longitude"), "asset", "ts", ["voyage", "latitude", "longitude"])
    km = great_circle_km(*map(F.col, ("prev_latitude", "prev_longitude", "latitude", "longitude")))
    sailed = legs.where("voyage = prev_voyage").groupBy("asset", "voyage").agg(F.sum(km).alias("distance_km"))
    return found.join(sailed, ["asset", "voyage"], "left").select(
        "asset", "start_ts", "end_ts", "n_rows", "distance_km", "litres", F.try_divide("litres", "distance_km").alias("litres_per_km"),
    )
