"""Canonical names shared by every job."""

from __future__ import annotations

# The measures of the core history, in output order.  Every one is a double;
# ``ts`` is the sample time.
SIGNALS = (
    "load", "rpm", "coolant_temp", "oil_press", "oil_temp", "batt", "boost",
    "fuel_rate", "exh_l", "exh_r", "total_fuel", "smh", "fuel_press",
    "crank_press", "aftercooler_temp", "inlet_air_temp", "latitude",
    "longitude", "vessel_speed", "heading",
)

# The twelve signals the trend report follows.
TREND_PARAMETERS = (
    "batt", "boost", "coolant_temp", "crank_press", "exh_diff", "exh_l",
    "exh_r", "fuel_press", "fuel_rate", "inlet_air_temp", "oil_press", "oil_temp",
)

LINE_KEY = ("batch_no", "archive", "member", "line_no")

HISTORY_COLUMNS = ("asset", "ts", *SIGNALS, "exh_diff", "cyl_spread", "extras")

READING_COLUMNS = ("batch_no", "archive", "member", "line_no", "asset", "ts", *SIGNALS, "extras")

EVENT_COLUMNS = ("asset", "ts", "code", "description", "severity", "source", "type")
