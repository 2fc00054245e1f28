"""The input tables of a fleet, read from one folder of Parquet tables.

Each table is ``<data_dir>/<name>.parquet``.  Raw tables are read lazily and
column-pruned by Catalyst; the rule sheets are small dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import prepare

RAW_TABLES = ("sensor_lines", "alarm_summary", "alarm_rows")
RULE_TABLES = (
    "header_aliases",
    "header_overrides",
    "split_rules",
    "asset_profiles",
    "profile_columns",
    "asset_registry",
    "invalid_values",
    "service_plan",
    "service_records",
)


@dataclass
class FleetTables:
    """Lazy handles on the tables of one data folder; those in ``given`` stand in for the folder's own."""

    spark: SparkSession
    data_dir: str
    given: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name != "given" and name in self.given:
            return self.given[name]
        if name in RAW_TABLES or name in RULE_TABLES:
            return self.table(name)
        raise AttributeError(name)


def open_tables(spark: SparkSession, data_dir: str, **given: DataFrame) -> FleetTables:
    """Prepare the session and return handles on the tables in ``data_dir``, or on ``given`` ones instead."""
    prepare(spark)
    return FleetTables(spark, data_dir, given)
