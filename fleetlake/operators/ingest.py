"""The ingest chain from raw log lines to typed readings, as one lazy object.

``LogIngest`` names every intermediate table of the chain so that jobs and
reports can share them; nothing is computed until a job writes or returns a
result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.calendar import second_of
from fleetlake.operators import headers as H
from fleetlake.operators import readings as R
from fleetlake.operators.rules import Sentinels, rule_values
from fleetlake.sources.stage import keep, stage


class LogIngest:
    """Header resolution and cell typing for a set of raw log lines.

    ``lines`` defaults to the whole ``sensor_lines`` table; pass a filtered
    frame (for example one delivery) to ingest only that part.
    """

    def __init__(self, tables, lines: DataFrame | None = None):
        self.tables = tables
        self.lines = lines if lines is not None else tables.sensor_lines

    @cached_property
    def sentinels(self) -> Sentinels:
        return Sentinels(self.tables.invalid_values, "sensor")

    @cached_property
    def essentials(self) -> list[str]:
        aliases = self.tables.header_aliases
        return rule_values(aliases.where(F.col("essential")), "canonical")

    @cached_property
    def port_headers(self) -> list[str]:
        return rule_values(self.tables.profile_columns.where(F.col("is_port_temp")), "header")

    @cached_property
    def members(self) -> DataFrame:
        """Per-member header cells and line counts, staged once per run."""
        return stage(H.log_members(self.lines), "log-members")

    @cached_property
    def headers(self) -> DataFrame:
        return H.member_headers(self.members)

    @cached_property
    def shares(self) -> DataFrame:
        """Header cells per receiving engine, staged: every header operator reads it."""
        split = H.split_multi_engine(self.headers, self.tables.split_rules, self.tables.header_aliases)
        return stage(split, "member-shares")

    @cached_property
    def fed(self) -> DataFrame:
        return H.member_shares(self.members, self.shares)

    @cached_property
    def registered(self) -> DataFrame:
        """Registered engines per member, kept: layouts and reports both read it."""
        return keep(H.registered_assets_only(self.fed, self.tables.asset_registry))

    @cached_property
    def first_positions(self) -> DataFrame:
        """First position of each header text per share, kept: three operators read it."""
        return keep(H.header_first_positions(self.shares))

    @cached_property
    def overrides(self) -> DataFrame:
        return H.apply_header_overrides(self.first_positions, self.tables.header_overrides)

    @cached_property
    def resolved(self) -> DataFrame:
        """Chosen header per (share, canonical signal), kept: layouts, profiles and reports read it."""
        return keep(
            H.resolve_header_aliases(self.first_positions, self.tables.header_aliases, self.tables.header_overrides)
        )

    @cached_property
    def kept_extras(self) -> DataFrame:
        return H.project_signal_profile(
            self.first_positions, self.resolved, self.tables.asset_profiles, self.tables.profile_columns
        )

    @cached_property
    def missing_essentials(self) -> DataFrame:
        return H.missing_essentials(self.registered, self.resolved, self.essentials)

    @cached_property
    def layouts(self) -> DataFrame:
        """Cell positions per registered share, staged: the one table joined to data lines."""
        return stage(R.share_layouts(self.registered, self.resolved, self.kept_extras), "share-layouts")

    @cached_property
    def cells(self) -> DataFrame:
        return R.raw_cells(self.lines, self.layouts)

    @cached_property
    def typed(self) -> DataFrame:
        return R.typed_lines(self.cells, self.sentinels)

    @cached_property
    def readings(self) -> DataFrame:
        return R.clean_readings(self.typed)

    def readings_to_second(self) -> DataFrame:
        """Readings with ts truncated to the second, the history's key."""
        return self.readings.withColumn("ts", second_of(F.col("ts")))
