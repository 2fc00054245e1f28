"""Header resolution: from each log member's header line to per-engine layouts.

Every log member carries its own header line (line 0).  The operators here
work on the small table of header cells, never on data lines:

* ``member_headers``        one row per header cell, with the file's serial
* ``split_multi_engine``    assign header cells of shared logs to auxiliary engines
* ``member_shares``         which engines each member feeds, with its data-line count
* ``header_first_positions`` a header text repeated in a member counts once, first position
* ``apply_header_overrides`` per-engine renames that beat the alias list
* ``resolve_header_aliases`` the chosen header for each canonical signal
* ``missing_essentials``    essential signals a share lacks
* ``project_signal_profile`` extra columns kept for profile engines

Data lines are joined to the resulting layouts once, by (archive, member).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import serial_from_member

MEMBER = ["archive", "member"]
SHARE = ["archive", "member", "asset"]


def asset_from_filename(sensor_lines: DataFrame) -> DataFrame:
    """One row per (archive, member) with the serial written in its name."""
    return sensor_lines.select(*MEMBER).distinct().withColumn("asset", serial_from_member(F.col("member")))


def log_members(sensor_lines: DataFrame) -> DataFrame:
    """One row per (archive, member): its header cells and data-line count.

    Lines are counted from their keys alone, and cells are read only of the
    header lines, so no raw line is sorted or shuffled.
    """
    counts = sensor_lines.groupBy(*MEMBER).agg(F.count(F.when(F.col("line_no") > 0, True)).alias("n_lines"))
    headers = sensor_lines.where(F.col("line_no") == 0).groupBy(*MEMBER).agg(F.first("cells").alias("header_cells"))
    return counts.join(headers, MEMBER, "left")


def member_headers(members: DataFrame) -> DataFrame:
    """Header cells of every member: archive, member, serial, position, header."""
    return members.select(*MEMBER, F.posexplode("header_cells").alias("position", "header")).withColumn(
        "serial", serial_from_member(F.col("member"))
    )


def _assign_headers(headers: DataFrame, split_rules: DataFrame) -> DataFrame:
    """Each header cell with the engine it belongs to (``child`` when a rule moved it)."""
    rules = split_rules.select(
        F.col("parent").alias("serial"), "child", "keyword", "rule_order"
    ).distinct()
    moved = (
        headers.join(rules, "serial")
        .where(F.col("header").contains(F.col("keyword")))
        .groupBy("archive", "member", "position")
        .agg(F.min(F.struct("rule_order", "child")).alias("rule"))
        .select("archive", "member", "position", F.col("rule.child").alias("child"))
    )
    return headers.join(moved, ["archive", "member", "position"], "left").withColumn(
        "asset", F.coalesce(F.col("child"), F.col("serial"))
    )


def split_multi_engine(headers: DataFrame, split_rules: DataFrame, header_aliases: DataFrame) -> DataFrame:
    """Header cells per receiving engine: archive, member, position, header, asset.

    A header goes to the child of the lowest-ordered rule of the member's
    serial whose keyword it contains (case-sensitive), else it stays with the
    serial.  Time headers are also copied to every child that receives at
    least one header.  Headers are never renamed.
    """
    assigned = _assign_headers(headers, split_rules)
    children = assigned.where(F.col("child").isNotNull()).select(*MEMBER, F.col("child").alias("receiver")).distinct()
    time_headers = header_aliases.where(F.col("canonical") == "ts").select("header").distinct()
    copies = (
        assigned.join(time_headers, "header", "left_semi")
        .join(children, MEMBER)
        .select(*MEMBER, "position", "header", F.col("receiver").alias("asset"))
    )
    cells = assigned.select(*MEMBER, "position", "header", "asset")
    return cells.unionByName(copies).dropDuplicates(["archive", "member", "position", "asset"])


def member_shares(members: DataFrame, shares: DataFrame) -> DataFrame:
    """Every (archive, member, asset) a member feeds, with its data-line count.

    A member feeds the serial in its name and each child that received a
    header.  Members without a serial feed no engine.
    """
    members = members.select(*MEMBER, "n_lines")
    own = members.withColumn("asset", serial_from_member(F.col("member"))).where(F.col("asset").isNotNull())
    fed = shares.where(F.col("asset").isNotNull()).select(*SHARE).distinct()
    return own.select(*SHARE, "n_lines").unionByName(
        fed.join(members, MEMBER).select(*SHARE, "n_lines")
    ).dropDuplicates(SHARE)


def registered_assets_only(fed: DataFrame, asset_registry: DataFrame) -> DataFrame:
    """Keep the shares whose engine is registered (exact, case-sensitive)."""
    registered = asset_registry.select(F.col("serial").alias("asset")).distinct()
    return fed.join(registered, "asset", "left_semi").select(*SHARE, F.col("n_lines").cast("long"))


def header_first_positions(shares: DataFrame) -> DataFrame:
    """One row per distinct header text of a share, at its first position."""
    return shares.groupBy(*SHARE, "header").agg(F.min("position").alias("position"))


def _override_matches(first_positions: DataFrame, header_overrides: DataFrame) -> DataFrame:
    overrides = header_overrides.select(
        F.col("serial").alias("asset"), F.col("source_header").alias("header"), "target"
    ).distinct()
    return first_positions.join(overrides, ["asset", "header"])


def apply_header_overrides(first_positions: DataFrame, header_overrides: DataFrame) -> DataFrame:
    """Per-engine renames whose source header is present in the share.

    Absent source headers are ignored.  When two present headers are renamed
    to one target, the one at the lower position wins.
    """
    return (
        _override_matches(first_positions, header_overrides)
        .groupBy(*SHARE, "target")
        .agg(F.min(F.struct("position", "header")).alias("w"))
        .select(
            *SHARE,
            "target",
            F.col("w.header").alias("source_header"),
            F.col("w.position").cast("int").alias("position"),
        )
    )


def resolve_header_aliases(
    first_positions: DataFrame, header_aliases: DataFrame, header_overrides: DataFrame
) -> DataFrame:
    """The chosen header per share and canonical signal.

    An override wins.  Otherwise the lowest-priority alias present in the
    share is chosen, even if its cells are all empty.  A header claimed by an
    override serves no alias.
    """
    overridden = apply_header_overrides(first_positions, header_overrides)
    claimed = _override_matches(first_positions, header_overrides).select(*SHARE, "header").distinct()
    aliases = header_aliases.select("header", "canonical", "priority")
    by_alias = (
        first_positions.join(claimed, [*SHARE, "header"], "left_anti")
        .join(aliases, "header")
        .groupBy(*SHARE, "canonical")
        .agg(F.min(F.struct("priority", "position", "header")).alias("w"))
        .select(*SHARE, "canonical", F.col("w.header").alias("header"), F.col("w.position").alias("position"))
        .join(overridden.select(*SHARE, F.col("target").alias("canonical")), [*SHARE, "canonical"], "left_anti")
        .withColumn("source", F.lit("alias"))
    )
    by_override = overridden.select(
        *SHARE,
        F.col("target").alias("canonical"),
        F.col("source_header").alias("header"),
        "position",
        F.lit("override").alias("source"),
    )
    return by_override.unionByName(by_alias).select(
        *SHARE, "canonical", "header", F.col("position").cast("int"), "source"
    )


def missing_essentials(registered: DataFrame, resolved: DataFrame, essentials: list[str]) -> DataFrame:
    """Essential canonical signals each registered share does not resolve."""
    found = resolved.groupBy(*SHARE).agg(F.collect_set("canonical").alias("found"))
    wanted = F.array(*[F.lit(c) for c in essentials]) if essentials else F.array().cast("array<string>")
    return (
        registered.select(*SHARE)
        .join(found, SHARE, "left")
        .select(
            *SHARE,
            F.explode(F.array_except(wanted, F.coalesce(F.col("found"), F.array().cast("array<string>")))).alias(
                "canonical"
            ),
        )
    )


def project_signal_profile(
    first_positions: DataFrame,
    resolved: DataFrame,
    asset_profiles: DataFrame,
    profile_columns: DataFrame,
) -> DataFrame:
    """Extra headers kept per share: unchosen headers of the engine's own profiles."""
    chosen = resolved.select(*SHARE, "header")
    profile_headers = (
        asset_profiles.select(F.col("serial").alias("asset"), "profile")
        .distinct()
        .join(profile_columns.select("profile", "header").distinct(), "profile")
    )
    return (
        first_positions.join(chosen, [*SHARE, "header"], "left_anti")
        .join(profile_headers, ["asset", "header"])
        .select(*SHARE, "header", "profile", F.col("position").cast("int"))
    )
