"""Delivery-level checks: late data and members re-sent unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.calendar import second_of

# Start of the week of delivery 1; delivery n covers the week starting
# 7 * (n - 1) days later.
FIRST_WEEK = "2023-01-02 00:00:00"


def late_rows_report(readings: DataFrame, first_week: str = FIRST_WEEK) -> DataFrame:
    """Per delivery: readings, readings older than its week, readings replacing earlier ones."""
    rows = readings.where(F.col("ts").isNotNull()).select("batch_no", "asset", second_of(F.col("ts")).alias("ts"))
    week_start = F.lit(first_week).cast("timestamp") + F.make_dt_interval(days=(F.col("batch_no") - 1) * 7)
    first_seen = F.min("batch_no").over(Window.partitionBy("asset", "ts"))
    flagged = rows.withColumns({"late": F.col("ts") < week_start, "replacing": F.col("batch_no") > first_seen})
    return flagged.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("late"), True)).alias("n_late"),
        F.count(F.when(F.col("replacing"), True)).alias("n_replacing"),
    )


def _line_hash(seed: str) -> F.Column:
    return F.xxhash64(F.lit(seed), F.col("line_no"), F.col("cells")).cast("decimal(38,0)")


def resent_members(sensor_lines: DataFrame) -> DataFrame:
    """Members whose full line sequence equals a member delivered in an earlier batch.

    Each member gets a fingerprint - its line count and two independent
    sums of per-line hashes of (line_no, cells) - computed with partial
    aggregation, so no member is ever gathered into one row.  Members with
    equal fingerprints form a group whose first member (smallest batch,
    archive, member) is the original; later-batch members of the group are
    re-sent copies.  Each copy is then verified line by line against its
    original, so a hash collision can never report a false copy.
    """
    prints = sensor_lines.groupBy("archive", "member").agg(
        F.min("batch_no").alias("batch_no"),
        F.count(F.lit(1)).alias("n"),
        F.sum(_line_hash("a")).alias("h1"),
        F.sum(_line_hash("b")).alias("h2"),
    )
    firsts = prints.groupBy("n", "h1", "h2").agg(
        F.min(F.struct("batch_no", "archive", "member")).alias("first")
    )
    candidates = (
        prints.join(firsts, ["n", "h1", "h2"])
        .where(F.col("batch_no") > F.col("first.batch_no"))
        .select(
            "archive",
            "member",
            "n",
            F.col("first.archive").alias("first_archive"),
            F.col("first.member").alias("first_member"),
        )
    )
    lines = sensor_lines.select("archive", "member", "line_no", "cells")
    originals = lines.select(
        F.col("archive").alias("first_archive"), F.col("member").alias("first_member"), "line_no", F.col("cells").alias("first_cells")
    )
    matched = (
        candidates.join(lines, ["archive", "member"])
        .join(originals, ["first_archive", "first_member", "line_no"])
        .where(F.col("cells") == F.col("first_cells"))
        .groupBy("archive", "member", "first_archive", "first_member", "n")
        .agg(F.count(F.lit(1)).alias("n_equal"))
    )
    return matched.where(F.col("n_equal") == F.col("n")).select("archive", "member", "first_archive", "first_member")
