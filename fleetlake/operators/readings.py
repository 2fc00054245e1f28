"""From data lines to typed readings.

Each registered share gets a *layout*: the cell position of every canonical
signal and of every kept extra header.  Data lines are joined to the layouts
of their member once (a shuffle on (archive, member), or a broadcast when
the layouts are small; AQE splits members that hold a large share of the
lines), and every cell is then picked by position and typed in generated
code.  No cell is ever assigned by another file's column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.calendar import month_start
from fleetlake.functions.text import numeric_value, parse_sample_time
from fleetlake.operators.headers import SHARE
from fleetlake.operators.rules import Sentinels
from fleetlake.sources.stage import spread
from fleetlake.schema import READING_COLUMNS, SIGNALS

TS_AND_SIGNALS = ("ts", *SIGNALS)
EXTRA_POSITIONS = "array<struct<header:string,position:int>>"


def share_layouts(registered: DataFrame, resolved: DataFrame, kept_extras: DataFrame) -> DataFrame:
    """One row per registered share with ``pos_<signal>`` columns and ``extra_pos``."""
    positions = resolved.groupBy(*SHARE).agg(
        *[F.max(F.when(F.col("canonical") == c, F.col("position"))).alias(f"pos_{c}") for c in TS_AND_SIGNALS]
    )
    extras = kept_extras.groupBy(*SHARE).agg(
        F.sort_array(F.collect_list(F.struct("header", "position"))).alias("extra_pos")
    )
    return (
        registered.select(*SHARE)
        .join(positions, SHARE, "left")
        .join(extras, SHARE, "left")
        .withColumn("extra_pos", F.coalesce(F.col("extra_pos"), F.array().cast(EXTRA_POSITIONS)))
    )


def raw_cells(sensor_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Data lines of registered shares with the raw text of each chosen cell.

    Columns: batch_no, archive, member, line_no, asset, ``raw_<signal>`` for
    ts and every signal (null when the signal is not found or the line is
    short), ``extra_pos`` and the line's ``cells``.
    """
    lines = sensor_lines.where(F.col("line_no") > 0).select("batch_no", "archive", "member", "line_no", "cells")
    joined = spread(lines).join(layouts, ["archive", "member"])
    return joined.select(
        "batch_no",
        "archive",
        "member",
        "line_no",
        "asset",
        *[F.get(F.col("cells"), F.col(f"pos_{c}")).alias(f"raw_{c}") for c in TS_AND_SIGNALS],
        *[F.col(f"pos_{c}") for c in TS_AND_SIGNALS],
        "extra_pos",
        "cells",
    )


def _failed(raw: F.Column, is_sentinel: F.Column, parsed: F.Column) -> F.Column:
    """A cell that is not empty, not a sentinel and does not parse."""
    return raw.isNotNull() & (F.trim(raw) != "") & ~F.coalesce(is_sentinel, F.lit(False)) & parsed.isNull()


def typed_lines(cells: DataFrame, sentinels: Sentinels) -> DataFrame:
    """Every data line of every registered share, typed.

    Besides the readings (ts, signals, ``extras``) each line carries
    ``failed_<signal>``, the raw text of a cell that was neither empty, a
    sentinel nor a valid value (else null), ``extra_failed`` for failing
    extra cells, and ``empty``, true when no signal and no extra has a
    value.  Staging this one table serves the history and the cleaning
    reports from a single pass over the raw lines.

    Every per-signal check is a plain column expression, so it stays in
    generated code; arrays are used only for the profile extras.
    """
    parsed = cells.select(
        "batch_no",
        "archive",
        "member",
        "line_no",
        "asset",
        "raw_ts",
        parse_sample_time(F.col("raw_ts")).alias("parsed_ts"),
        *[F.col(f"raw_{c}") for c in SIGNALS],
        *[numeric_value(F.col(f"raw_{c}")).alias(f"num_{c}") for c in SIGNALS],
        F.transform(
            F.col("extra_pos"),
            lambda x: F.struct(
                x["header"].alias("header"),
                F.get(F.col("cells"), x["position"]).alias("raw"),
                numeric_value(F.get(F.col("cells"), x["position"])).alias("num"),
            ),
        ).alias("extra_cells"),
    )
    ts_sentinel = sentinels.is_sentinel(F.col("raw_ts"))
    ts = F.when(~F.coalesce(ts_sentinel, F.lit(False)), F.col("parsed_ts"))

    def failed_text(c: str) -> F.Column:
        raw, num = F.col(f"raw_{c}"), F.col(f"num_{c}")
        return F.when(_failed(raw, sentinels.is_sentinel_parsed(raw, num), num), raw)

    extras = F.map_from_entries(
        F.filter(
            F.transform(
                F.col("extra_cells"),
                lambda e: F.struct(e["header"].alias("key"), sentinels.value_parsed(e["num"]).alias("value")),
            ),
            lambda e: e["value"].isNotNull(),
        )
    )
    extra_failed = F.transform(
        F.filter(
            F.col("extra_cells"),
            lambda e: _failed(e["raw"], sentinels.is_sentinel_parsed(e["raw"], e["num"]), e["num"]),
        ),
        lambda e: F.struct(e["header"].alias("header"), e["raw"].alias("raw")),
    )
    typed = parsed.select(
        "batch_no",
        "archive",
        "member",
        "line_no",
        "asset",
        ts.alias("ts"),
        *[sentinels.value_parsed(F.col(f"num_{c}")).alias(c) for c in SIGNALS],
        extras.alias("extras"),
        F.when(_failed(F.col("raw_ts"), ts_sentinel, F.col("parsed_ts")), F.col("raw_ts")).alias("failed_ts"),
        *[failed_text(c).alias(f"failed_{c}") for c in SIGNALS],
        extra_failed.alias("extra_failed"),
    )
    return typed.withColumn("empty", _is_empty_line())


def _is_empty_line() -> F.Column:
    no_signal = F.lit(True)
    for c in SIGNALS:
        no_signal = no_signal & F.col(c).isNull()
    return no_signal & (F.size("extras") == 0)


def clean_readings(lines: DataFrame) -> DataFrame:
    """Typed readings without the lines that carry no measurement at all."""
    return lines.where(~F.col("empty")).select(*READING_COLUMNS)


def drop_empty_rows(lines: DataFrame) -> DataFrame:
    """The data lines the history leaves out: no signal and no extra value."""
    return lines.where(F.col("empty")).select("archive", "member", "line_no", "asset")


# One letter per kind of cell, and the column that counts it.
CELL_KINDS = {"e": "n_empty", "s": "n_sentinel", "f": "n_failed", "v": "n_valid"}


def _cell_kind(raw: F.Column, sentinels: Sentinels, parsed: F.Column) -> F.Column:
    """The letter of ``CELL_KINDS`` for one cell."""
    return (
        F.when(raw.isNull() | (F.trim(raw) == ""), F.lit("e"))
        .when(sentinels.is_sentinel_parsed(raw, parsed), F.lit("s"))
        .when(parsed.isNull(), F.lit("f"))
        .otherwise(F.lit("v"))
    )


def unparsed_cells_report(lines: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per (archive, member, asset, header): the count of failed cells and the smallest one.

    Signals are counted in wide form and stacked after aggregation; the
    chosen header of each canonical signal comes from the resolved headers.
    """
    wide = lines.groupBy(*SHARE).agg(
        *[
            F.struct(
                F.lit(c).alias("canonical"),
                F.count(f"failed_{c}").alias("n_failed"),
                F.min(f"failed_{c}").alias("example"),
            ).alias(f"f_{c}")
            for c in TS_AND_SIGNALS
        ]
    )
    stacked = wide.select(*SHARE, F.explode(F.array(*[F.col(f"f_{c}") for c in TS_AND_SIGNALS])).alias("f")).select(
        *SHARE, "f.*"
    )
    signals = (
        stacked.where(F.col("n_failed") > 0)
        .join(resolved.select(*SHARE, "canonical", "header"), [*SHARE, "canonical"])
        .select(*SHARE, "header", "n_failed", "example")
    )
    extras = (
        lines.where(F.size("extra_failed") > 0)
        .select(*SHARE, F.explode("extra_failed").alias("f"))
        .groupBy(*SHARE, F.col("f.header").alias("header"))
        .agg(F.count(F.lit(1)).alias("n_failed"), F.min("f.raw").alias("example"))
    )
    return (
        signals.unionByName(extras)
        .groupBy(*SHARE, "header")
        .agg(F.sum("n_failed").cast("long").alias("n_failed"), F.min("example").alias("example"))
    )


def signal_quality_monthly(cells: DataFrame, sentinels: Sentinels) -> DataFrame:
    """Cell quality per (asset, month, canonical): empty, sentinel, failed, valid.

    Every cell at a chosen position counts, ts excluded; a line too short
    for the position counts as empty.  A line is judged to a short text with
    one letter per signal.  Lines of an engine and month with equal texts are
    counted together, and only these counts are stacked by signal.
    """
    parsed = cells.select(
        "asset",
        "raw_ts",
        *[F.col(f"{part}_{c}") for c in SIGNALS for part in ("pos", "raw")],
        *[numeric_value(F.col(f"raw_{c}")).alias(f"num_{c}") for c in SIGNALS],
    )
    raw_ts = F.col("raw_ts")
    ts = F.when(~F.coalesce(sentinels.is_sentinel(raw_ts), F.lit(False)), parse_sample_time(raw_ts))
    kinds = [
        F.when(F.col(f"pos_{c}").isNull(), F.lit("-")).otherwise(_cell_kind(F.col(f"raw_{c}"), sentinels, F.col(f"num_{c}")))
        for c in SIGNALS
    ]
    judged = parsed.select("asset", month_start(ts).alias("month"), F.concat(*kinds).alias("kinds"))
    counted = judged.groupBy("asset", "month", "kinds").agg(F.count(F.lit(1)).alias("n"))
    by_signal = F.array(
        *[F.struct(F.lit(c).alias("canonical"), F.substring("kinds", i, 1).alias("kind")) for i, c in enumerate(SIGNALS, 1)]
    )
    stacked = counted.select("asset", "month", "n", F.explode(by_signal).alias("q")).select("asset", "month", "n", "q.*")
    return (
        stacked.where(F.col("kind") != "-")
        .groupBy("asset", "month", "canonical")
        .agg(
            F.sum("n").alias("n_cells"),
            *[F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(name) for kind, name in CELL_KINDS.items()],
        )
    )
