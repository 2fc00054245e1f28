"""Alarm events: active units, cleaning, de-duplication and alarm analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.calendar import month_start, second_of
from fleetlake.functions.text import serial_from_unit_name
from fleetlake.operators.rules import Sentinels
from fleetlake.operators.sequences import running_count, with_previous
from fleetlake.schema import EVENT_COLUMNS
from fleetlake.sources.stage import stage

TEXT_CELLS = ("type", "source", "severity", "description")
EVENT_KEY = list(EVENT_COLUMNS)


def summary_rows(alarm_summary: DataFrame) -> DataFrame:
    """Summary rows once each (copies of a (workbook, row_no) collapse), with their total."""
    rows = alarm_summary.dropDuplicates(["workbook", "row_no"])
    total = (
        F.coalesce(F.col("high_count"), F.lit(0))
        + F.coalesce(F.col("medium_count"), F.lit(0))
        + F.coalesce(F.col("low_count"), F.lit(0))
    )
    return rows.withColumn("total", total.cast("long"))


def active_event_units(alarm_summary: DataFrame) -> DataFrame:
    """Per workbook, the units other than 'Totals' whose summary counts add up above 0."""
    rows = summary_rows(alarm_summary).where((F.col("unit_name") != "Totals") & (F.col("total") > 0))
    return rows.groupBy("workbook", "unit_name").agg(F.max("total").alias("total"))


def asset_from_unit_name(alarm_rows: DataFrame) -> DataFrame:
    """Each alarm sheet with the serial in the last eight characters of its name."""
    return alarm_rows.select("workbook", "sheet").distinct().withColumn("asset", serial_from_unit_name(F.col("sheet")))


def clean_events(
    alarm_summary: DataFrame,
    alarm_rows: DataFrame,
    asset_registry: DataFrame,
    sentinels: Sentinels,
    one_per_row: bool = True,
) -> DataFrame:
    """Alarm rows of active, registered units, listed alarms dropped and listed cells blanked.

    Copies of a sheet row (same workbook, sheet and row_no) collapse to one
    row.  Callers that only need distinct events pass ``one_per_row=False``:
    copies are identical, so the final distinct removes them in its
    map-side partial aggregation and the full shuffle of the alarm rows
    by row key is saved.
    """
    active = active_event_units(alarm_summary).select("workbook", F.col("unit_name").alias("sheet"))
    registered = asset_registry.select(F.col("serial").alias("asset")).distinct()
    source = alarm_rows.dropDuplicates(["workbook", "sheet", "row_no"]) if one_per_row else alarm_rows
    rows = (
        source
        .join(active, ["workbook", "sheet"], "left_semi")
        .withColumn("asset", serial_from_unit_name(F.col("sheet")))
        .join(registered, "asset", "left_semi")
    )
    listed = F.col("code").isin(sentinels.texts) if sentinels.texts else F.lit(False)
    kept = rows.where(F.col("code").isNotNull() & ~listed)
    return kept.select(
        "workbook",
        "sheet",
        "row_no",
        "asset",
        F.col("sample_time").cast("timestamp").alias("sample_time"),
        *[sentinels.text(F.col(c)).alias(c) for c in ("type", "source")],
        "code",
        *[sentinels.text(F.col(c)).alias(c) for c in ("severity", "description")],
    )


def dedup_events(clean: DataFrame) -> DataFrame:
    """One event per distinct (asset, second, attributes) with its copy count and first workbook."""
    keyed = clean.withColumn("ts", second_of(F.col("sample_time")))
    return keyed.groupBy(*EVENT_KEY).agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("workbook").alias("first_workbook")
    )


def distinct_events(clean: DataFrame) -> DataFrame:
    """The events table: distinct rows over the seven event columns."""
    return clean.withColumn("ts", second_of(F.col("sample_time"))).select(*EVENT_KEY).distinct()


def unregistered_units(alarm_summary: DataFrame, alarm_rows: DataFrame, asset_registry: DataFrame) -> DataFrame:
    """Serials of active alarm sheets that the registry lacks, with their sheet count."""
    active = active_event_units(alarm_summary).select("workbook", F.col("unit_name").alias("sheet"))
    sheets = alarm_rows.select("workbook", "sheet").distinct().join(active, ["workbook", "sheet"], "left_semi")
    registered = asset_registry.select(F.col("serial").alias("asset")).distinct()
    return (
        sheets.withColumn("asset", serial_from_unit_name(F.col("sheet")))
        .join(registered, "asset", "left_anti")
        .groupBy("asset")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def alarm_counts_by_month(events: DataFrame) -> DataFrame:
    return events.groupBy("asset", month_start(F.col("ts")).alias("month"), "severity").agg(
        F.count(F.lit(1)).alias("n")
    )


def alarm_rate_hourly(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy("asset", F.date_trunc("hour", F.col("ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_alarm_codes(events: DataFrame, registry_dim: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent codes per model (null model is a group of its own)."""
    models = registry_dim.select(F.col("serial").alias("asset"), "model")
    counts = events.join(models, "asset", "left").groupBy("model", "code").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("model").orderBy(F.col("n").desc(), F.col("code").asc()))
    )
    return ranked.where(F.col("rank") <= k).select("model", F.col("rank").cast("int"), "code", "n")


def alarm_summary_mismatch(alarm_summary: DataFrame, alarm_rows: DataFrame) -> DataFrame:
    """Summary rows whose counts disagree with their sheets, and disagreeing 'Totals' rows."""
    rows = summary_rows(alarm_summary)
    sheet_rows = (
        alarm_rows.select("workbook", "sheet", "row_no")
        .distinct()
        .groupBy("workbook", F.col("sheet").alias("unit_name"))
        .agg(F.count(F.lit(1)).alias("sheet_rows"))
    )
    units = rows.where(F.col("unit_name") != "Totals")
    per_unit = (
        units.join(sheet_rows, ["workbook", "unit_name"], "left")
        .select("workbook", "unit_name", F.col("total").alias("summary_total"), F.coalesce("sheet_rows", F.lit(0)).alias("sheet_rows"))
        .where(F.col("summary_total") != F.col("sheet_rows"))
    )
    unit_sums = units.groupBy("workbook").agg(F.sum("total").alias("sheet_rows"))
    totals = (
        rows.where(F.col("unit_name") == "Totals")
        .join(unit_sums, "workbook", "left")
        .select("workbook", "unit_name", F.col("total").alias("summary_total"), F.coalesce("sheet_rows", F.lit(0)).alias("sheet_rows"))
        .where(F.col("summary_total") != F.col("sheet_rows"))
    )
    return per_unit.unionByName(totals).select(
        "workbook", "unit_name", F.col("summary_total").cast("long"), F.col("sheet_rows").cast("long")
    )


READING = ("reading_ts", "load", "coolant_temp", "oil_press", "exh_diff")


def alarm_context(events: DataFrame, history: DataFrame, lookback_minutes: int = 60) -> DataFrame:
    """Each event with the engine's latest reading at or before it, within the look-back.

    Events and readings are put in order together, an hour of an engine at a
    time, and each event takes the last reading before it.  An event without
    one in its own hour takes the last reading of the hours that the look-back
    reaches.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("hour")
    readings = history.where(F.col("ts").isNotNull())
    reading = F.struct(F.col("ts").alias("reading_ts"), *READING[1:]).alias("reading")
    readings = readings.select("asset", "ts", hour, reading)
    alarms = events.where(F.col("ts").isNotNull()).select("asset", "ts", hour, F.struct(*EVENT_KEY).alias("event"))
    so_far = Window.partitionBy("asset", "hour").orderBy("ts", F.col("event").isNotNull())
    both = readings.unionByName(alarms, allowMissingColumns=True)
    own = both.withColumn("reading", F.last("reading", ignorenulls=True).over(so_far)).where(F.col("event").isNotNull())
    last = readings.groupBy("asset", "hour").agg(F.max_by("reading", "ts").alias("before"))
    reach = F.explode(F.sequence(F.lit(1), F.lit(-(-lookback_minutes // 60)))).alias("on")
    last = last.select("*", reach).groupBy("asset", (F.col("hour") + F.col("on")).alias("hour"))
    last = last.agg(F.max_by("before", "before.reading_ts").alias("before"))
    found = own.join(last, ["asset", "hour"], "left").select("event", "ts", F.coalesce("reading", "before").alias("reading"))
    near = F.unix_seconds("ts") - F.unix_seconds("reading.reading_ts") <= lookback_minutes * 60
    return found.select("event.*", *(F.when(near, F.col(f"reading.{c}")).alias(c) for c in READING))


def alarm_bursts(events: DataFrame, quiet_minutes: int = 60) -> DataFrame:
    """Runs of an engine's alarms at most ``quiet_minutes`` apart, with their number and distinct codes.

    Alarms of the same second are counted together first, so bursts are cut
    over one row per second, a day at a time.
    """
    dated = events.where(F.col("ts").isNotNull())
    seconds = dated.groupBy("asset", "ts").agg(F.count("*").alias("n"), F.collect_set("code").alias("codes"))
    rows = with_previous(seconds, "asset", "ts", [])
    quiet = F.unix_seconds("ts") - F.unix_seconds("prev_ts") > quiet_minutes * 60
    rows = running_count(rows.withColumn("starts", F.col("prev_ts").isNull() | quiet), "asset", "ts", "starts", "burst")
    return rows.groupBy("asset", "burst").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("n").alias("n_alarms"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("codes"),
    ).drop("burst")


def alarm_precursors(events: DataFrame, window_hours: int = 24) -> DataFrame:
    """How often each code is followed, on the same engine, by a high-severity alarm of another code.

    ``lift`` compares a code's share of followed alarms with that of all alarms.
    Time is cut into blocks as long as the window.  An alarm's window is then
    the rest of its own block and the beginning of the next, where the smallest
    and the greatest code so far tell whether there is another code than its own.
    """
    span = window_hours * 3600
    own = F.struct(F.col("second").alias("at"), F.lit(False).alias("next"), F.when(F.col("high"), F.col("code")).alias("high_code"))
    reach = F.struct((F.col("second") + span).alias("at"), F.lit(True).alias("next"), F.lit(None).cast("string").alias("high_code"))
    alarms = events.where(F.col("ts").isNotNull()).groupBy("asset", "code", F.unix_seconds("ts").alias("second")).agg(
        F.count("*").alias("n"), F.coalesce(F.max(F.col("severity") == "High"), F.lit(False)).alias("high"),
    )
    looks = alarms.select("asset", "code", "second", "n", F.explode(F.array(own, reach)).alias("look")).select("*", "look.*")
    block = Window.partitionBy("asset", F.floor(F.col("at") / span))
    later = block.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    so_far = block.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def other_code(frame) -> Column:
        return (F.min("high_code").over(frame) != F.col("code")) | (F.max("high_code").over(frame) != F.col("code"))

    looks = looks.withColumns({"later": other_code(later), "so_far": other_code(so_far)})
    hit = F.coalesce(F.when(F.col("next"), F.col("so_far")).otherwise(F.col("later")), F.lit(False))
    followed = looks.groupBy("asset", "code", "second").agg(F.first("n").alias("n"), F.max(hit).alias("followed"))
    codes = stage(followed.groupBy("code").agg(
        F.sum("n").alias("n_alarms"), F.coalesce(F.sum(F.when(F.col("followed"), F.col("n"))), F.lit(0)).alias("n_followed"),
    ), "precursors")
    overall = codes.agg(F.sum("n_followed") / F.sum("n_alarms")).scalar()
    share = F.col("n_followed") / F.col("n_alarms")
    return codes.select("code", "n_alarms", "n_followed", share.alias("share"), F.try_divide(share, overall).alias("lift"))
