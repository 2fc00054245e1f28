"""Header rules against a plain reading of the rule sheets, on random made-up log files."""

from __future__ import annotations

import random

import pytest

from fleetlake.operators.headers import member_headers, registered_assets_only
from fleetlake.operators.ingest import LogIngest
from fleetlake.sources.tables import open_tables

ALIASES = [
    ("Time", "ts", 1, True), ("Load A", "load", 1, True), ("Load B", "load", 2, True), ("Speed", "rpm", 1, True),
    ("Hours", "smh", 1, False), ("Hours old", "smh", 2, False),
]
OVERRIDES = [("MAIN0001", "Odd load", "load"), ("MAIN0001", "Hours old", "rpm"), ("MAIN0001", "Absent", "smh"), ("MAIN0002", "Speed", "load"), ("MAIN0002", "Load B", "load")]
SPLITS = [("MAIN0001", "CHILD001", "PS", 1), ("MAIN0001", "CHILD002", "ST", 2), ("MAIN0002", "CHILD003", "PS", 1)]
PROFILES = [("MAIN0001", "cylinder"), ("CHILD001", "generator"), ("CHILD003", "generator")]
COLUMNS = [("cylinder", "Port 1", True), ("cylinder", "Port 2", True), ("generator", "Volts PS", False), ("generator", "Load B", False)]
REGISTRY = ["MAIN0001", "CHILD001", "CHILD003"]
TEXTS = ["Time", "Load A", "Load B", "Speed", "Hours", "Hours old", "Odd load", "Port 1", "Port 2", "Volts PS", "Speed PS ST", "Hours ST", "Speed ", "x"]


@pytest.fixture(scope="module")
def logs() -> dict[str, list[str]]:
    draw = random.Random(2)
    names = ["a/MAIN0001.csv", "b MAIN0001.CSV", "MAIN0002.csv", "x_OTHER001.csv", "short.csv"]
    return {f"{n}/{name}": draw.choices(TEXTS, k=draw.randint(1, 12)) for n in range(8) for name in names}


@pytest.fixture(scope="module")
def ingest(spark, logs) -> LogIngest:
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    lines = [("z", 1, member, line, cells) for member, header in logs.items() for line, cells in enumerate([header, ["1"], ["2"]])]
    tables = open_tables(
        spark, "",
        sensor_lines=table(lines, "archive string, batch_no bigint, member string, line_no bigint, cells array<string>"),
        header_aliases=table(ALIASES, "header string, canonical string, priority int, essential boolean"),
        header_overrides=table(OVERRIDES, "serial string, source_header string, target string"),
        split_rules=table(SPLITS, "parent string, child string, keyword string, rule_order int"),
        asset_profiles=table(PROFILES, "serial string, profile string"),
        profile_columns=table(COLUMNS, "profile string, header string, is_port_temp boolean"),
        asset_registry=table([(serial, "M", n) for n, serial in enumerate(REGISTRY)], "serial string, model string, row_no bigint"),
    )
    return LogIngest(tables)


def serial_of(member: str) -> str | None:
    name = member.rpartition("/")[2]
    return name[-12:-4] if len(name) >= 12 else None


def shares_of(member: str, header: list[str]) -> dict[str | None, dict[str, int]]:
    """Per engine that a file feeds, its headers and the first position of each."""
    serial = serial_of(member)
    owners = [next((child for parent, child, keyword, _ in SPLITS if parent == serial and keyword in text), serial) for text in header]
    found: dict = {serial: {}} if serial else {}
    for engine in set(owners):
        for at, text in enumerate(header):
            if owners[at] == engine or (text == "Time" and engine != serial):
                found.setdefault(engine, {}).setdefault(text, at)
    return found


def resolve(engine: str, headers: dict[str, int]) -> dict[str, tuple[str, int, str]]:
    """The header chosen for each signal: a rename of this engine's own, else its first alias."""
    renamed = [(headers[source], source, target) for serial, source, target in OVERRIDES if serial == engine and source in headers]
    chosen = {}
    for at, source, target in sorted(renamed):
        chosen.setdefault(target, (source, at, "override"))
    taken = {source for _, source, _ in renamed}
    for header, canonical, _, _ in sorted(ALIASES, key=lambda alias: alias[2]):
        if header in headers and header not in taken:
            chosen.setdefault(canonical, (header, headers[header], "alias"))
    return chosen


def expected(logs):
    for member, header in logs.items():
        for engine, headers in shares_of(member, header).items():
            yield member, engine, headers, resolve(engine, headers)


def test_shared_logs_are_split_by_keyword(ingest, logs):
    found = {(r.member, r.asset, r.header, r.position) for r in ingest.first_positions.collect()}
    assert found == {(member, engine, text, at) for member, engine, headers, _ in expected(logs) for text, at in headers.items()}


def test_each_signal_gets_one_header(ingest, logs):
    found = {(r.member, r.asset, r.canonical, r.header, r.position, r.source) for r in ingest.resolved.collect() if r.asset}
    assert found == {(m, e, signal, *choice) for m, e, _, chosen in expected(logs) if e for signal, choice in chosen.items()}


def test_renames_apply_to_their_engine_where_the_header_is_present(ingest, logs):
    found = {(r.member, r.asset, r.target, r.source_header) for r in ingest.overrides.collect()}
    assert found == {(m, e, signal, c[0]) for m, e, _, chosen in expected(logs) for signal, c in chosen.items() if c[2] == "override"}


def test_registered_engines_and_their_missing_signals(ingest, logs):
    fed = [(m, e, chosen) for m, e, _, chosen in expected(logs) if e in REGISTRY]
    assert {(r.member, r.asset, r.n_lines) for r in ingest.registered.collect()} == {(m, e, 2) for m, e, _ in fed}
    missing = {(r.member, r.asset, r.canonical) for r in ingest.missing_essentials.collect()}
    assert missing == {(m, e, signal) for m, e, chosen in fed for signal in ("ts", "load", "rpm") if signal not in chosen}


def test_profile_columns_are_kept_for_their_engines(ingest, logs):
    kept = {
        (m, e, header, profile) for m, e, headers, chosen in expected(logs)
        for profile, header, _ in COLUMNS
        if (e, profile) in PROFILES and header in headers and header not in {c[0] for c in chosen.values()}
    }
    assert {(r.member, r.asset, r.header, r.profile) for r in ingest.kept_extras.collect()} == kept and kept


def test_registry_matching_is_exact(spark):
    fed = spark.createDataFrame([("z", "m", "main0001", 3), ("z", "m", "MAIN0001", 3)], "archive string, member string, asset string, n_lines int")
    registry = spark.createDataFrame([("MAIN0001",), ("MAIN0001",), (None,)], "serial string")
    assert [tuple(r) for r in registered_assets_only(fed, registry).collect()] == [("z", "m", "MAIN0001", 3)]


def test_a_file_without_a_header_line_has_no_headers(spark):
    members = spark.createDataFrame([("z", "a/MAIN0001.csv", 4, None)], "archive string, member string, n_lines bigint, header_cells array<string>")
    assert member_headers(members).count() == 0
