"""Reader for alarm workbooks (.xlsx): a summary sheet and one sheet per unit.

An .xlsx file is a zip of XML parts.  The task that reads a workbook decodes
it, so its shared texts are parsed once and nothing is shuffled; the format
itself limits a sheet to about a million rows.  Exporters differ in the order
of sheets and columns, so sheets are told apart by their header texts, and
each cell is taken by its own sheet's header.  Sheets with other headers are
left out.

Decoding yields one row of texts per sheet row; ``summary_table`` and
``unit_rows_table`` turn them into typed tables.  A workbook that cannot be
read gives one row with an ``error`` and none of its sheets' rows.
"""

from __future__ import annotations

import io
import posixpath
import sys
import xml.etree.ElementTree as ET
import zipfile
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.text import NUMBER_PATTERN
from fleetlake.sources.landing import delivery_of, file_name

# The decoders run in Python tasks; shipping this module by value lets the
# executors run them without the package installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Header texts of the summary sheet and of the unit sheets, by output column.
SUMMARY_HEADERS = {
    "unit_name": "Unit Name",
    "high_count": "High Severity Count",
    "medium_count": "Medium Severity Count",
    "low_count": "Low Severity Count",
}
UNIT_HEADERS = {
    "sample_time": "Sample Time",
    "type": "Type",
    "source": "Source",
    "code": "Code",
    "severity": "Severity",
    "description": "Description",
}
# A sheet is of a kind if it has these headers at least.
KINDS = {"summary": (SUMMARY_HEADERS, {"unit_name", "high_count"}), "unit": (UNIT_HEADERS, {"sample_time", "code"})}
TEXTS = [*SUMMARY_HEADERS, *UNIT_HEADERS]
ROW_SCHEMA = "batch_no bigint, workbook string, kind string, sheet string, row_no bigint, error string, " + ", ".join(f"{c} string" for c in TEXTS)
# Sheet rows that a task holds before it passes them on.
HELD_ROWS = 20_000
# Day 0 of Excel's date serials is 1899-12-30; 1970-01-01 is serial 25569.
EXCEL_UNIX_EPOCH = 25569


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``B7`` or ``AA12``."""
    index = 0
    for ch in ref:
        if not ch.isalpha():
            break
        index = index * 26 + (ord(ch.upper()) - ord("A") + 1)
    return index - 1


def _text_of(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{MAIN_NS}t"))


def shared_strings(data: bytes | None) -> list[str]:
    if not data:
        return []
    return [_text_of(si) for si in ET.fromstring(data).iter(f"{MAIN_NS}si")]


def sheet_rows(sheet_xml: bytes, strings: list[str]):
    """(row_no, cells) for every row of one worksheet part."""
    for _, row in ET.iterparse(io.BytesIO(sheet_xml)):
        if row.tag != f"{MAIN_NS}row":
            continue
        cells: list[str | None] = []
        for pos, c in enumerate(row.findall(f"{MAIN_NS}c")):
            ref = c.get("r")
            col = column_index(ref) if ref else pos
            kind = c.get("t", "n")
            v = c.find(f"{MAIN_NS}v")
            if kind == "s":
                value = strings[int(v.text)] if v is not None and v.text is not None else None
            elif kind == "inlineStr":
                is_ = c.find(f"{MAIN_NS}is")
                value = _text_of(is_) if is_ is not None else None
            elif kind == "b":
                value = None if v is None or v.text is None else ("TRUE" if v.text == "1" else "FALSE")
            else:
                value = None if v is None else v.text
            if col >= len(cells):
                cells.extend([None] * (col + 1 - len(cells)))
            cells[col] = value
        yield int(row.get("r")) - 1, cells
        row.clear()


def workbook_sheets(content: bytes):
    """(sheet name, rows as in ``sheet_rows``) of one .xlsx file."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
        strings = shared_strings(z.read("xl/sharedStrings.xml") if "xl/sharedStrings.xml" in names else None)
        for sheet in book.iter(f"{MAIN_NS}sheet"):
            target = targets[sheet.get(f"{DOC_REL_NS}id")]
            part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            if part in names:
                yield sheet.get("name"), sheet_rows(z.read(part), strings)


def sheet_layout(header: list[str | None]) -> tuple[str, dict[str, int]] | None:
    """A sheet's kind and the position of each known column, or None for a sheet of no kind."""
    texts = [(text or "").strip() for text in header]
    for kind, (headers, needed) in KINDS.items():
        at = {column: texts.index(text) for column, text in headers.items() if text in texts}
        if needed <= at.keys():
            return kind, at
    return None


def workbook_rows(content: bytes):
    """The rows of all summary and unit sheets of one .xlsx file; blank ones are left out."""
    for sheet, rows in workbook_sheets(content):
        layout = None
        for row_no, cells in rows:
            if not any(cells):
                continue
            if layout is None:
                layout = sheet_layout(cells)
                if layout is None:
                    break
                continue
            kind, at = layout
            yield {"kind": kind, "sheet": sheet, "row_no": row_no} | {c: cells[i] for c, i in at.items() if i < len(cells)}


def _decode(batches):
    for batch in batches:
        for batch_no, workbook, content in zip(batch["batch_no"], batch["workbook"], batch["content"]):
            known = {"batch_no": None if pd.isna(batch_no) else int(batch_no), "workbook": workbook}
            held = []
            try:
                for row in workbook_rows(content):
                    held.append(row)
                    if len(held) >= HELD_ROWS:
                        yield _frame(held, known)
                        held = []
            except (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, IndexError, ValueError, EOFError) as problem:
                held.append({"error": f"{type(problem).__name__}: {problem}"})
            yield _frame(held, known)


def _frame(rows: list[dict], known: dict) -> pd.DataFrame:
    columns = ["kind", "sheet", "row_no", "error", *TEXTS]
    made = {c: pd.Series([row.get(c) for row in rows], dtype="object") for c in columns}
    return pd.DataFrame({**{c: pd.Series([value] * len(rows), dtype="object") for c, value in known.items()}, **made})


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Every summary and unit row of the workbooks, as texts, and an error row for each that cannot be read.

    ``files`` has ``batch_no``, ``workbook`` (the file's name) and ``content``.
    A workbook that breaks off may give some rows before its error row; the
    tables below leave them out.
    """
    return files.select("batch_no", "workbook", "content").mapInPandas(_decode, ROW_SCHEMA)


def read_workbooks(spark: SparkSession, *paths: str) -> DataFrame:
    """The .xlsx files in some folders, as ``decode_workbooks`` takes them."""
    books = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(list(paths))
    return books.select(delivery_of(F.col("path")).alias("batch_no"), file_name(F.col("path")).alias("workbook"), "content")


def unreadable_workbooks(rows: DataFrame) -> DataFrame:
    """The workbooks that cannot be read, with the reason."""
    return rows.where(F.col("error").isNotNull()).select("batch_no", F.col("workbook").alias("file"), F.lit(None).cast("string").alias("member"), F.col("error").alias("reason"))


def _readable(rows: DataFrame, kind: str) -> DataFrame:
    broken = unreadable_workbooks(rows).select(F.col("batch_no").alias("_b"), F.col("file").alias("_f"))
    same = F.col("batch_no").eqNullSafe(F.col("_b")) & (F.col("workbook") == F.col("_f"))
    return rows.where(F.col("kind") == kind).join(broken, same, "left_anti")


def _count(raw: Column) -> Column:
    text = F.trim(raw)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).cast("long")


def cell_time(raw: Column) -> Column:
    """A time cell: an Excel date serial, or ISO text such as ``2023-01-02 05:16:25.986476``.

    Date serials are exact to about a microsecond only, so one that lies less
    than that before a whole second is read as that second.
    """
    text = F.trim(raw)
    serial = text.try_cast("double")
    micros = F.round((serial - F.lit(EXCEL_UNIX_EPOCH)) * F.lit(86_400_000_000.0)).cast("long")
    micros = micros + F.when(F.pmod(micros, F.lit(1_000_000)) == 999_999, 1).otherwise(0)
    return F.when(text.rlike(NUMBER_PATTERN), F.timestamp_micros(micros)).otherwise(text.try_cast("timestamp"))


def _plain_code(raw: Column) -> Column:
    """A code of digits that was stored as a number, without the decimals a number may carry."""
    return F.regexp_replace(raw, r"^(\d+)\.0+$", "$1")


def summary_table(rows: DataFrame) -> DataFrame:
    """The summary sheets of readable workbooks, in the columns of the ``alarm_summary`` table."""
    return _readable(rows, "summary").select(
        "workbook", "batch_no", "row_no", "unit_name", *(_count(F.col(c)).alias(c) for c in ("high_count", "medium_count", "low_count"))
    )


def unit_rows_table(rows: DataFrame) -> DataFrame:
    """The unit sheets of readable workbooks, in the columns of the ``alarm_rows`` table."""
    return _readable(rows, "unit").select(
        "workbook", "batch_no", "sheet", "row_no", cell_time(F.col("sample_time")).alias("sample_time"),
        "type", "source", _plain_code(F.col("code")).alias("code"), "severity", "description",
    )
