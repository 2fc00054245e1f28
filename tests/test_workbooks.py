"""Alarm workbook reader: .xlsx parts decoded into typed rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from fleetlake.sources.workbooks import cell_time, column_index, decode_workbooks, read_workbooks, summary_table, unit_rows_table, unreadable_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _write_book(path: str) -> None:
    """A small made-up workbook: shared and inline strings, a date serial, a gap column."""
    summary = (
        f'<worksheet xmlns="{MAIN}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
        '<c r="C1" t="inlineStr"><is><t>Medium Severity Count</t></is></c><c r="D1" t="inlineStr"><is><t>Low Severity Count</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>3</v></c><c r="D2"><v>1</v></c></row>'
        "</sheetData></worksheet>"
    )
    unit = (
        f'<worksheet xmlns="{MAIN}"><sheetData>'
        '<row r="1">'
        + "".join(
            f'<c r="{col}1" t="inlineStr"><is><t>{name}</t></is></c>'
            for col, name in zip("ABCDEF", ["Sample Time", "Type", "Source", "Code", "Severity", "Description"])
        )
        + "</row>"
        # 45292.5 is 2024-01-01 12:00 as an Excel date serial
        '<row r="5"><c r="A5"><v>45292.5</v></c><c r="D5" t="inlineStr"><is><t>E1</t></is></c>'
        '<c r="F5" t="inlineStr"><is><r><t>Oil </t></r><r><t>low</t></r></is></c></row>'
        '<row r="6"><c r="A6" t="str"><v>2024-01-02 03:04:05.123456</v></c><c r="E6" t="b"><v>1</v></c></row>'
        "</sheetData></worksheet>"
    )
    strings = f'<sst xmlns="{MAIN}"><si><t>Unit Name</t></si><si><r><t>High Severity</t></r><r><t> Count</t></r></si><si><t>ME-AB12CD34</t></si></sst>'
    book = (
        f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
        '<sheet name="Legend" sheetId="3" r:id="rId3"/>'
        '<sheet name="ME-AB12CD34" sheetId="2" r:id="rId2"/><sheet name="Overview" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>"
    )
    rels = (
        f'<Relationships xmlns="{PKG}">'
        f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="rId3" Type="{REL}/worksheet" Target="worksheets/sheet3.xml"/>'
        "</Relationships>"
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", summary)
        z.writestr("xl/worksheets/sheet2.xml", unit)
        z.writestr("xl/worksheets/sheet3.xml", unit.replace("Sample Time", "Colour"))
        z.writestr("xl/sharedStrings.xml", strings)


def test_column_index():
    assert [column_index(r) for r in ["A1", "Z9", "AA10", "AZ1", "BA2"]] == [0, 25, 26, 51, 52]


def test_sheets_are_told_apart_by_their_headers_and_broken_files_set_aside(spark):
    root = tempfile.mkdtemp(prefix="books-")
    folder = os.path.join(root, "12")
    os.mkdir(folder)
    _write_book(os.path.join(folder, "alarms (1).xlsx"))
    with open(os.path.join(folder, "alarms (1).xlsx"), "rb") as whole, open(os.path.join(folder, "cut.xlsx"), "wb") as cut:
        cut.write(whole.read()[:600])
    decoded = decode_workbooks(read_workbooks(spark, folder)).cache()
    assert [tuple(r) for r in summary_table(decoded).collect()] == [("alarms (1).xlsx", 12, 1, "ME-AB12CD34", 3, None, 1)]
    rows = sorted((tuple(r) for r in unit_rows_table(decoded).collect()), key=lambda r: r[3])
    book = ("alarms (1).xlsx", 12, "ME-AB12CD34")
    assert rows == [
        (*book, 4, dt.datetime(2024, 1, 1, 12, 0), None, None, "E1", None, "Oil low"),
        (*book, 5, dt.datetime(2024, 1, 2, 3, 4, 5, 123456), None, None, None, "TRUE", None),
    ]
    assert [(r.batch_no, r.file) for r in unreadable_workbooks(decoded).collect()] == [(12, "cut.xlsx")]


def test_a_whole_second_stays_in_its_second(spark):
    # Dates as exporters store them: days since 1899-12-30 as a double.
    start = dt.datetime(2024, 5, 17)
    times = [start + dt.timedelta(seconds=n) for n in range(0, 86_400, 61)]
    serials = [((t - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1), t) for t in times]
    frame = spark.createDataFrame([(repr(serial), t) for serial, t in serials], "raw string, t timestamp")
    assert frame.where(F.date_trunc("second", cell_time(F.col("raw"))) != F.col("t")).count() == 0
