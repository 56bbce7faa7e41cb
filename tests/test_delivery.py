"""Tests for delivered workbooks, read back using only a ZIP reader and an XML parser."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.etree.ElementTree import fromstring
from zipfile import ZipFile

from lotcheck.jobs.delivery import WORKBOOKS, read_delivered_rows
from lotcheck.jobs.workbooks import UPLOAD_SUMMARY, run_workbooks
from lotcheck.operators.review import REVIEWER_COLUMNS
from lotcheck.queries import inputs
from lotcheck.sheets import BAGS, BATCHES, SHEETS, WEIGHT_COLUMNS
from lotcheck.sources.tables import raw_table_name, read_cleaned
from lotcheck.sources.workbook_output import Worksheet, write_workbooks
from lotcheck.sources.workbooks import UPLOAD_SCHEMA
from tests.compare import assert_same_rows
from tests.samples import RUN_TIME, mounted
from tests.test_folders import put
from tests.test_workbooks import build_text_rows_xml, build_workbook

WORKSHEET_TITLES = [
    *(sheet.cleaned_name for sheet in SHEETS),
    "VALIDATION_QUEUE",
    "AUTOMATION_LOG",
]


def read_workbook_rows(path):
    """Return the data rows keyed by worksheet title, with numeric cells parsed as decimals."""

    def parse_row(row):
        cells = {
            cell.get("r"): (cell.get("t"), "".join(cell.itertext())) for cell in row
        }
        return {
            re.sub(r"\d", "", ref): text if cell_type else Decimal(text)
            for ref, (cell_type, text) in cells.items()
        }

    with ZipFile(path) as archive:
        parts = {name: fromstring(archive.read(name)) for name in archive.namelist()}
    assert not any(part.findall(".//{*}f") for part in parts.values())
    worksheets = {}
    for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet"):
        rows = parts[f"xl/worksheets/sheet{sheet.get('sheetId')}.xml"].iterfind(
            ".//{*}row"
        )
        header, *data = map(parse_row, rows)
        records = [
            {name: row.get(letters) for letters, name in header.items()} for row in data
        ]
        worksheets[sheet.get("name")] = records
    return worksheets


def test_delivers_rows_findings_and_log_per_accepted_upload(spark, store, year_dir):
    uploads_df = inputs.table(spark, year_dir, "workbook_uploads", UPLOAD_SCHEMA)
    run = run_workbooks(spark, uploads_df, store.folder, RUN_TIME, send_back=True)

    expected, row_counts = [], Counter()
    for sheet, cleaned_df in zip(SHEETS, read_cleaned(store).values()):
        lineage_df = (
            store.subfolder("raw")
            .read(raw_table_name(sheet))
            .select("row_id", "upload_id")
        )
        for row in sorted(cleaned_df.join(lineage_df, "row_id").collect()):
            sheet_key = (row.upload_id, sheet.cleaned_name)
            notes = row.asDict().get("notes")
            row_counts[sheet_key] += 1
            non_empty_count = sum(row[name] not in (None, "") for name in sheet.columns)
            summary = (
                row[sheet.record_id] or "",
                row.entry_time,
                row[WEIGHT_COLUMNS[sheet]],
                notes,
                non_empty_count,
            )
            expected.append((*sheet_key, row_counts[sheet_key] + 1, *summary))
    assert_same_rows(read_delivered_rows(store), expected)

    workbooks = {
        int(file.stem): read_workbook_rows(file)
        for file in Path(store.path(WORKBOOKS)).glob("*.xlsx")
    }
    assert all(list(workbook) == WORKSHEET_TITLES for workbook in workbooks.values())
    log_rows = [
        (n, *[*row.values()][1:])
        for n, workbook in workbooks.items()
        for row in workbook[WORKSHEET_TITLES[-1]]
    ]
    assert_same_rows(log_rows, run.reports.read(UPLOAD_SUMMARY))
    for workbook in workbooks.values():
        entries, log = workbook["VALIDATION_QUEUE"], workbook["AUTOMATION_LOG"]
        assert len(entries) == sum(row["anomalies_detected"] for row in log)
        assert not any(entry[name] for entry in entries for name in REVIEWER_COLUMNS)


def test_edge_case_cells_round_trip_and_rerun_overwrites_files(spark, store, tmp_path):
    notes = " =SUM(A1)\t<b> & 🌱\r\n" + "long " * 4000
    escaped = notes.replace("&", "&amp;").replace("<", "&lt;").replace("\r", "&#13;")
    header = [
        "Timestamp",
        "activity_id",
        "biochar_amount_kg",
        "carbon_content_%",
        "notes",
    ]
    batches_xml = build_text_rows_xml(
        header,
        ["0205-01-02 3:04:05", "007", "999999999999,999999", "70", escaped],
        ["2018-11-04 00:30:59", "", "1e-6", "abc", ""],
    )
    uploads = {
        "kiln 1.xlsx": build_workbook({BATCHES.name: batches_xml}),
        "gone.xlsx": build_workbook(),
    }
    put(tmp_path / "in", uploads)
    run_workbooks(
        spark, mounted(tmp_path / "in"), mounted(store.folder), RUN_TIME, send_back=True
    )
    empty_workbook = read_workbook_rows(*Path(store.path(WORKBOOKS)).glob("gone-*"))
    assert list(map(len, empty_workbook.values())) == [0, 0, 0, 0, 0, 4]

    put(tmp_path / "in", {"gone.xlsx": build_workbook(without=[BAGS.name])})
    run_workbooks(
        spark, str(tmp_path / "in"), store.folder, datetime(2026, 1, 1), send_back=True
    )
    (file,) = Path(store.path(WORKBOOKS)).glob("*.xlsx")
    first_row = read_workbook_rows(file)[BATCHES.cleaned_name][0]
    assert list(first_row) == [
        *(field.header for field in BATCHES.fields),
        "_cleaning_note",
    ]
    max_decimal = Decimal("999999999999.999999")
    assert [first_row[name] for name in header] == [
        "0205-01-02 03:04:05",
        "007",
        max_decimal,
        70,
        notes,
    ]
    assert first_row["_cleaning_note"] == "auto-cleaned"
    assert_same_rows(
        read_delivered_rows(store).drop("upload_id", "worksheet"),
        [
            (2, "007", datetime(205, 1, 2, 3, 4, 5), max_decimal, notes, 5),
            (3, "", datetime(2018, 11, 4, 0, 30, 59), Decimal("0.000001"), None, 2),
        ],
    )


def test_rows_over_limit_overflow_to_additional_worksheets(spark, store):
    df = spark.range(5).selectExpr(
        "1 AS file", "id", f"DATE '{date(1900, 3, 1)}' AS day"
    )
    headers = {"day": "d", "id": "n"}
    worksheets = [
        Worksheet("b", df, headers, "-id"),
        Worksheet("a", df.limit(0), headers, "0"),
    ]
    write_workbooks(
        store, spark.sql("SELECT 1 AS file, 'x.xlsx' AS name"), worksheets, most_rows=3
    )
    workbook = read_workbook_rows(store.path("x.xlsx"))
    worksheet_values = [
        (title, [row["n"] for row in data]) for title, data in workbook.items()
    ]
    assert worksheet_values == [("b", [4, 3]), ("a", []), ("b 2", [2, 1]), ("b 3", [0])]
    assert workbook["b"][0]["d"] == 61
