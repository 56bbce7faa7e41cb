"""Tests for workbook validation, ingestion and the end-to-end job. Corrupt files are synthetic."""

from __future__ import annotations

import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from xml.dom import minidom

import pytest

from lotcheck.jobs.workbooks import run_workbooks
from lotcheck.queries import files
from lotcheck.sheets import BAGS, SCANS, SHEET_NAMES
from lotcheck.sources.tables import read_cleaned
from lotcheck.sources.workbooks import (
    LINEAGE,
    REJECTED_WORKBOOKS,
    ingest_workbooks,
    validate_uploads,
)
from tests.compare import assert_same_rows, column
from tests.samples import RUN_TIME

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_workbook(
    worksheets=None, shared_strings_xml="", without=(), root_tag="workbook"
):
    """Return xlsx bytes with the given row XML per worksheet, leaving the other sheets empty."""
    worksheets = {name: "" for name in reversed(SHEET_NAMES) if name not in without} | (
        worksheets or {}
    )

    def build_relationships_xml(*relationships):
        elements = (
            f'<Relationship Id="{i}" Type="{RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
            for i, k, t in relationships
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    def build_document_xml(tag, body):
        return f'<{tag} xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{body}</{tag}>'

    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in worksheets)
    parts = {
        "_rels/.rels": build_relationships_xml(
            ("a", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": build_document_xml(
            root_tag, f"<sheets>{sheets_xml}</sheets>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("s", "sharedStrings", "texts.xml"),
            *((name, "worksheet", f"/xl/{name}.xml") for name in worksheets),
        ),
        "xl/texts.xml": build_document_xml("sst", shared_strings_xml),
    }
    for name, rows_xml in worksheets.items():
        parts[f"xl/{name}.xml"] = build_document_xml(
            "worksheet", f"<sheetData>{rows_xml}</sheetData>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_text_rows_xml(*rows):
    cells_per_row = (
        "".join(f'<c t="inlineStr"><is><t>{t}</t></is></c>' for t in row)
        for row in rows
    )
    return "".join(f"<row>{cells_xml}</row>" for cells_xml in cells_per_row)


def test_workbooks_in_folder_are_unioned_so_bags_match_across_files(
    spark, store, tmp_path
):
    input_dir = tmp_path / "inbox"
    (input_dir / "site b").mkdir(parents=True)
    scans_xml = build_text_rows_xml(
        ["bag_id", "bag_weight"], ["b1", "20"], ["b1", "30"], ["b2", "20"]
    )
    (input_dir / "a.xlsx").write_bytes(build_workbook({SCANS.name: scans_xml}))
    bags_xml = build_text_rows_xml(["bag_id", "weight"], ["b1", "20,0"])
    (input_dir / "site b" / "b.XLSX").write_bytes(build_workbook({BAGS.name: bags_xml}))
    (input_dir / "c.xlsx").write_bytes(b"cut off")
    (input_dir / "empty.xlsx").write_bytes(b"")
    (input_dir / "notes.txt").write_text("not a workbook")

    run = run_workbooks(spark, str(input_dir), store.folder, RUN_TIME)

    assert_same_rows(
        read_cleaned(store)[SCANS.name].select("bag_id", "bag_weight"), [("b1", 20)]
    )
    queue_df = run.queue.read().select("anomaly_type", "resolution")
    assert_same_rows(queue_df, [("TYPE 1", ""), ("TYPE 7", ""), ("TYPE 8", "")])
    assert store.subfolder("raw").read(REJECTED_WORKBOOKS).count() == 2
    assert run.log.read().count() == 4
    assert all(map(run.reports.exists, ("feedstock_conversion", "batch_sequestration")))


def parse_reference_worksheets(content):
    """Parse each worksheet into {row number: {column letters: (text, is_number)}}.

    Return None if the content is not a valid ZIP archive.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parse(archive.open(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            c.data
            for element in node.getElementsByTagName(tag)
            for c in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    worksheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        grid = worksheets[sheet.getAttribute("name")] = defaultdict(dict)
        for cell in find_elements(targets_by_id[sheet.getAttribute("r:id")], "c"):
            cell_type = cell.getAttribute("t")
            value = get_text(cell, "v") + get_text(cell, "t")
            col_letters, row_number = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            if value := shared_strings[int(value)] if cell_type == "s" else value:
                grid[int(row_number)][col_letters] = value, cell_type in ("", "n")
    return worksheets


def parse_reference_rows(sheet, grid):
    columns_by_header = {
        header: col_letters
        for col_letters, (header, _) in reversed(grid.get(1, {}).items())
    }
    for row_number in sorted(set(grid) - {1}):
        row = {}
        for field in sheet.fields:
            value, is_number = grid[row_number].get(
                columns_by_header.get(field.header), (None, False)
            )
            if is_number and field.header in ("Timestamp", "application_date"):
                value = str(
                    datetime(1899, 12, 30)
                    + timedelta(seconds=round(float(value) * 86400))
                )
            row[field.name] = value
        yield row_number, row
