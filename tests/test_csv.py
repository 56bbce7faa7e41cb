"""Tests for CSV import/export and external Parquet import. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from lotcheck.queries import files
from lotcheck.sheets import BAGS, BATCHES, EVENTS, SCANS, SHEETS
from lotcheck.sources import csv_exports
from lotcheck.sources.folders import read_files
from lotcheck.sources.foreign import import_csv, import_parquet
from lotcheck.sources.lineage import with_row_id
from tests import samples
from tests.compare import assert_same_rows, column

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def exports(csv_texts, sheet=BAGS.name):
    return [
        {"export_id": n, "sheet": sheet, "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]


def parse_reference_csv(export_rows):
    """Return the expected header checks and cells, parsed with Python's csv module.

    An appended sentinel record detects unclosed quotes, which absorb it into the quoted field.
    """
    checks, cells = [], []
    for export in export_rows:
        export_id = export["export_id"]
        sheet = next((sheet for sheet in SHEETS if sheet.name == export["sheet"]), None)
        text = export["csv_text"].removeprefix(BYTE_ORDER_MARK) + "\nthe end"
        *records, last = filter(None, csv.reader(io.StringIO(text, newline="")))
        if not sheet or last != ["the end"] or not records:
            status = (
                "unknown_sheet"
                if not sheet
                else "broken" if last != ["the end"] else "empty"
            )
            checks.append((export_id, status, *[None] * 5))
            continue
        header, *data = records
        column_map = {field.header: field.name for field in sheet.fields}
        missing = [name for name in column_map if name not in header]
        extra = [name for name in header if name not in column_map]
        length_diffs = [len(record) - len(header) for record in data]
        short_count = sum(n < 0 for n in length_diffs)
        overlong_count = sum(n > 0 for n in length_diffs)
        checks.append(
            (export_id, "ok", missing, extra, len(data), short_count, overlong_count)
        )
        cells += [
            (export_id, position, column_map[name], sheet.name, cell)
            for position, record in enumerate(data, start=2)
            for index, (name, cell) in enumerate(zip(header, record))
            if len(record) <= len(header)
            and cell
            and name in column_map
            and header.index(name) == index
        ]
    return checks, cells


def assert_matches_reference_parser(spark, data_dir):
    checks, cells = parse_reference_csv(samples.read(data_dir, "sheet_exports"))
    assert_same_rows(files.csv_header_check(spark, data_dir), checks)
    assert_same_rows(files.csv_export_ingest(spark, data_dir), cells)


def test_ingests_folder_in_path_order_and_rejects_invalid_input(spark, store, tmp_path):
    contents = {
        "bag_production/2.csv": "weight,bag_id\n1,c\n2,too,long\n3,lone\rreturn\n",
        "bag_production/1.csv": f"{BYTE_ORDER_MARK}bag_id\na\n\nb",
        "bag_production/3.csv": 'bag_id\n"cut off',
        "bag_production/4.csv": "",
        "site/bag_application.csv": "bag_id\nAçaí\n",
        "site/other.csv": "bag_id\nx\n",
    }
    for name, text in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())

    exports_df = csv_exports.read_export_folder(spark, f"{tmp_path}/in")
    sheets = csv_exports.ingest_exports(exports_df, store)

    assert column(sheets[BAGS.name], "bag_id") == ["a", "b", "c", "lone\rreturn"]
    assert column(sheets[BAGS.name], "record_number") == [2, 3, 2, 4]
    assert column(sheets[SCANS.name], "bag_id") == ["Açaí"]
    assert_same_rows(
        store.read(csv_exports.REJECTED_EXPORTS).select("reason", "record"),
        [
            ("overlong", "2,too,long"),
            ("broken", None),
            ("empty", None),
            ("unknown_sheet", None),
        ],
    )


def test_parquet_import_conforms_to_raw_schema_and_assigns_row_order(spark, tmp_path):
    second_file = {
        "activity_id": ["c"],
        "Timestamp": [datetime(2025, 1, 2, 3, 4)],
        "colour": ["red"],
    }
    pq.write_table(pa.table(second_file), tmp_path / "2.parquet")
    first_file = {"activity_id": ["b", "a"], "carbon_content_%": [61.5, None]}
    pq.write_table(pa.table(first_file), tmp_path / "1.parquet")

    batches_df = import_parquet(spark, str(tmp_path), BATCHES)

    assert batches_df.columns[:-3] == ["row_id", *BATCHES.columns]
    assert column(batches_df, "activity_id") == ["b", "a", "c"]
    assert column(batches_df, "source_row") == [2, 3, 2]
    assert column(batches_df, "carbon_content_pct") == ["61.5", None, None]
    assert column(batches_df, "entry_time") == [None, None, "2025-01-02 03:04:00"]


@pytest.mark.parametrize("line_breaks", [False, True])
def test_csv_import_preserves_row_order_across_splits(spark, tmp_path, line_breaks):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    special_text = 'a "b",\nc' if line_breaks else ' a "b", \\c '
    ids_by_file = {"1.csv": range(700), "2.csv": range(0), "3.csv": range(700, 1000)}
    for name, bag_ids in ids_by_file.items():
        with (tmp_path / name).open("w", newline="") as file:
            records = [
                ("Timestamp", "colour", "bag_id"),
                *((special_text, "red", n) for n in bag_ids),
            ]
            csv.writer(file, lineterminator="\n").writerows(records)

    bags_df, rejected_df = import_csv(session, str(tmp_path), BAGS, line_breaks)

    assert rejected_df.isEmpty()
    assert column(bags_df, "bag_id") == list(map(str, range(1000)))
    assert column(bags_df, "source_row") == [*range(2, 702), *range(2, 302)]
    assert set(column(bags_df, "entry_time")) == {special_text}


def test_parses_splits_that_start_inside_quoted_fields(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.files.maxPartitionBytes", "250")
    tokens = ['"', ",", "\n", "\n\n", "\r\n", "a", "é"]
    notes = [
        "".join(rng.choices(tokens, k=rng.choice([1, 3, 9, 150]))) for _ in range(60)
    ]
    with (tmp_path / "events.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [("notes", "purpose"), *((note, note[:2]) for note in notes)]
        )
        file.write('\r\n\na 5" bag\n')

    events_df, rejected_df = import_csv(session, str(tmp_path), EVENTS)

    assert column(events_df, "notes") == [*notes, 'a 5" bag'] and rejected_df.isEmpty()
    assert column(events_df, "purpose") == [*(note[:2] for note in notes), None]
    assert column(events_df, "source_row") == list(range(2, 63))


@pytest.mark.parametrize(
    ("line_breaks", "loaded", "set_aside"),
    [
        (True, ["B2"], [("2.csv", None, "broken"), ("3.csv", 2, "stray_quote")]),
        (
            False,
            ["B2", "B3", "B5", "B7"],
            [(f"{n}.csv", 5 - n, "unclosed_quote") for n in (2, 3)],
        ),
    ],
)
def test_rejects_malformed_records_with_reasons(
    spark, tmp_path, line_breaks, loaded, set_aside
):
    csv_texts = (
        "B1,18,5,P1\nB2,20,P1",
        'B3,20,P1\nB4,"20,P1\nB5,20,P1',
        'B6,"20,P1\nB7,"21",P1',
    )
    for file_number, text in enumerate(csv_texts, start=1):
        (tmp_path / f"{file_number}.csv").write_text(
            f"bag_id,weight,production_id\n{text}\n"
        )

    bags_df, rejected_df = import_csv(spark, str(tmp_path), BAGS, line_breaks)

    assert column(bags_df, "bag_id") == loaded and set(
        column(bags_df, "production_id")
    ) == {"P1"}
    reasons_df = rejected_df.selectExpr("right(source_file, 5)", "source_row", "reason")
    assert_same_rows(reasons_df, [("1.csv", 2, "overlong"), *set_aside])
    assert rejected_df.filter("reason = 'overlong'").first().record == "B1,18,5,P1"


def test_row_id_overflow_into_next_file_raises(spark):
    df = spark.sql(f"SELECT 'big.csv' AS file, {2**32} AS position")
    file_numbers_df = spark.sql("SELECT 'big.csv' AS file, 1L AS file_number")
    with pytest.raises(Exception, match="too many rows: big.csv"):
        with_row_id(df, file_numbers_df, "file", "position").collect()


def test_lists_empty_files_recursively(spark, tmp_path):
    for name in ("a b.csv", "x/y z/b.CSV", "x/c.txt", "x/_d.csv", "_hidden/e.csv"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    empty_files = read_files(spark, str(tmp_path), "csv").select("path").collect()
    for path in tmp_path.rglob("*.*"):
        path.write_text("text")
    assert_same_rows(
        empty_files, read_files(spark, str(tmp_path), "csv").select("path")
    )
    assert len(empty_files) == 2
