"""Tests for whole-file I/O on Spark-supported file systems, using local and mounted paths."""

from __future__ import annotations

from pathlib import Path

import pytest

from lotcheck.sheets import BAGS
from lotcheck.sources.csv_exports import validate_headers, read_export_folder
from lotcheck.sources.folders import read_files, write_files
from lotcheck.sources.store import Store
from lotcheck.sources.workbooks import validate_uploads, read_workbook_folder
from tests.compare import assert_same_rows, column
from tests.samples import mounted
from tests.test_workbooks import build_workbook

parametrize_file_systems = pytest.mark.parametrize("address", [str, mounted])


def put(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


@parametrize_file_systems
def test_empty_file_listing_matches_spark_scan(spark, tmp_path, address):
    included = [
        "a.csv",
        "B.CSV",
        "site 1/100%#é.csv",
        "x/y/z/deep.csv",
        "_day=1/c.csv",
        "d.csv/e.csv",
    ]
    excluded = [
        ".a.csv",
        "_a.csv",
        "_temporary/a.csv",
        "x/.git/a.csv",
        "a.csv._COPYING_",
        "a.txt",
    ]

    def write_and_list(content, pattern=""):
        put(tmp_path, dict.fromkeys(included + excluded, content))
        rows = read_files(
            spark, address(tmp_path / pattern), "csv", page_files=4
        ).collect()
        assert all(row.content == content and row.modified_at for row in rows)
        return sorted(row.path for row in rows)

    assert write_and_list(b"") == write_and_list(b"x") and len(
        write_and_list(b"")
    ) == len(included)
    assert (
        write_and_list(b"", "[sx]*")
        == write_and_list(b"x", "[sx]*")
        != write_and_list(b"", "a.csv")
    )


def test_file_listing_is_materialized_in_pages(spark, tmp_path):
    put(tmp_path, {f"{n}.csv": b"" for n in range(7)})
    files_df = read_files(spark, str(tmp_path), "csv", page_files=3)
    pages = [file for file in files_df.inputFiles() if file.endswith(".parquet")]
    assert (files_df.count(), len(pages)) == (7, 3)


def test_folder_readers_support_mounts_and_report_failed_uploads(spark, tmp_path):
    exports = {f"{BAGS.name}/1.csv": b"weight\n20\n", f"{BAGS.name}/2.csv": b""}
    put(tmp_path, {"north/1.xlsx": build_workbook(), "south/2.xlsx": b"", **exports})
    uploads = validate_uploads(read_workbook_folder(spark, mounted(tmp_path)))
    assert column(uploads, "status", order="upload_id") == ["accepted", "unreadable"]
    exports = validate_headers(read_export_folder(spark, mounted(tmp_path)))
    assert column(exports, "status", order="export_id") == ["ok", "empty"]


@parametrize_file_systems
def test_files_are_written_byte_for_byte(spark, tmp_path, address):
    contents = {
        "all.bin": bytes(range(256)) + b"\0",
        "odd = näme%.bin": b"\n\0",
        "1.bin": b"\0",
    }
    target = Store(spark, address(tmp_path / "files"))
    files_df = spark.createDataFrame(
        list(contents.items()), "name string, content binary"
    )
    write_files(target, files_df, last_byte="\0")
    assert {
        name: Path(tmp_path, "files", name).read_bytes() for name in target.names()
    } == contents
    assert_same_rows(
        read_files(spark, target.folder, "bin").select("content"), files_df.drop("name")
    )
