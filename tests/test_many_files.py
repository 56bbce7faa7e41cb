"""Tests for the per-file overhead of workbook delivery and for XLSX cell serialization."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from py4j.java_gateway import JavaMember

from lotcheck.sources import xlsx_writer
from lotcheck.sources.folders import write_files


def test_write_files_limits_jvm_calls_per_file(spark, store, monkeypatch):
    calls, original_call = [], JavaMember.__call__
    monkeypatch.setattr(
        JavaMember, "__call__", lambda *args: calls.append(1) or original_call(*args)
    )

    def count_jvm_calls(num_files):
        target = store.subfolder(f"[{num_files}]")
        calls_before = len(calls)
        files_df = spark.range(num_files).selectExpr(
            "id || ' 50%.txt' name", "binary(id || '!') content"
        )
        write_files(target, files_df, last_byte="!")
        written = {
            file.name: file.read_text() for file in Path(target.folder).glob("[!.]*")
        }
        assert written == {f"{n} 50%.txt": f"{n}!" for n in range(num_files)}
        return len(calls) - calls_before

    baseline_calls = count_jvm_calls(0)
    assert count_jvm_calls(40) - baseline_calls <= 40 * 4


def test_encoding_preserves_cell_references_and_text():
    styled_texts = [(0, "1.50"), (1, None), (1, ""), (1, "<>&\r\0\uffff")]
    cells = [{"style": style, "text": text} for style, text in styled_texts]
    data = {
        "name": ["a", "a", "b"],
        "worksheet": [None, "S", None],
        "cells": [None, cells, None],
    }
    batch = pa.record_batch(data)
    encoded, _ = xlsx_writer.encode_batches([batch[:1], batch[1:]], {"S": ["head"]}, 10)
    worksheet_xml = ZipFile(BytesIO(encoded["content"][0].as_py())).read(
        "xl/worksheets/sheet1.xml"
    )
    assert worksheet_xml.decode().endswith(
        '<row r="2"><c r="A2" s="0"><v>1.50</v></c><c r="D2" s="1" t="inlineStr"><is>'
        '<t xml:space="preserve">&lt;&gt;&amp;&#13;_x0000__xFFFF_</t></is></c></row>'
        "</sheetData></worksheet>"
    )
