"""Extract cell text from xlsx files on the executors, since Spark cannot read zip archives.

This module only extracts raw values; ``lotcheck.sources.workbooks`` interprets them. It is pickled
by value and shipped to the executors, so it imports nothing else from this package.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import cache, reduce
from io import BytesIO
from itertools import islice
from operator import attrgetter
from string import digits
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

import pyarrow as pa

# Each file yields one record per data row, followed by a status record with a null sheet.
DECODED_SCHEMA = pa.schema(
    [
        ("sheet", pa.string()),
        ("sheet_row", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("texts", pa.list_(pa.string())),
        ("is_number", pa.list_(pa.bool_())),
        ("sheets_found", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)
_ROWS_PER_BATCH = 4096
# XML parts up to this size are parsed in memory, which is faster. Larger parts are streamed.
_MAX_IN_MEMORY_PART_BYTES = 1 << 20
# Row and column limits of an xlsx worksheet.
_MOST_ROWS, _MOST_COLUMNS = 1_048_576, 16_384


def decode_batches(
    batches: Iterable[pa.RecordBatch], wanted: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Replace ``file_bytes`` with the ``DECODED_SCHEMA`` columns. Used with ``mapInArrow``."""
    for batch in batches:
        passthrough = batch.drop_columns("file_bytes")
        rows = (
            (index, *row)
            for index, content in enumerate(batch["file_bytes"])
            for row in decode(content.as_py(), wanted)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            indices, *columns = zip(*chunk)
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, DECODED_SCHEMA)
            ]
            yield pa.RecordBatch.from_arrays(
                passthrough.take(list(indices)).columns + arrays,
                passthrough.schema.names + DECODED_SCHEMA.names,
            )


def decode(content: bytes, wanted: Collection[str]) -> Iterator[tuple]:
    """Stream the rows of one file's ``wanted`` worksheets, followed by a status record.

    A corrupt file can fail in many ways, so errors other than ``MemoryError`` are reported in the
    status record instead of being raised.
    """
    try:
        with ZipFile(BytesIO(content)) as archive:
            worksheets, shared_strings = _open_workbook(archive, wanted)
            for name, part in worksheets.items():
                for row in _iter_data_rows(archive, part, shared_strings):
                    yield name, *row, None, None
        sheets_found, error = list(worksheets), None
    except MemoryError:
        raise
    except Exception as exc:
        sheets_found, error = None, f"{type(exc).__name__}: {exc}"
    yield None, None, None, None, None, sheets_found, error


def _read_relationships(archive: ZipFile, part: str, kind: str) -> dict[str, str]:
    """Map relationship IDs to target paths for the relationships of ``part`` of type ``kind``."""
    folder, name = posixpath.split(part)
    relationships = fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join(folder, rel.get("Target"))
        ).lstrip("/")
        for rel in relationships
        if rel.get("Type").endswith(f"/{kind}")
    }


def _open_workbook(
    archive: ZipFile, wanted: Collection[str]
) -> tuple[dict[str, str], list[str]]:
    (workbook_part,) = _read_relationships(archive, "", "officeDocument").values()
    workbook = fromstring(archive.read(workbook_part))
    if not workbook.tag.endswith("}workbook"):
        raise ValueError("the document is not a workbook")
    worksheet_parts = _read_relationships(archive, workbook_part, "worksheet")
    worksheets = {
        sheet.get("name"): worksheet_parts[rel_id]
        for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
        and rel_id in worksheet_parts
        and sheet.get("name") in wanted
    }
    shared_strings = [
        _join_text_runs(item)
        for strings_part in _read_relationships(
            archive, workbook_part, "sharedStrings"
        ).values()
        for item in _iter_elements(archive, strings_part, "}si")
    ]
    return worksheets, shared_strings


def _iter_elements(archive: ZipFile, part: str, tag_suffix: str) -> Iterator[Element]:
    if archive.getinfo(part).file_size <= _MAX_IN_MEMORY_PART_BYTES:
        with archive.open(part) as stream:
            root = fromstring(stream.read(_MAX_IN_MEMORY_PART_BYTES))
        tags = [
            tag
            for tag in set(map(attrgetter("tag"), root.iter()))
            if tag.endswith(tag_suffix)
        ]
        if len(tags) == 1:
            yield from root.iter(*tags)
            return
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _join_text_runs(element: Element) -> str:
    """Return the content of a plain or rich text element, excluding phonetic hints."""
    if len(element) == 1 and element[0].tag.endswith("}t"):
        return element[0].text or ""
    return "".join(
        (child.text or "") if child.tag.endswith("}t") else _join_text_runs(child)
        for child in element
        if child.tag.endswith(("}t", "}r"))
    )


def _column_index(letters: str) -> int:
    column_number = reduce(
        lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0
    )
    if not 0 < column_number <= _MOST_COLUMNS:
        raise ValueError(f"there is no column {letters}")
    return column_number - 1


def _iter_nonempty_cells(
    row: Element, shared_strings: list[str], get_column_index: Callable[[str], int]
) -> Iterator[tuple[int, str, bool]]:
    """Yield each non-empty cell's column index, text, and whether it is stored as a number."""
    column = -1
    for cell in row:
        cell_ref = cell.get("r")
        cell_type = cell.get("t", "n")
        column = get_column_index(cell_ref.rstrip(digits)) if cell_ref else column + 1
        for child in cell:
            if child.tag.endswith("}v") and child.text:
                text = (
                    shared_strings[int(child.text)] if cell_type == "s" else child.text
                )
            else:
                text = _join_text_runs(child) if child.tag.endswith("}is") else ""
            if text:
                yield column, text, cell_type == "n"


def _iter_data_rows(
    archive: ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple]:
    """Yield the non-empty rows after the header row, truncated to the header's width."""
    header = []
    row_number = 0
    get_column_index = cache(_column_index)
    for row in _iter_elements(archive, part, "}row"):
        row_number = int(row.get("r", row_number + 1))
        if not 0 < row_number <= _MOST_ROWS:
            raise ValueError(f"there is no row {row_number}")
        cells = list(_iter_nonempty_cells(row, shared_strings, get_column_index))
        if not cells:
            continue
        width = max(cells)[0] + 1 if row_number == 1 else len(header)
        texts, is_number = [None] * width, [False] * width
        for column, text, numeric in cells:
            if column < width:
                texts[column], is_number[column] = text, numeric
        if row_number == 1:
            header = texts
        else:
            yield row_number, header, texts, is_number
