"""Encode sorted rows of cell values as xlsx files inside a task, since Spark cannot write zip files.

Cell contents are defined in ``lotcheck.sources.workbook_output``. This module is shipped to the
executors with the task, so it imports nothing else from this package.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from io import BytesIO
from itertools import chain, count, groupby, islice
from operator import itemgetter
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A cell's style is its index here. The values are built-in number formats of the xlsx standard.
STYLES = {"number": 0, "text": 49, "date": 14, "time": 22}
MAX_ROWS = 1_048_576

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"
_TEXT_STYLE_INDEX = list(STYLES).index("text")
# The ampersand must be escaped first, since the other escape sequences contain one.
_ESCAPES = str.maketrans(
    {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}
)
_INVALID_XML_CHARS = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
# Placeholder for the row number in cell references. It cannot occur in escaped text.
_ROW_NUMBER_PLACEHOLDER = "<>"
_CHUNKS_PER_WRITE = 256


def encode_batches(
    batches: Iterable[pa.RecordBatch],
    headers: Mapping[str, Sequence[str]],
    most_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per file for ``mapInArrow``. Input must be sorted by ``name`` and ``worksheet``."""
    rows = chain.from_iterable(
        zip(
            batch["name"].to_pylist(),
            batch["worksheet"].to_pylist(),
            _rows_to_xml(batch["cells"]),
        )
        for batch in batches
    )
    header_cells = [
        [{"style": _TEXT_STYLE_INDEX, "text": name} for name in header]
        for header in headers.values()
    ]
    header_xml = dict(zip(headers, _rows_to_xml(pa.array(header_cells))))
    for name, file_rows in groupby(rows, itemgetter(0)):
        content = encode(file_rows, header_xml, most_rows)
        yield pa.record_batch({"name": [name], "content": [content]})


def encode(rows: Iterable[tuple], headers: Mapping[str, str], most_rows: int) -> bytes:
    """Encode a workbook with one worksheet per header, appending extra worksheets for overflow rows.

    Each row is ``(file name, worksheet, cells)``. The cells and headers must already be XML.
    """
    buffer = BytesIO()
    titles = list(headers)
    written_titles = set()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:

        def add_worksheet(title: str, header: str, data: Iterable[str]) -> None:
            if title not in titles:
                titles.append(title)
            written_titles.add(title)
            xml_rows = map(_row_xml, count(1), chain([header], data))
            body = chain(["<sheetData>"], xml_rows, ["</sheetData>"])
            part = f"xl/worksheets/sheet{titles.index(title) + 1}.xml"
            _write_part(archive, part, "worksheet", _MAIN_NAMESPACE, body)

        for title, sheet_rows in groupby(
            (row for row in rows if row[1] is not None), itemgetter(1)
        ):
            data = map(itemgetter(2), sheet_rows)
            for page, first_row in enumerate(data, 1):
                page_rows = chain([first_row], islice(data, most_rows - 2))
                add_worksheet(
                    f"{title} {page}" if page > 1 else title, headers[title], page_rows
                )
        for title in [title for title in headers if title not in written_titles]:
            add_worksheet(title, headers[title], [])
        _write_workbook_metadata(archive, titles)
    return buffer.getvalue()


def _row_xml(number: int, cells: str) -> str:
    return (
        f'<row r="{number}">{cells.replace(_ROW_NUMBER_PLACEHOLDER, str(number))}</row>'
    )


def _column_letters(column: int) -> str:
    return (_column_letters(column // 26 - 1) if column > 25 else "") + chr(
        ord("A") + column % 26
    )


def _rows_to_xml(rows: pa.ListArray) -> list[str]:
    """Serialize each row's non-empty cells to XML, vectorized over all cells.

    Text is written as an inline string, so spreadsheets never interpret it as a formula.
    """
    row_lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
    cells = rows.flatten()
    offsets = np.concatenate([[0], np.cumsum(row_lengths)])
    column_indices = np.arange(len(cells)) - np.repeat(offsets[:-1], row_lengths)
    styles = cells.field("style")
    texts = _escape_xml(cells.field("text").cast(pa.large_string()))

    inline_tags = ' t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"
    tags = [
        inline_tags if style == _TEXT_STYLE_INDEX else ("><v>", "</v></c>")
        for style in range(len(STYLES))
    ]
    cell_refs = [
        f'<c r="{_column_letters(n)}{_ROW_NUMBER_PLACEHOLDER}"'
        for n in range(row_lengths.max(initial=0))
    ]
    opening_tags = [f' s="{style}"{opening}' for style, (opening, _) in enumerate(tags)]
    empty_string = pa.scalar("", texts.type)
    cell_xml = pc.binary_join_element_wise(
        pa.array(cell_refs, texts.type).take(column_indices),
        pa.array(opening_tags, texts.type).take(styles),
        texts,
        pa.array([closing for _, closing in tags], texts.type).take(styles),
        empty_string,
    )
    masked_xml = pc.if_else(
        pc.not_equal(texts, empty_string).fill_null(False), cell_xml, empty_string
    )
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, masked_xml), empty_string
    ).to_pylist()


def _escape_xml(texts: pa.Array) -> pa.Array:
    for code_point, escape in _ESCAPES.items():
        texts = pc.replace_substring(texts, chr(code_point), escape)
    is_invalid = pc.match_substring_regex(texts, _INVALID_XML_CHARS.pattern).fill_null(
        False
    )
    invalid_texts = texts.filter(is_invalid).to_pylist()
    escaped = [
        _INVALID_XML_CHARS.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
        for text in invalid_texts
    ]
    return (
        pc.replace_with_mask(texts, is_invalid, pa.array(escaped, texts.type))
        if invalid_texts
        else texts
    )


def _write_part(
    archive: ZipFile, part: str, root: str, namespace: str, body: Iterable[str]
) -> None:
    opening = f'<?xml version="1.0" encoding="UTF-8"?><{root} xmlns="{namespace}">'
    chunks = chain([opening], body, [f"</{root}>"])
    with archive.open(part, "w") as stream:
        while text := "".join(islice(chunks, _CHUNKS_PER_WRITE)):
            stream.write(text.encode())


def _write_workbook_metadata(archive: ZipFile, titles: Sequence[str]) -> None:
    """Write the relationship, content type, workbook and style parts that an xlsx file requires."""

    def write_relationships(part: str, targets: Mapping[str, str]) -> None:
        relationships = (
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{kind}" Target="{target}"/>'
            for n, (target, kind) in enumerate(targets.items(), 1)
        )
        _write_part(
            archive,
            part,
            "Relationships",
            f"{_OOXML_BASE_URI}/package/2006/relationships",
            relationships,
        )

    parts = {f"worksheets/sheet{n + 1}.xml": "worksheet" for n in range(len(titles))}
    parts["styles.xml"] = "styles"
    write_relationships("_rels/.rels", {"xl/workbook.xml": "officeDocument"})
    write_relationships("xl/_rels/workbook.xml.rels", parts)
    content_types = [
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
    ] + [
        f'<Override PartName="/xl/{part}"'
        f' ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{kind}+xml"/>'
        for part, kind in (parts | {"workbook.xml": "sheet.main"}).items()
    ]
    _write_part(
        archive,
        "[Content_Types].xml",
        "Types",
        f"{_OOXML_BASE_URI}/package/2006/content-types",
        content_types,
    )
    sheets = (
        f'<sheet name="{title.translate(_ESCAPES)}" sheetId="{n}" r:id="rId{n}"/>'
        for n, title in enumerate(titles, 1)
    )
    sheets_xml = [
        f'<sheets xmlns:r="{_RELATIONSHIPS_NAMESPACE}">',
        *sheets,
        "</sheets>",
    ]
    _write_part(archive, "xl/workbook.xml", "workbook", _MAIN_NAMESPACE, sheets_xml)
    styles_xml = [
        "<fonts><font/></fonts><fills><fill><patternFill/></fill></fills>",
        "<borders><border/></borders><cellXfs>",
        *(
            f'<xf numFmtId="{format_id}" applyNumberFormat="1"/>'
            for format_id in STYLES.values()
        ),
        "</cellXfs>",
    ]
    _write_part(archive, "xl/styles.xml", "styleSheet", _MAIN_NAMESPACE, styles_xml)
