"""Tests that computing row status shuffles only the rows that have findings."""

from __future__ import annotations

from lotcheck.reports.audit import row_status
from lotcheck.sheets import BAGS, SHEET_NAMES
from tests.compare import assert_same_rows
from tests.shuffles import (
    MAX_SHUFFLE_BYTES,
    ROWS,
    measure_shuffle_bytes,
    build_wide_rows,
)


def test_rows_without_findings_are_not_shuffled(uncoalesced):
    id_exprs = "row_id", "username AS bag_id", "username AS activity_id"
    df = build_wide_rows(uncoalesced, BAGS).selectExpr(*id_exprs)
    sheets = dict.fromkeys(SHEET_NAMES, df.limit(0)) | {BAGS.name: df}
    findings_df = uncoalesced.range(6).selectExpr(
        "id DIV 2 AS row_id", f"'{BAGS.name}' AS row_sheet"
    )
    status_df = row_status(
        sheets, sheets | {BAGS.name: df.filter("row_id > 1")}, findings_df
    )

    assert measure_shuffle_bytes(status_df) < MAX_SHUFFLE_BYTES
    expected = [(n, 2 if n < 3 else 0, n > 1) for n in range(ROWS)]
    assert_same_rows(status_df.select("row_id", "findings", "kept"), expected)
