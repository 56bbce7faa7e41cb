"""Tests that checks on bucketed sheets produce the same findings without a shuffle."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lotcheck.operators.findings import find
from lotcheck.queries import inputs
from lotcheck.sources.buckets import BucketedSheets
from lotcheck.sources.store import MissingTableError
from tests.samples import RUN_TIME

BAG_KEYED_CHECKS = (
    "duplicate_bags",
    "orphan_bags",
    "weight_discrepancies",
    "reused_bags",
)


def test_unbucketed_sheets_raise_missing_table_error(spark, store):
    with pytest.raises(MissingTableError, match="no buckets"):
        BucketedSheets(store).find(inputs.get_all_rules(spark), RUN_TIME)
