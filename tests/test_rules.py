"""Tests for validation rules and routing, using hand-written rows with known outcomes."""

from __future__ import annotations
from decimal import Decimal

import pytest

from lotcheck.operators import rules
from lotcheck.operators.findings import find
from lotcheck.operators.lookups import JoinKey
from lotcheck.plans.biochar import Settings, build_biochar_rules
from lotcheck.plans.cleaning import (
    clean_by_id,
    clean_until_stable,
    get_blocking_rules_for_sheets,
)
from lotcheck.schema import Field, Sheet, numeric_field_type
from lotcheck.scratch import materialize
from lotcheck.sheets import BAGS, BATCHES
from tests.compare import column
from tests.samples import EDGE_RUN_TIME, RUN_TIME

RULES = build_biochar_rules(EDGE_RUN_TIME.date())
YEAR_END_RUN_ARGS = (build_biochar_rules(RUN_TIME.date()), RUN_TIME)
UNKNOWN_BATCH_RULE = rules.OrphanKeys(
    "unknown_batches",
    BAGS,
    ("production_id",),
    parent=JoinKey.of(BATCHES, "activity_id"),
)


def test_iterative_cleaning_cascades_through_self_referencing_keys(spark):
    lots = Sheet("lots", "lot", (Field("lot"), Field("split from")))
    rule = rules.OrphanKeys(
        "orphan_lots", lots, ("split from",), parent=JoinKey.of(lots, "lot")
    )
    rows = [
        (1, "a", "unknown"),
        (2, "b", "a"),
        (3, "c", "b"),
        (4, "x", None),
        (5, "y", "x"),
    ]
    lots_df = spark.createDataFrame(
        rows, "row_id bigint, lot string, `split from` string"
    )
    result = clean_until_stable({"lots": lots_df}, [rule], EDGE_RUN_TIME)
    assert column(result.removed, "removed_in_round") == [1, 2, 3]
    assert column(result.survivors["lots"], "lot") == ["x", "y"]


def test_join_keys_match_across_int_and_bigint(spark):
    parents = Sheet(
        "parents", "id", (Field("id", numeric_field_type("id", "bigint", "bigint")),)
    )
    children = Sheet(
        "children", "of", (Field("of", numeric_field_type("id", "int", "int")),)
    )
    tables = {
        "parents": spark.createDataFrame(
            [(1, 7), (2, 2**40)], "row_id bigint, id bigint"
        ),
        "children": spark.createDataFrame([(1, 7), (2, 8)], "row_id bigint, of int"),
    }
    rule = rules.OrphanKeys(
        "orphans", children, ("of",), parent=JoinKey.of(parents, "id")
    )
    assert column(find(tables, [rule], EDGE_RUN_TIME), "record_id") == ["8"]


def test_rule_settings_convert_to_decimal_and_reject_negative_tolerance():
    assert Settings(weight_tolerance=0.1).weight_tolerance == Decimal("0.1")
    with pytest.raises(ValueError, match="batch_tolerance_kg"):
        Settings(batch_tolerance_kg=-1)
