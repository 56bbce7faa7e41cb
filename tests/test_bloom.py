"""Tests that the Bloom filter keeps all matches and drops most other rows before the shuffle."""

from __future__ import annotations

import re

import pytest

from lotcheck.operators.bloom import matching, apply_bloom_filter
from lotcheck.operators.review import filter_new_findings
from lotcheck.scratch import materialize
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(1 << 21, 0), (200, 0.02), (1, 1)]
)
def test_saturated_filter_only_adds_false_positives(spark, max_words, most_others):
    df = spark.range(100_000).selectExpr("id", "string(id % 7) AS tag")
    keys_df = df.filter("id % 100 = 0").selectExpr("int(id) AS id", "tag")
    filtered_df = apply_bloom_filter(df, keys_df, ["id", "tag"], max_words)
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 100 = 0)", "count_if(id % 100 > 0)"
    ).first()
    assert matches == 1000 and false_positives <= most_others * 99_000


def test_matching_equals_left_semi_join(uncoalesced):
    df = uncoalesced.range(500).selectExpr("id AS row_id", "nullif(id % 50, 3) AS key")
    keys_df = df.filter("row_id % 9 = 3 AND row_id < 99")
    expected = df.join(keys_df, "key", "left_semi").select(*df.columns)
    assert_same_rows(matching(df, keys_df, ["key"]), expected)
