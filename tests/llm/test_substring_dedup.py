from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotcheck.llm.arrays import lengths_to_offsets
from lotcheck.llm.parcels import MAX_FAN_OUT, ShardRouter
from lotcheck.llm.substring_dedup import remove_duplicate_substrings
from lotcheck.llm.suffix_array import build_suffix_arrays
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    replace_words,
    fail_first_attempt,
    random_text,
    table,
    with_colliding_columns,
)


def brute_force(rows, window_size):
    """Yield the expected (doc_id, text, removed spans, remaining bytes) for each row."""
    docs = [(doc_id, text, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, _, data in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for start in range(len(data) - window_size + 1):
            first_doc_by_window.setdefault(data[start : start + window_size], doc_id)
    for doc_id, text, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - window_size + 1):
            if first_doc_by_window[data[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, text, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def to_result_tuples(rows):
    return [
        (r.doc_id, r.text, list(map(tuple, r.removed_spans)), bytes(r.kept))
        for r in rows
    ]


@settings(max_examples=200)
@given(
    st.lists(
        st.text("ab\0", max_size=60).map(str.encode) | st.binary(),
        min_size=1,
        max_size=5,
    )
)
def test_builds_suffix_array_for_each_segment(segments):
    offsets = lengths_to_offsets(list(map(len, segments)))
    expected = [
        start + position
        for start, segment in zip(offsets, segments)
        for _, position in sorted(
            (segment[position:], position) for position in range(len(segment))
        )
    ]
    assert (
        build_suffix_arrays(
            np.frombuffer(b"".join(segments), np.uint8), offsets
        ).tolist()
        == expected
    )


def test_matches_brute_force_with_frequent_passages_and_edge_cases(spread):
    rng = Random(1)
    long_text = random_text(rng, 30_000)
    passage = random_text(rng, 60)
    line = random_text(rng, 7)
    suffixes = [random_text(rng, 8) for _ in range(90)]
    digits = str(rng.getrandbits(400))
    texts = [f"{random_text(rng, 5)} {line} {rng.choice(suffixes)}" for _ in range(700)]
    texts += [replace_words(rng, passage, rng.randint(0, 3)) for _ in range(100)]
    texts += [
        long_text,
        replace_words(rng, long_text, 40),
        "ab" * 9000,
        "ba" * 30,
        "a" * 50,
        "a" * 20_000,
        None,
        "",
    ]
    texts += [digits[:50], digits[:50] + "x", digits[60:109], digits[60:109]]
    texts += [digits[:25], digits[25:]]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    duplicate_text = random_text(rng, 30)
    other_text = random_text(rng, 30)
    rows += [
        (7, duplicate_text),
        (7, duplicate_text),
        (7, other_text),
        (8, other_text + duplicate_text),
        (None, passage),
        (None, None),
    ]

    docs_df = with_colliding_columns(table(spread, rows), "kept")
    result = remove_duplicate_substrings(docs_df, shard_bytes=40_000).collect()

    assert_same_rows(to_result_tuples(result), brute_force(rows, 50))
    assert_colliding_columns_preserved(result)


@pytest.mark.parametrize("shards", [100, 130_000, 13_000_000])
def test_fan_out_is_bounded_regardless_of_shard_count(shards):
    destinations = np.random.default_rng(3).integers(0, shards, 200_000)
    packed_records = ShardRouter.between(shards).send(
        destinations[:, None], destinations, sender=7
    )
    assert len(packed_records) <= MAX_FAN_OUT


def test_multi_hop_anchor_routing_matches_brute_force(spark):
    rng = Random(4)
    rows = list(
        enumerate(
            replace_words(rng, text, 2)
            for text in [random_text(rng, 60) for _ in range(20)] * 3
        )
    )
    result = remove_duplicate_substrings(
        table(spark, rows), shard_bytes=2000, max_fan_out=3
    ).collect()
    assert_same_rows(to_result_tuples(result), brute_force(rows, 50))


def test_matches_brute_force_with_custom_min_bytes_and_task_retries(spark):
    rng = Random(2)
    rows = [(doc_id, "".join(rng.choices("abc", k=90))) for doc_id in range(30)]
    result = remove_duplicate_substrings(
        fail_first_attempt(table(spark, rows).coalesce(1)), min_bytes=8
    ).collect()
    assert_same_rows(to_result_tuples(result), brute_force(rows, 8))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "short"), (4, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_same_rows(
        to_result_tuples(remove_duplicate_substrings(table(spark, rows)).collect()),
        brute_force(rows, 50),
    )
