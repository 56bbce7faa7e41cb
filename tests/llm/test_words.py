from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotcheck.llm.arrays import chunks, lookup_sorted, rechunk_by_key
from lotcheck.llm.parcels import pack_records, unpack_records
from lotcheck.llm.words import (
    tokenize_multilingual,
    hash_ngrams,
    tokenize_alphanumeric,
    tokenize_whitespace,
)

TEXTS = st.lists(st.none() | st.text("aAb\0é \t\x0b\x1f\xa0", max_size=40), max_size=8)


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    tokens = tokenize_whitespace(
        pa.array(["skipped", *texts], pa.string())[1:], lower=True
    )
    hashes, offsets = hash_ngrams(tokens.hashes(), tokens.offsets, n)
    ngrams_per_text = []
    for words in ((text or "").encode().lower().split() for text in texts):
        ngrams_per_text.append(
            [
                tuple(words[i : i + n])
                for i in range(max(len(words) - n + 1, bool(words)))
            ]
        )
    ngrams = [ngram for text_ngrams in ngrams_per_text for ngram in text_ngrams]
    assert np.diff(offsets).tolist() == list(map(len, ngrams_per_text))
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    tokens = tokenize_alphanumeric(pa.array(["“Été” — it’s\xa0No.1!", "été it s no 1"]))
    assert tokens.offsets.tolist() == [0, 5, 10]
    assert tokens.hashes()[:5].tolist() == tokens.hashes()[5:].tolist()


def test_tokenize_multilingual_splits_characters_only_in_unspaced_scripts():
    tokens = tokenize_multilingual(
        pa.array(["GPU很快，𠮷だ。", "กินน้ำ", "“Été” 한국어 हिन्दी", "", None])
    )
    token_bytes = [
        tokens.data[start:][:length]
        for start, length in zip(tokens.starts, tokens.lengths)
    ]
    assert (
        b" ".join(map(bytes, token_bytes)).decode()
        == "gpu 很 快 𠮷 だ กิ น น้ ำ été 한국어 हिन्दी"
    )
    assert tokens.offsets.tolist() == [0, 5, 9, 12, 12, 12]


@given(st.sets(st.integers(-99, 99)), st.lists(st.integers(-99, 99)))
def test_lookup_sorted_returns_indices_of_matches(keys, queries):
    sorted_keys = np.array(sorted(keys), np.int64)
    query_indices, key_indices = lookup_sorted(sorted_keys, np.array(queries, np.int64))
    expected = [value for value in queries if value in keys]
    assert (
        [queries[i] for i in query_indices]
        == sorted_keys[key_indices].tolist()
        == expected
    )


def test_chunking_covers_all_texts_without_splitting_key_groups():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2, 2, 3], "text": ["x" * 600_000] * 5 + [None]}
    )
    assert [row_slice.start for row_slice in chunks(batch["text"])] == [0, 2, 4]
    rechunked = rechunk_by_key([batch[:1], batch[1:]], "key", "text")
    assert [chunk["key"].to_pylist() for chunk in rechunked] == [[1, 1], [2, 2, 2, 3]]


def test_pack_records_groups_by_destination_and_round_trips():
    records = np.array([[-1, 2**62], [5, 0], [7, -(2**63)]])
    packed_records = pack_records(records, np.array([9, 4, 9]))
    assert packed_records["address"].to_pylist() == [4, 9]
    assert unpack_records(packed_records[1:], 2).tolist() == records[[0, 2]].tolist()
    assert unpack_records(packed_records[:0], 2).shape == (0, 2)
