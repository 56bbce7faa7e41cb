from __future__ import annotations

import io
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotcheck.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    write_documents,
)
from lotcheck.llm.token_shards import read_token_shards, write_token_shards
from lotcheck.llm.tokenizing import TokenEncoder
from tests.compare import assert_same_rows
from tests.llm.corpus import random_text, table, with_colliding_columns
from tests.samples import mounted

TEXT_FRAGMENTS = [
    *"aZ.,!'sS9 \n\t\x1c\x85\xa0 \0éÉİΣß́̌J東🌱",
    "<|endoftext|>",
    "'ll",
    "the",
]
DOCUMENTS = [(n, np.arange(n, 30 * n + 1, dtype="<u2").tobytes()) for n in range(20)]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request, tokenizer_dir):
    tokenizer_json = (tokenizer_dir / request.param).read_text(encoding="utf-8")
    encoder = TokenEncoder(tokenizer_json)
    assert encoder.by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@pytest.fixture
def stored():
    sink = pa.BufferOutputStream()
    write_documents(sink, DOCUMENTS, id_bytes=2, frame_bytes=600)
    return bytearray(sink.getvalue())


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


def test_standard_zstd_reader_returns_raw_token_ids(stored):
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(stored), read_across_frames=True
    )
    assert reader.readall() == b"".join(ids for _, ids in DOCUMENTS)


def test_corruption_is_detected_and_isolated_to_affected_frame(stored):
    # Simulate corruption by flipping a bit in the first frame.
    stored[40] ^= 1
    reader = TokenFileReader(pa.BufferReader(stored))
    intact_docs = [ids.tobytes() for ids in reader.read(np.array([19, 9]))]
    assert intact_docs == [DOCUMENTS[19][1], DOCUMENTS[9][1]]
    with pytest.raises(CorruptTokenFileError, match="frame 0"):
        list(reader.read(np.array([1])))
    with pytest.raises(CorruptTokenFileError, match="seek table"):
        TokenFileReader(pa.BufferReader(stored[:-3]))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_documents_round_trip_in_order_across_shards(
    spark, tmp_path, tokenizer_dir, end_id
):
    rng = Random(1)
    tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
    rows = [
        (doc_id, random_text(rng, rng.randint(0, 80)))
        for doc_id in rng.sample(range(10, 900), 150)
    ]
    rows += [(-4, None), (0, ""), (3, random_text(rng, 40_000))]
    rows += [(5, "a"), (5, "a"), (5, "b"), (None, "c")]
    docs_df = with_colliding_columns(table(spark, rows), "ids", "shard")
    output_dir = f"{tmp_path}/token shards"

    manifest_df = write_token_shards(
        docs_df, output_dir, tokenizer_path, end_id, frame_bytes=500
    )
    # Simulate a partial file left behind by a failed task attempt.
    (tmp_path / "token shards" / "tokens-000000-lost.zst").write_bytes(b"half a file")
    result = sorted(
        read_token_shards(spark, output_dir).collect(), key=lambda row: row.start
    )

    encode = Tokenizer.from_file(tokenizer_path).encode
    expected_ids = (
        [*encode(text or "", add_special_tokens=False).ids, end_id] for _, text in rows
    )
    expected = [
        (n, np.array(token_ids, "<u4").tobytes())
        for (n, _), token_ids in zip(rows, expected_ids)
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in result], expected)
    assert [row.doc_id for row in result] == [None, *sorted(n for n, _ in rows[:-1])]
    assert [r.start for r in result] == [
        0,
        *accumulate(len(row.ids) // 4 for row in result[:-1]),
    ]
    assert manifest_df.count() == len({row.file for row in result}) > 1
    filtered_df = read_token_shards(spark, output_dir, doc_ids=[5, 0, 1234])
    assert_same_rows(filtered_df, [row for row in result if row.doc_id in (0, 5)])
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, output_dir, tokenizer_path, end_id)


def test_empty_input_writes_no_shards(spark, tmp_path, tokenizer_dir):
    tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
    assert write_token_shards(
        table(spark, []), str(tmp_path), tokenizer_path, 2
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()


def test_fails_fast_on_filesystem_unsupported_by_pyarrow(
    spark, tokenizer_dir, tmp_path
):
    docs_df = table(spark, [(1, "text")])
    tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
    with pytest.raises(ValueError, match="PyArrow can open"):
        write_token_shards(
            docs_df, mounted(tmp_path / "tokens"), tokenizer_path, end_id=2
        )
    assert not (tmp_path / "tokens").exists()


def test_seeded_shuffle_separates_duplicates_and_is_independent_of_partitioning(
    spark, tokenizer_dir, tmp_path
):
    rows = [(n, f"text {n}") for n in range(200)] * 3 + [
        (None, None),
        (None, None),
        (7, ""),
    ]
    docs_df = with_colliding_columns(
        table(spark, rows, doc_id="int64", text="string"), "lot", "copies"
    )

    def write_and_read(name, df, seed):
        output_dir = str(tmp_path / name)
        tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
        write_token_shards(df, output_dir, tokenizer_path, end_id=2, seed=seed)
        result = sorted(
            read_token_shards(spark, output_dir).collect(), key=lambda row: row.start
        )
        return [(row.doc_id, bytes(row.ids)) for row in result]

    shuffled = write_and_read("first", docs_df, 1)
    assert Counter(shuffled) == Counter(write_and_read("ordered", docs_df, None))
    assert sum(previous == current for previous, current in pairwise(shuffled)) < 10
    assert (
        write_and_read("again", docs_df.repartition(5), 1)
        == shuffled
        != write_and_read("other", docs_df, 2)
    )
    filtered_df = read_token_shards(spark, str(tmp_path / "first"), [7, 199]).select(
        "doc_id"
    )
    assert_same_rows(filtered_df, [(7,)] * 4 + [(199,)] * 3)
