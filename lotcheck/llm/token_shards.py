"""Write a corpus as token ids in seekable Zstandard shards, and read documents back.

The output folder contains the shards and ``manifest``, a Parquet table with one row per shard.
Each task attempt writes a uniquely named file. The manifest is committed last and lists only files
from successful attempts. Lost executors and speculative tasks can leave orphan files, but never
cause missing or duplicate documents.
"""

from __future__ import annotations

import os
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from math import ceil
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from lotcheck import paths
from lotcheck.llm.arrays import (
    CHUNK_BYTES,
    chunks,
    limit_arrow_batch_size,
    sanitize_utf8,
    runs,
)
from lotcheck.llm.seekable import TokenFileReader, write_documents
from lotcheck.llm.tokenizing import TokenEncoder
from lotcheck.operators.frames import aggregate
from lotcheck.scratch import materialize

MANIFEST_NAME = "manifest"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 64 << 20,
    frame_bytes: int = 64 << 10,
    seed: int | None = None,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, write in ``doc_id`` order, and return the manifest.

    A shard holds about ``shard_bytes`` of text, and a frame about ``frame_bytes`` of ids or one
    longer document. ``folder`` must not already contain a manifest, and executors must be able to
    access it through PyArrow: a shared mount, HDFS, S3 or GCS. Other file systems fail fast.

    If ``seed`` is set, rows are written in pseudorandom order instead. Duplicate rows are placed
    independently, so a model reading the shards sequentially does not see them back to back. The
    order depends on the rows and the seed, but not on partitioning.

    Null or empty text is encoded as just ``end_id``, and long text is never truncated. Every row is
    written: null ids sort first, and rows with the same id are ordered deterministically. Other
    columns are ignored. Empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    manifest_path = paths.join(folder, MANIFEST_NAME)
    if paths.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token shards")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    writer = _ShardWriter(
        _to_arrow_uri(spark, folder), tokenizer_json, end_id, frame_bytes
    )
    paths.make_folder(spark, folder)

    limit_arrow_batch_size(spark)
    texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    total_bytes = (
        aggregate(texts_df, size="sum(nvl(octet_length(text), 0) + 64L)").first().size
        or 0
    )
    num_shards = max(
        ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    sort_keys = ["doc_id", xxhash64("text")]
    if seed is not None:
        texts_df = _with_shuffle_key(texts_df, seed)
        sort_keys = ["lot", *sort_keys]
    sorted_df = texts_df.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest_df = sorted_df.withColumn("text", sanitize_utf8(col("text"))).mapInArrow(
        writer.write,
        "shard long, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long",
    )
    start_offset = expr("sum(n_tokens) OVER (ORDER BY shard) - n_tokens")
    materialize(manifest_df).withColumn("start", start_offset).write.parquet(
        manifest_path
    )
    return spark.read.parquet(manifest_path)


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read documents from token shards as ``doc_id``, ``start``, ``ids`` and ``file``.

    ``ids`` contains little-endian unsigned 32-bit integers, and ``start`` is the document's global
    token offset. If ``doc_ids`` is set, only the shards and frames containing those documents are
    read; unknown ids produce no rows. A frame checksum mismatch fails the job.
    """
    manifest_df = spark.read.parquet(paths.join(folder, MANIFEST_NAME))
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        partial(_read_shards, _to_arrow_uri(spark, folder), requested_ids),
        "doc_id long, start long, ids binary, file string",
    )


def _with_shuffle_key(texts_df: DataFrame, seed: int) -> DataFrame:
    """Add a pseudorandom sort key, ``lot``. Duplicate rows are numbered so each gets its own key."""
    counts_df = aggregate(texts_df, ["doc_id", "text"], copies="count(*)")
    numbered_df = counts_df.selectExpr(
        "doc_id", "text", "explode(sequence(1L, copies)) AS copy"
    )
    return numbered_df.withColumn(
        "lot", xxhash64(lit(seed), "doc_id", "text", "copy")
    ).drop("copy")


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert the folder to a URI for PyArrow, which treats a path without a scheme as local."""
    uri = paths.uri(spark, folder).replace("s3a://", "s3://", 1)
    try:
        FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"token shards need a folder that PyArrow can open: {folder}"
        ) from error
    return uri


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    definition: str
    end_id: int
    frame_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one sorted partition as a shard and yield its manifest row."""
        if (first_batch := next(batches, None)) is None:
            return
        # Each task has one core, so disable the tokenizer's own threading.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TokenEncoder(self.definition)
        id_bytes = 2 if max(encoder.largest_id, self.end_id) < 1 << 16 else 4
        shard_id = TaskContext.get().partitionId()
        file_name = f"tokens-{shard_id:06d}-{uuid4().hex}.zst"
        file_system, folder = FileSystem.from_uri(self.folder)
        with file_system.open_output_stream(
            f"{folder}/{file_name}", compression=None
        ) as sink:
            documents = self._encoded(chain([first_batch], batches), encoder, id_bytes)
            index = write_documents(sink, documents, id_bytes, self.frame_bytes)
        # Python workers are reused across tasks, so release the word cache's memory.
        del encoder
        pa.system_memory_pool().release_unused()
        doc_ids = np.sort(index["doc_id"][index["has_id"]]).tolist() or [None]
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "file": [file_name],
                "first_doc_id": pa.array(doc_ids[:1], pa.int64()),
                "last_doc_id": pa.array(doc_ids[-1:], pa.int64()),
                "n_docs": [len(index)],
                "n_tokens": [int(index["n_tokens"].sum())],
            }
        )

    def _encoded(
        self, batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, id_bytes: int
    ) -> Iterator[tuple[int | None, bytes]]:
        end_token = self.end_id.to_bytes(id_bytes, "little")
        for batch in batches:
            for rows in chunks(batch["text"]):
                token_ids, offsets = encoder.encode(batch["text"][rows])
                packed = token_ids.astype(f"<u{id_bytes}").tobytes()
                byte_ranges = pairwise((offsets * id_bytes).tolist())
                for doc_id, (start, end) in zip(
                    batch["doc_id"][rows].to_pylist(), byte_ranges
                ):
                    yield doc_id, packed[start:end] + end_token


def _read_shards(
    address: str, wanted: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(address)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        if wanted is None or _shard_may_contain(shard, wanted):
            with file_system.open_input_file(f"{folder}/{shard['file']}") as source:
                yield from _read_shard(TokenFileReader(source), shard, wanted)


def _shard_may_contain(shard: dict, wanted: np.ndarray) -> bool:
    min_id = shard["first_doc_id"]
    max_id = shard["last_doc_id"]
    return min_id is not None and wanted.searchsorted(min_id) < wanted.searchsorted(
        max_id, "right"
    )


def _read_shard(
    reader: TokenFileReader, shard: dict, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    entry_indices = np.arange(len(reader.index))
    if wanted is not None:
        entry_indices = entry_indices[
            np.isin(reader.index["doc_id"], wanted) & reader.index["has_id"]
        ]
    for batch_start, count in zip(*runs(reader.starts[entry_indices] // CHUNK_BYTES)):
        batch_indices = entry_indices[batch_start : batch_start + count]
        entries = reader.index[batch_indices]
        packed_ids = [
            token_ids.astype("<u4").tobytes()
            for token_ids in reader.read(batch_indices)
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": shard["start"] + reader.starts[batch_indices],
                "ids": packed_ids,
                "file": pa.repeat(shard["file"], count),
            }
        )
