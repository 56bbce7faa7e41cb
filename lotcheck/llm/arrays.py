"""NumPy and Arrow helpers for vectorised processing inside Spark tasks.

Ragged arrays are stored flat, with ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Text is processed in chunks of this size, since intermediate arrays use many times more memory.
CHUNK_BYTES = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each flattened value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    np.not_equal(keys[0][1:], keys[0][:-1], out=is_boundary[1:-1])
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    (bounds,) = is_boundary.nonzero()
    return bounds[:-1], bounds[1:] - bounds[:-1]


def lookup_sorted(
    sorted_hashes: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching hashes in ``wanted`` and in ``sorted_hashes``."""
    low_bits_mask = (1 << min(len(sorted_hashes).bit_length() + 6, 24)) - 1
    bitmap = np.zeros(low_bits_mask + 1, bool)
    bitmap[sorted_hashes.view(np.int64) & low_bits_mask] = True
    candidates = np.flatnonzero(bitmap[wanted.view(np.int64) & low_bits_mask])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, wanted[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == wanted[candidates]
    return candidates[is_match], positions[is_match]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating nulls as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract the given byte ranges into a binary array."""
    buffer = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([buffer[start:end] for start, end in bounds], pa.binary())


def chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a text column into row slices of about ``chunk_bytes`` bytes each."""
    row_overhead = 256
    byte_offsets = lengths_to_offsets(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + row_overhead
    )[:-1]
    starts, _ = runs(byte_offsets // chunk_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def rechunk_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str, text_column: str
) -> Iterator[pa.Table]:
    """Rechunk batches sorted by ``key_column`` so that all rows of a key are in the same chunk."""
    pending: list[pa.RecordBatch] = []
    for chunk in (
        batch[rows] for batch in batches for rows in chunks(batch[text_column])
    ):
        if last_key_start := int(runs(chunk[key_column].to_numpy())[0][-1]):
            yield pa.Table.from_batches([*pending, chunk[:last_key_start]])
            pending = []
        pending.append(chunk[last_key_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already configures a size.

    By default a batch of texts is tens of megabytes, which both the JVM and the Python worker hold
    outside Spark's managed memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 3 * CHUNK_BYTES)


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in chunks as an Arrow UDF, returning one value per row.

    ``func`` receives nulls as empty strings and invalid UTF-8 as replacement characters.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in chunks(texts, chunk_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(sanitize_utf8(text))


def sanitize_utf8(text: Column) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))
