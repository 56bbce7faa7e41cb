"""HyperMinHash sketches of shingle sets.

Based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). The leading bits of a hash
select a bucket. Each bucket stores its minimum hash in a 16-bit register, encoded like a small
float: the leading-zero count and the ten bits after the first set bit. Zero marks an empty bucket.
"""

from __future__ import annotations

from math import ceil, log, log1p, sqrt

import numpy as np
import pyarrow as pa

from lotcheck.llm.arrays import GOLDEN_RATIO, parent_indices, runs, splitmix64
from lotcheck.llm.words import hash_ngrams, tokenize_whitespace

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
NUM_BUCKETS = 1 << _BUCKET_BITS

# Column j is the probe sequence used to find a non-empty donor bucket when bucket j is empty.
_DENSIFICATION_ORDER = (
    splitmix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
    .reshape(NUM_BUCKETS, -1)
    .argsort(axis=0)
)
_DENSIFICATION_ORDER = _DENSIFICATION_ORDER.astype(np.uint8)


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with per-text offsets."""
    tokens = tokenize_whitespace(texts, lower=True)
    shingles, offsets = hash_ngrams(tokens.hashes(), tokens.offsets, shingle_size)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices, _ = runs(shingles, parent_indices(offsets))
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per shingle set. Each set must be sorted in ascending order."""
    register_indices = parent_indices(offsets) << _BUCKET_BITS | (
        shingles >> 64 - _BUCKET_BITS
    ).view(np.int64)
    min_indices, _ = runs(register_indices)
    remaining_bits = shingles[min_indices] << _BUCKET_BITS >> 11
    fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
    mantissa = np.ldexp(fraction, _MANTISSA_BITS + 1).astype(np.int32) % (
        1 << _MANTISSA_BITS
    )
    registers = np.zeros((len(offsets) - 1, NUM_BUCKETS), np.uint16)
    registers.ravel()[register_indices[min_indices]] = (
        54 - exponent
    ) << _MANTISSA_BITS | mantissa
    return registers


def band_shape(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the LSH band count and band size that meet ``miss_rate`` for pairs at ``threshold``.

    Bands are as large as the sketch allows, to minimize false-positive candidate pairs.
    """
    for band_size in range(16, 0, -1):
        num_bands = ceil(log(miss_rate) / log1p(-min(threshold**band_size, 0.99)))
        if num_bands * band_size <= NUM_BUCKETS:
            return num_bands, band_size
    raise ValueError(
        f"{NUM_BUCKETS} registers cannot find pairs at {threshold} that reliably"
    )


def compute_band_keys(
    registers: np.ndarray, num_bands: int, band_size: int
) -> np.ndarray:
    """Return one LSH key per sketch and band.

    Empty buckets are first filled from non-empty ones (Shrivastava, "Optimal Densification for
    Fast and Accurate Minwise Hashing", 2017); otherwise all short texts would share band keys.
    """
    tagged = registers.astype(np.uint64) << _BUCKET_BITS | np.arange(
        NUM_BUCKETS, dtype=np.uint64
    )
    densified = tagged[:, : num_bands * band_size].copy()
    rows, buckets = np.nonzero(
        (densified < NUM_BUCKETS) & registers.any(axis=1, keepdims=True)
    )
    for donor_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        densified[rows, buckets] = donor_values = tagged[rows, donor_buckets[buckets]]
        rows = rows[donor_values < NUM_BUCKETS]
        buckets = buckets[donor_values < NUM_BUCKETS]
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO
    for offset in range(band_size):
        keys = splitmix64(keys + densified[:, offset::band_size])
    return keys.view(np.int64)


def expected_collisions(size: float, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes."""
    load = size / NUM_BUCKETS
    other_loads = other_sizes / NUM_BUCKETS
    bounds = 0.5 ** np.arange(32)
    interval_probs = np.diff(np.exp(-np.outer(load + other_loads, bounds)))
    return (
        NUM_BUCKETS
        * load
        * other_loads
        / (load + other_loads)
        * (interval_probs @ bounds[1:])
        / 2**_MANTISSA_BITS
    )


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to each other set, correcting for chance collisions."""
    matches = ((other_sketches == sketch) & (sketch > 0)).sum(axis=1)
    return (matches - expected_collisions(size, other_sizes)) / np.count_nonzero(
        other_sketches | sketch, axis=1
    )


def jaccard_lower_bound(similarity: float) -> float:
    """Return a bound six standard errors below the expected estimate for this similarity."""
    return (
        similarity
        - 6 * sqrt(similarity * (1 - similarity) / NUM_BUCKETS)
        - 1 / NUM_BUCKETS
    )
