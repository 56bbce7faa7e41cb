"""Vectorised tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotcheck.llm.arrays import (
    GOLDEN_RATIO,
    uint64_windows,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ーｰ\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


class WordSpans(NamedTuple):
    """Byte spans of words in ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = uint64_windows(self.data)
        hashes = splitmix64(
            windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        (long_words,) = (self.lengths > 8).nonzero()
        block_counts = (self.lengths[long_words] - 1) // 8
        word_idx = long_words.repeat(block_counts)
        byte_offsets = 8 * concat_ranges(1, block_counts)
        masks = _PREFIX_BYTE_MASKS[np.minimum(self.lengths[word_idx] - byte_offsets, 8)]
        blocks = (
            windows[self.starts[word_idx] + byte_offsets] & masks
        ) + byte_offsets.view(np.uint64) * GOLDEN_RATIO
        np.add.at(hashes, word_idx, splitmix64(blocks))
        return hashes + self.lengths.view(np.uint64)

    def beginnings(self, size: int) -> np.ndarray:
        """Return each word's first ``size`` bytes (8 at most) as uint64, skipping shorter words."""
        return (
            uint64_windows(self.data)[self.starts[self.lengths >= size]]
            & _PREFIX_BYTE_MASKS[size]
        )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5


def tokenize_whitespace(
    texts: pa.Array | pa.ChunkedArray, lower: bool = False
) -> WordSpans:
    """Split texts on ASCII whitespace. ``lower`` lowercases A to Z only."""
    data, offsets = flatten_bytes(texts)
    word_mask = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    return tokenize_by_mask(lower_ascii(data) if lower else data, offsets, word_mask)


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercased runs of letters and digits, dropping punctuation."""
    return tokenize_by_mask(*_build_word_mask(texts))


def tokenize_multilingual(texts: pa.Array) -> WordSpans:
    """Like :func:`tokenize_alphanumeric`, but split scripts without spaces into single characters.

    Combining marks stay with their base character, and these scripts' punctuation is dropped too.
    """
    data, offsets, word_mask = _build_word_mask(texts)
    starts = np.flatnonzero(word_mask & (data >= 0xE0))
    sizes = 3 + (data[starts] >= 0xF0)
    buffers = map(
        pa.py_buffer, (lengths_to_offsets(sizes), data[concat_ranges(starts, sizes)])
    )
    chars = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    is_delimiter, is_unspaced, is_mark = (
        np.array(pc.match_substring_regex(chars.dictionary, pattern), bool)[
            chars.indices.to_numpy()
        ]
        for pattern in (
            r"[\p{P}\p{S}\p{Z}\x{FE00}-\x{FE0F}]",
            _UNSPACED_SCRIPT_PATTERN,
            r"\p{M}",
        )
    )
    word_mask[concat_ranges(starts[is_delimiter], sizes[is_delimiter])] = False
    breaks = np.zeros(len(data) + 1, bool)
    breaks[starts[is_unspaced]] = breaks[(starts + sizes)[is_unspaced]] = True
    breaks[starts[is_mark]] = False
    return tokenize_by_mask(data, offsets, word_mask, breaks)


def tokenize_by_mask(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    breaks: np.ndarray | None = None,
) -> WordSpans:
    """Return the runs of bytes set in ``word_mask``, split at text boundaries and ``breaks``."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    if breaks is not None:
        continues_word[breaks] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, offsets))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's word n-grams.

    A non-empty text with fewer than ``n`` words yields a single n-gram.
    """
    word_counts = np.diff(offsets)
    ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    padded_starts = lengths_to_offsets(word_counts + n)[:-1]
    padded = np.zeros(len(hashes) + n * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = hashes
    rolling_hashes = padded[:-n]
    for shift in range(1, n):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO + padded[shift : shift - n]
    return splitmix64(
        rolling_hashes[concat_ranges(padded_starts, ngram_counts)]
    ), lengths_to_offsets(ngram_counts)


def _build_word_mask(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the lowercased texts, and a mask of the word bytes."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    word_mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )
    # UTF-8 lead bytes of the Latin-1 symbols, and of the punctuation and symbols from U+2000 on.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return data, offsets, word_mask
