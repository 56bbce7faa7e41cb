"""Encode text with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lotcheck.llm.arrays import flatten_bytes
from lotcheck.llm.words import lower_ascii

_MAX_CACHED_WORDS = 400_000

_IS_CLAUSE_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

# Detects tokenizers sensitive to whitespace, case or context: they encode this differently per word.
_PROBE_TEXT = " The  cat's\tHAT, e.g. 12.5%!\r\n\nÉté: Zoo?'ll x\x0b\x0cy; Ab.cd \u0301a 東京 End. "


class TokenEncoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that lowercases, drops whitespace and splits letters from punctuation encodes a word
    the same way in any context, so words are cached. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._cache: dict[str, bytes] = {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(
            f"{token.content} x{token.content}y" for token in added_tokens
        )
        self.by_word = self._by_word(pa.array([probe]))[0].tobytes() == self._whole(
            probe
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if self.by_word:
            return self._by_word(texts)
        data, offsets = flatten_bytes(
            pa.array(map(self._whole, texts.to_pylist()), pa.large_binary())
        )
        return data.view(np.uint32), offsets // 4

    def _whole(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(_separate_punctuation(texts))
        words = word_lists.flatten().dictionary_encode()
        is_ascii_alpha = pc.ascii_is_alpha(words.dictionary)
        normalized = pc.if_else(
            is_ascii_alpha, pc.ascii_lower(words.dictionary), words.dictionary
        )
        encoded = self._cached(normalized.to_numpy(zero_copy_only=False).tolist())
        data, offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return data.view(np.uint32), offsets[word_lists.offsets.to_numpy()] // 4

    def _cached(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word, encoding any cache misses.

        Words containing only ASCII letters need no normalization and go directly to the model.
        """
        if len(self._cache) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first are likely the most frequent.
            while len(self._cache) > _MAX_CACHED_WORDS * 3 // 4:
                self._cache.popitem()
        cache = self._cache
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if word in cache:
                continue
            if word.isascii() and word.isalpha():
                cache[word] = array(
                    "I", [token.id for token in tokenize(word)]
                ).tobytes()
            else:
                cache[word] = self._whole(word)
        return list(map(cache.__getitem__, words))


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each clause punctuation mark that follows an ASCII letter."""
    data, offsets = flatten_bytes(texts)
    positions = np.flatnonzero(_IS_CLAUSE_PUNCTUATION[data[1:]]) + 1
    positions = positions[lower_ascii(data[positions - 1]) - np.uint8(ord("a")) < 26]
    spaced_data = np.insert(data, positions, ord(" "))
    buffers = [
        None,
        pa.py_buffer(offsets + np.searchsorted(positions, offsets)),
        pa.py_buffer(spaced_data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
