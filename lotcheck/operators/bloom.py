"""Bloom filtering that drops non-matching rows before a join shuffles them.

The filter is a blocked Bloom filter stored as a table of 64-bit words: a key's hash selects one
word and four bits in it. Only non-zero words are stored, so the table is small for few keys and
never has more than ``max_words`` rows, which makes it safe to broadcast. At the default size the
false positive rate is about 1% for ten million keys, and rises gradually beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lotcheck.functions.sql import quote
from lotcheck.operators.frames import aggregate, alias_exprs
from lotcheck.operators.joins import build_key_hash, is_broadcastable, lookup_join
from lotcheck.scratch import materialize

MAX_FILTER_WORDS = 1 << 21
# For jobs that hold several filters at once.
SMALL_FILTER_WORDS = 1 << 19

_BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame,
    wanted: DataFrame,
    on: Sequence[str],
    max_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose key is in ``wanted``, plus a few false positives. ``df`` is not shuffled."""
    key_hash = build_key_hash(df, on)
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    bit_masks = (f"shiftleft(1L, {position})" for position in bit_positions)
    word_idx = f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {max_words:d})"
    probe_exprs = alias_exprs(_word=word_idx, _mask=" | ".join(bit_masks))
    words = aggregate(wanted.selectExpr(*probe_exprs), ["_word"], _bits="bit_or(_mask)")
    bloom = broadcast(words.withColumnRenamed("_word", "_set_word"))
    might_contain = expr("_word = _set_word AND _bits & _mask = _mask")
    return (
        df.selectExpr("*", *probe_exprs)
        .join(bloom, might_contain, "left_semi")
        .drop("_word", "_mask")
    )


def matching(df: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is in ``wanted``, shuffling very few non-matching rows.

    ``wanted`` should be materialized and have few or no duplicate keys. The rows that pass the
    Bloom filter are materialized, so that hot key detection does not rebuild the filter and rescan
    the input.
    """
    keys = wanted.select(*map(quote, on))
    candidates = (
        df if is_broadcastable(keys) else materialize(apply_bloom_filter(df, keys, on))
    )
    return lookup_join(candidates, keys, on, "left_semi").select(
        *map(quote, df.columns)
    )
