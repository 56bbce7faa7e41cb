"""Filter rows by ``row_id`` without shuffling them.

A set of row ids is an exact bitmap, stored as a table with one row per non-empty block of 1,024
ids. Row ids are positional, so even a set covering most of a large sheet has few blocks. Blocks are
counted before they are broadcast, and a bitmap with too many falls back to a sort-merge join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lotcheck.functions.sql import Sql, quote
from lotcheck.operators.bloom import apply_bloom_filter
from lotcheck.operators.frames import aggregate, alias_exprs, observe_metrics
from lotcheck.schema import ROW_ID
from lotcheck.scratch import materialize

# Each block takes about 200 bytes when broadcast.
MAX_BLOCKS = 1 << 18

_WORDS_PER_BLOCK = 16
_BLOCK_INDEX = f"shiftright({ROW_ID}, 10)"
_WORD_INDEX = f"int(shiftright({ROW_ID}, 6) & {_WORDS_PER_BLOCK - 1})"
_BIT_INDEX = f"int({ROW_ID} & 63)"
_IS_MEMBER = (
    f"{_BLOCK_INDEX} = _block AND getbit(_words[{_WORD_INDEX}], {_BIT_INDEX}) = 1"
)


@dataclass(frozen=True)
class RowIdBitmap:
    """A bitmap of row ids.

    Attributes:
        blocks: The materialized bitmap blocks.
        size: The number of distinct ids.
        span: The minimum and maximum id.
        is_unique: Whether every input row had a distinct, non-null id.
        is_compact: Whether the bitmap is small enough to broadcast.
    """

    blocks: DataFrame
    size: int
    span: tuple[int | None, int | None]
    is_unique: bool
    is_compact: bool

    @classmethod
    def of(cls, rows: DataFrame) -> RowIdBitmap:
        """Eagerly build a bitmap from the ids of ``rows``. A null id is never a member."""
        bit_exprs = alias_exprs(
            _block=_BLOCK_INDEX, word=_WORD_INDEX, bit=f"shiftleft(1L, {_BIT_INDEX})"
        )
        word_exprs = [
            f"bit_or(IF(word = {i}, bit, 0L))" for i in range(_WORDS_PER_BLOCK)
        ]
        blocks_df = aggregate(
            rows.selectExpr(ROW_ID, *bit_exprs),
            ["_block"],
            _words=f"array({', '.join(word_exprs)})",
            _size=" + ".join(f"bit_count({word})" for word in word_exprs),
            _rows="count(*)",
            _low=f"min({ROW_ID})",
            _high=f"max({ROW_ID})",
        )
        blocks_df, observation = observe_metrics(
            blocks_df,
            blocks="count(*)",
            size="coalesce(sum(_size), 0)",
            is_unique="sum(_size) <=> sum(_rows)",
            low="min(_low)",
            high="max(_high)",
        )
        materialized_df = materialize(blocks_df)
        metrics = observation.get
        span = metrics["low"], metrics["high"]
        return cls(
            materialized_df,
            metrics["size"],
            span,
            metrics["is_unique"],
            metrics["blocks"] <= MAX_BLOCKS,
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the bitmap."""
        if not self.size:
            return rows.limit(0)
        if not self.is_compact:
            keyed_df = rows.selectExpr("*", f"{_BLOCK_INDEX} AS _block")
            rows = apply_bloom_filter(keyed_df, self.blocks, ["_block"]).drop("_block")
        return self._joined(rows, "left_semi")

    def in_span(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is within ``span``. The scan skips files outside that range."""
        return rows.filter(col(ROW_ID).between(*self.span))

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the bitmap."""
        return self._joined(rows, "left_anti") if self.size else rows

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Return all rows with a boolean column ``name``, true where the id is in the bitmap."""
        flag_expr = f"_block IS NOT NULL AS {quote(name)}"
        return self._joined(rows, "left").selectExpr(
            *map(quote, rows.columns), flag_expr
        )

    def ranked(self, rows: DataFrame, name: str) -> DataFrame:
        """Return the rows whose id is in the bitmap, with the id's 1-based rank as ``name``.

        The bitmap must be compact.
        """
        preceding_word_counts = (
            f"IF({_WORD_INDEX} > {i}, bit_count(_words[{i}]), 0)"
            for i in range(_WORDS_PER_BLOCK - 1)
        )
        rank_in_word = f"bit_count(shiftleft(_words[{_WORD_INDEX}], 63 - {_BIT_INDEX}))"
        rank_expr = f"_earlier + {' + '.join(preceding_word_counts)} + {rank_in_word} AS {quote(name)}"
        joined_df = self._joined(
            rows, "inner", _earlier="sum(_size) OVER (ORDER BY _block) - _size"
        )
        return joined_df.selectExpr(*map(quote, rows.columns), rank_expr)

    def _joined(self, rows: DataFrame, how: str, **extra_exprs: Sql) -> DataFrame:
        blocks_df = self.blocks.selectExpr(
            "_block", "_words", *alias_exprs(**extra_exprs)
        )
        join_hint = "broadcast" if self.is_compact else "merge"
        return rows.join(blocks_df.hint(join_hint), expr(_IS_MEMBER), how)
