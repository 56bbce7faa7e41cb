"""Split CSV files of any size into numbered records, using multiple tasks per file.

Each task reads one chunk of a file (the ``piece`` column) as lines, and cannot know whether the
chunk starts inside a quoted field. It therefore evaluates both cases, and one summary row per chunk
is then used to determine which case applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions.csv_text import ends_in_quotes
from lotcheck.functions.sql import Sql
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.operators.joins import lookup_join
from lotcheck.scratch import materialize

_CHUNK_KEY = ["source_file", "piece"]
_CHUNK_WINDOW = "OVER (PARTITION BY source_file, piece ORDER BY serial)"
_FILE_WINDOW = "OVER (PARTITION BY source_file ORDER BY piece)"
_IS_BLANK = r"line IN ('', '\r')"


def read_records(
    spark: SparkSession, path: str, multiline: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the records of intact files, and the ``source_file`` of files that end inside quotes.

    Each ``record`` has a ``source_file``, ``landed_at`` and ``source_row``, which is 1-based and
    skips empty lines. If ``multiline`` is false, every line is a record, regardless of quoting.
    """
    lines_df = materialize(_read_lines(spark, path, multiline))
    chunks_df = materialize(_resolve_chunk_states(lines_df))
    numbered_df = lookup_join(
        lines_df, chunks_df.filter("NOT is_broken"), _CHUNK_KEY, "inner"
    ).selectExpr(
        *_CHUNK_KEY,
        "serial",
        "landed_at",
        *alias_exprs(
            line=r"IF(open[entry], line, regexp_replace(line, '\\r\\z', ''))",
            is_part="open[entry] OR open_before[entry]",
            source_row="ended_before + ended[entry] + int(open[entry])",
        ),
    )
    lineage_cols = ["source_file", "landed_at", "source_row"]
    single_line_df = numbered_df.filter("NOT is_part AND line <> ''").selectExpr(
        *lineage_cols, "line AS record"
    )
    sorted_lines = "sort_array(collect_list(struct(piece, serial, line))).line"
    multiline_df = aggregate(
        numbered_df.filter("is_part"),
        lineage_cols,
        record=rf"array_join({sorted_lines}, '\n')",
    )
    return (
        union_by_name([single_line_df, multiline_df]),
        chunks_df.filter("is_broken").select("source_file").distinct(),
    )


def _read_lines(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read lines with the quote state before and after each, and a running count of ended records.

    Each value is a pair: index 0 assumes that the chunk starts outside quotes, and index 1 inside.
    """
    open_exprs = (
        ends_in_quotes("line", in_quotes) if multiline else "false"
        for in_quotes in (False, True)
    )
    text_df = spark.read.text(path, lineSep="\n").selectExpr(
        *alias_exprs(
            line="make_valid_utf8(value)",
            source_file="_metadata.file_path",
            landed_at="_metadata.file_modification_time",
            piece="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
        )
    )
    lines_df = _accumulate_quote_state(
        text_df.selectExpr("*", f"array({', '.join(open_exprs)}) AS open"),
        _CHUNK_WINDOW,
    )
    ended_exprs = (
        f"count_if(NOT open[{start_state}] AND NOT {_IS_BLANK}) {_CHUNK_WINDOW}"
        for start_state in (0, 1)
    )
    return lines_df.selectExpr(
        "*",
        f"lag(open, 1, array(false, true)) {_CHUNK_WINDOW} AS open_before",
        f"array({', '.join(ended_exprs)}) AS ended",
    )


def _resolve_chunk_states(lines_df: DataFrame) -> DataFrame:
    """Compute each chunk's record offset and starting quote state (``entry``, the pair index)."""
    totals_df = aggregate(
        lines_df, _CHUNK_KEY, open="max_by(open, serial)", ended="max_by(ended, serial)"
    )
    states_df = _accumulate_quote_state(totals_df, _FILE_WINDOW).selectExpr(
        "*", f"int(lag(open[0], 1, false) {_FILE_WINDOW}) AS entry"
    )
    return states_df.selectExpr(
        *_CHUNK_KEY,
        "entry",
        f"sum(ended[entry]) {_FILE_WINDOW} - ended[entry] AS ended_before",
        "max_by(open[0], piece) OVER (PARTITION BY source_file) AS is_broken",
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: Sql) -> DataFrame:
    """Replace each row's quote state transition in ``open`` with the cumulative one up to that row.

    A transition preserves the state, toggles it, or sets it regardless of the previous state.
    """
    flip_parity = f"count_if(open[0] AND NOT open[1]) {window} % 2 = 1 AS flipped"
    last_reset = f"last(IF(open[0] = open[1], open[0] <> flipped, NULL), true) {window} AS settled"
    cumulative_state = (
        "array(nvl(settled, false) <> flipped, nvl(settled, true) <> flipped) AS open"
    )
    other_cols = (column for column in transitions_df.columns if column != "open")
    return (
        transitions_df.selectExpr("*", flip_parity)
        .selectExpr("*", last_reset)
        .selectExpr(*other_cols, cumulative_state)
    )
