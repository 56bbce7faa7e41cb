"""Re-evaluate a stream's results when the parent table they depend on changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lotcheck.functions.sql import literal
from lotcheck.operators.frames import aggregate
from lotcheck.schema import LANDED_AT
from lotcheck.sources.store import Store
from lotcheck.streaming.landing import run_available_now


def run_stream_with_parent(
    parent_df: DataFrame,
    writer: DataStreamWriter,
    store: Store,
    name: str,
    reevaluate: Callable[[DataFrame | None], None],
) -> None:
    """Drain a stream that is validated against ``parent_df``, then handle any parent changes.

    A checksum detects changes since the last call. If rows were only appended, ``reevaluate``
    receives the new rows. If older rows were updated, deleted or backdated, it receives ``None``
    and must do a full recompute.
    """
    bookmarks = store.subfolder("_bookmarks")
    if is_first_call := not bookmarks.exists(name):
        bookmarks.replace(name, _compute_fingerprint(parent_df))
    run_available_now(writer, store, name)
    if is_first_call:
        return
    fingerprint = _compute_fingerprint(parent_df)
    previous = bookmarks.read(name, fingerprint.schema).first()
    if fingerprint.first() == previous:
        return
    is_new = f"{LANDED_AT} > {literal(previous.latest)}" if previous.latest else "true"
    is_append_only = (
        _compute_fingerprint(parent_df.filter(f"({is_new}) IS NOT TRUE")).first()
        == previous
    )
    reevaluate(parent_df.filter(is_new) if is_append_only else None)
    bookmarks.replace(name, fingerprint)


def _compute_fingerprint(df: DataFrame) -> DataFrame:
    return aggregate(
        df, size="count(*)", checksum="bit_xor(xxhash64(*))", latest=f"max({LANDED_AT})"
    )
