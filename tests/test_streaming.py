"""Tests that streaming results match a batch run, regardless of micro-batch splits or restarts."""

from __future__ import annotations

import random

import pytest
from lotcheck.sheets import BAGS, BATCHES, SCANS, SHEET_NAMES
from lotcheck.streaming.reconciliation import reconcile_batches
from lotcheck.streaming.scans import check_scans
from lotcheck.streaming.upserts import UpsertTable
from tests import samples
from tests.compare import assert_same_rows, expected_rows
from tests.samples import RUN_TIME


def land_micro_batches(data_dir, landing_dir, num_batches=3):
    """Randomly split the rows into micro-batches and write them to the landing directory in turn.

    The first micro-batch has no bags, so its scans arrive before the bags they reference.
    """
    rng = random.Random(8)
    micro_batches = [{name: [] for name in SHEET_NAMES} for _ in range(num_batches)]
    for name in SHEET_NAMES:
        for row in samples.read(data_dir, name):
            rng.choice(micro_batches[name == BAGS.name :])[name].append(row)
    for micro_batch in micro_batches:
        yield samples.write_landing_files(landing_dir, micro_batch)


parametrize_stream_static_joins = pytest.mark.parametrize(
    ("job", "streamed", "stored", "statement"),
    [
        (reconcile_batches, BAGS, BATCHES, "batch_balances"),
        (check_scans, SCANS, BAGS, "suspect_bags"),
    ],
)


def test_upserts_keep_the_latest_row_across_snapshots_and_replays(spark, store):
    table = UpsertTable(store, "key", "key int, value int", snapshot_every=3)
    assert table.read().isEmpty()
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        changes = {batch_id: None, batch_id + 1: batch_id, -1: batch_id}
        table.upsert(
            spark.createDataFrame(list(changes.items()), table.schema), batch_id
        )
        expected |= changes
    assert_same_rows(table.read(), expected.items())
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 3


def compute_reference_links(data_dir):
    """Map (link type, parent ID) to (child count, parent weight, discrepant scan count, status)."""
    balances = expected_rows(data_dir, "batch_balances")
    links = {
        ("bag_to_batch", batch_id): (n, kg, None, status)
        for batch_id, n, _, kg, status in balances
    }
    suspect_bags = {row[0]: row[3:] for row in expected_rows(data_dir, "suspect_bags")}
    for bag_id, _, kg, scan_count, *_ in expected_rows(data_dir, "bag_register"):
        is_orphan, discrepant_count, application_count = suspect_bags.get(
            bag_id, (False, 0, 1)
        )
        status_flags = {
            "orphan": is_orphan,
            "misweighed": discrepant_count,
            "reused": application_count > 1,
        }
        status = next(filter(status_flags.get, status_flags), "ok")
        if scan_count:
            links["scan_to_bag", bag_id] = scan_count, kg, discrepant_count, status
    return links
