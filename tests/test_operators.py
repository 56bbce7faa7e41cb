"""Tests for ranking, quartiles, statistics and connected components.

Results computed over many partitions are compared with brute-force reference implementations.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import desc_nulls_last

from lotcheck.operators.components import find_linked_groups
from lotcheck.operators.profile import profile_numeric_columns_approx, histogram
from lotcheck.operators.quantiles import describe, find_outliers
from lotcheck.operators.ranking import with_occurrence_number, with_row_position
from lotcheck.operators.stats import compute_correlation, fit_linear_trend
from tests.compare import assert_same_rows, column

WEIGHTS_SCHEMA = "kind string, kg decimal(18,6)"
MAX_DECIMAL = Decimal("999999999999.999999")


def weights(session, values, kind="a"):
    return session.createDataFrame(
        [(kind, Decimal(value)) for value in values], WEIGHTS_SCHEMA
    )


def test_row_positions_are_consecutive_across_partitions(uncoalesced):
    rng = random.Random(1)
    rows = [(n, rng.choice([None, 5, 5, 5, rng.randint(0, 99)])) for n in range(2000)]
    df = uncoalesced.createDataFrame(rows, "row_id bigint, x int")
    numbered_df = with_row_position(df, [desc_nulls_last("x"), "row_id"])
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert_same_rows(
        numbered_df, [(*row, n) for n, row in enumerate(sorted_rows, start=1)]
    )


def test_numbers_duplicates_across_sparse_row_ids(uncoalesced):
    rng = random.Random(2)
    row_ids = sorted(rng.sample(range(-300_000, 300_000), 600)) + [2**62]
    rows = [(row_id, rng.choice(["hot"] * 5 + ["b", "c"])) for row_id in row_ids]
    key_counts, expected = Counter(), []
    for row_id, key in rows:
        key_counts[key] += 1
        expected.append((row_id, key, key_counts[key]))
    df = uncoalesced.createDataFrame(
        rng.sample(rows, len(rows)), "row_id bigint, key string"
    )
    assert_same_rows(with_occurrence_number(df, ["key"]), expected)


def test_statistics_match_numpy(uncoalesced):
    rng = random.Random(3)
    groups = {
        str(size): [
            Decimal(rng.choice([7, rng.randint(-9999, 9999)])) / 64 for _ in range(size)
        ]
        for size in (2, 3, 4, 5, 1501)
    }
    groups["extremes"] = [-MAX_DECIMAL, MAX_DECIMAL, MAX_DECIMAL]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = uncoalesced.createDataFrame(
        [*rows, (None, Decimal(1)), ("none", None)], WEIGHTS_SCHEMA
    )
    summary_rows = describe(df, ["kind"], "kg").collect()
    assert len(summary_rows) == len(groups)
    for name, count, *stats in summary_rows:
        values = np.array(groups[name], dtype=float)
        expected = [
            values.mean(),
            values.std(ddof=1),
            *np.percentile(values, [0, 25, 50, 75, 100]),
        ]
        assert count == len(values)
        assert list(map(float, stats)) == pytest.approx(expected, rel=1e-12)


def test_value_on_outlier_boundary_is_not_flagged(spark):
    inliers = ["0.1", "0.1", "0.2", "0.3", "0.3"]
    df = weights(spark, [*inliers, "-0.2", "0.6", "-0.200001", "0.600001"])
    outliers_df = find_outliers(
        df.union(weights(spark, ["9"], "alone")), ["kind"], "kg"
    )
    expected = [(Decimal("-0.200001"), "low"), (Decimal("0.600001"), "high")]
    assert_same_rows(outliers_df.select("kg", "side"), expected)


def test_histogram_edges_are_exact(spark):
    histogram_df = histogram(
        weights(spark, ["0", "0.099999", "0.1", "0.3", "0.7", "1"]), "kg", bins=10
    )
    assert column(histogram_df, "rows", order="bin") == [2, 1, 0, 1, 0, 0, 0, 1, 0, 1]
    assert histogram(weights(spark, ["4", "4"]), "kg").collect() == [(1, 4.0, 4.0, 2)]
    full_range_df = histogram(
        weights(spark, [-MAX_DECIMAL, "0", MAX_DECIMAL]), "kg", bins=2
    )
    assert column(full_range_df, "rows", order="bin") == [1, 2]


def reference_two_sided_p_value(r, n):
    """Compute the two-sided p-value of Pearson's r for n pairs by numerical integration.

    Under independence, the density of arcsin(r) is proportional to its cosine to the power n - 3.
    """

    def integrate_tail(start):
        angles = np.linspace(start, math.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (n - 3), angles)

    return integrate_tail(math.asin(abs(r))) / integrate_tail(0)


@pytest.mark.parametrize(
    ("pairs", "slope", "strength"),
    [(3, 9, "strong"), (40, -0.6, "moderate"), (3000, 0.1, "weak")],
)
def test_correlation_and_trend(spark, pairs, slope, strength):
    x, noise = np.random.default_rng(4).normal(size=(2, pairs))
    y = slope * x + noise
    rows = [*zip(x.tolist(), y.tolist()), (None, 1.0), (99.0, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    r = np.corrcoef(x, y)[0, 1]
    p_value = pytest.approx(reference_two_sided_p_value(r, pairs), rel=1e-5)
    assert compute_correlation(df, "a", "b").first() == (
        pairs,
        pytest.approx(r),
        p_value,
        strength,
    )
    expected_trend = np.polyval(np.polyfit(x, y, 1), np.linspace(x.min(), x.max(), 5))
    fitted = column(fit_linear_trend(df, "a", "b", 5), "fitted", order="point_number")
    assert fitted == pytest.approx(expected_trend)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(0.1, float(n)) for n in range(30)], (30, None, None, None)),
        ([(1.0, 2.0)], (1, None, None, None)),
        ([(1.0, 2.0), (2.0, 0.0)], (2, -1.0, None, "strong")),
        ([(float(n), 2.0 * n) for n in range(64)], (64, 1.0, 0.0, "strong")),
    ],
)
def test_degenerate_correlations(spark, rows, expected):
    df = spark.createDataFrame(rows, "a double, b double")
    assert compute_correlation(df, "a", "b").first() == expected
    assert fit_linear_trend(df, "a", "b", 5).isEmpty() == (expected[1] is None)


def compute_reference_groups(pairs):
    owners_by_key = defaultdict(set)
    for key, owner in pairs:
        owners_by_key[key].add(owner)
    shared_key_owners = [group for group in owners_by_key.values() if len(group) > 1]
    groups = []
    for members in shared_key_owners:
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    return [
        (
            owner,
            min(group),
            len(group),
            sum(owner in members for members in shared_key_owners),
        )
        for group in groups
        for owner in group
    ]


@pytest.mark.parametrize("session", ["spark", "uncoalesced"])
def test_linked_groups_match_reference(request, session):
    rng = random.Random(5)
    chain_owners = [f"chain {n:03}" for n in rng.sample(range(150), 150)]
    pairs = {
        (f"link {n}", chain_owners[n + step]) for n in range(149) for step in (0, 1)
    }
    pairs |= {
        (f"rung {n}", f"ladder {n + step:03}") for n in range(100) for step in (0, 1)
    }
    pairs |= {("hub", owner) for owner in [*map(str, range(300)), "ｚ", "🌱"]}
    pairs |= {("astral", "ｙ"), ("astral", "🌲")}
    pairs |= {(f"k{rng.randrange(200)}", f"o{rng.randrange(200)}") for _ in range(220)}
    spark = request.getfixturevalue(session)
    df = spark.createDataFrame(sorted(pairs), "key string, owner string")
    assert_same_rows(
        find_linked_groups(df, "key", "owner"), compute_reference_groups(pairs)
    )
