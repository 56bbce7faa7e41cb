from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import product
from random import Random
from time import process_time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lotcheck.llm.flow import allocate_capped_targets, min_cost_max_flow
from lotcheck.llm.mixing import count_words, fill_gaps, mix_corpus, plan_mix
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    table,
    with_colliding_columns,
)

PATTERNS = [("a",), ("a", "b"), ("b", None)]


def objective_value(flow, sizes):
    """Score a flow by total tokens, then by least repetition: a token in its k-th epoch costs k."""
    totals = {pattern: sum(allocation.values()) for pattern, allocation in flow.items()}
    cost = sum(
        token // sizes[p] + 1 for p, total in totals.items() for token in range(total)
    )
    return sum(totals.values()), -cost


def is_feasible(flow, sizes, quotas):
    within_epochs = all(
        sum(allocation.values()) <= 2 * sizes[p] for p, allocation in flow.items()
    )
    return within_epochs and sum(map(Counter, flow.values()), Counter()) <= Counter(
        quotas
    )


@settings(max_examples=25)
@given(st.tuples(*[st.integers(0, 2)] * 3), st.tuples(*[st.integers(0, 4)] * 3))
def test_flow_matches_brute_force_optimum(sizes, quotas):
    sizes, quotas = dict(zip(PATTERNS, sizes)), dict(zip(("a", "b", None), quotas))
    options = [
        [dict(zip(p, n)) for n in product(range(5), repeat=len(p))] for p in PATTERNS
    ]
    flows = (dict(zip(PATTERNS, choice)) for choice in product(*options))
    optimum = max(
        objective_value(flow, sizes)
        for flow in flows
        if is_feasible(flow, sizes, quotas)
    )
    solution = min_cost_max_flow(sizes, quotas, max_epochs=2, steps=1)
    assert (
        is_feasible(solution, sizes, quotas)
        and objective_value(solution, sizes) == optimum
    )


def test_solves_many_overlapping_patterns_within_a_minute():
    rng, sizes = Random(3), {}
    while len(sizes) < 50_000:
        sizes[tuple(sorted(rng.sample(range(40), rng.randint(1, 6))))] = rng.randint(
            1, 10**6
        )
    quotas = {
        source: sum(sizes.values()) * (source % 3 + 1) ** 2 // 185
        for source in range(40)
    }
    start_time, allocated = process_time(), Counter()
    for tokens in min_cost_max_flow(sizes, quotas, max_epochs=3).values():
        allocated.update(tokens)
    assert allocated == quotas and process_time() - start_time < 60


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 3)), min_size=1, max_size=7)
)
def test_targets_match_iterative_redistribution(sources):
    sizes, weights = (dict(enumerate(column)) for column in zip(*sources))
    targets = dict.fromkeys(sizes, 0)
    excess = Fraction(sum(sizes.values()))
    while excess:
        below_cap = [n for n in sizes if targets[n] < 3 * sizes[n]]
        for n in below_cap:
            share = excess * weights[n] / sum(map(weights.get, below_cap))
            targets[n] = min(targets[n] + share, 3 * sizes[n])
        excess = Fraction(sum(sizes.values()) - sum(targets.values()))
    assert allocate_capped_targets(sizes, weights, sum(sizes.values()), 3) == targets


def test_sampling_is_order_independent_for_tied_id_and_size(spark):
    rows = [(7, f"word{n}", "web") for n in range(20)]
    schema = {"doc_id": "int64", "text": "string", "source": "string"}
    dfs = table(spark, rows, **schema), table(spark, rows[::-1], **schema)
    assert_same_rows(*(mix_corpus(docs, {"web": 1}, lit(1), budget=10) for docs in dfs))


def test_redistributes_shortfall_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 5}
    weights = {"a": 3, "b": 1, "c": 2}
    assert allocate_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }


def test_overlapping_sources_meet_targets_regardless_of_partitioning(spread):
    rng = Random(1)
    tag_lists = [["web"]] * 8 + [["web", "news"], ["news", "web", "web"]]
    tag_lists += [["news"], ["unweighted"], None]
    rows = [(n, rng.choice(tag_lists), rng.randint(1, 40)) for n in range(3000)]
    rows += [(-1, ["rare"], 9), (-1, ["rare"], 9), (None, ["web"], 5)]
    rows += [(-2, [], 5), (-3, ["web"], None)]
    docs = table(
        spread, rows, doc_id="int64", tags=pa.list_(pa.string()), tokens="int64"
    )
    weights = {"web": 2, "news": 3, "rare": 1, None: 1}

    def collect_plan(df, seed=0):
        return plan_mix(
            df, weights, col("tokens"), "tags", budget=60_054, seed=seed
        ).collect()

    plan = collect_plan(with_colliding_columns(docs, "draws"))
    sampled_tokens, targets = Counter(), {}
    for row in plan:
        assert 0 <= sum(draw.copies for draw in row.draws) <= (3 if row.tokens else 0)
        sampled_tokens.update(
            {draw.source: draw.copies * (row.tokens or 0) for draw in row.draws}
        )
        targets |= {draw.source: draw.target for draw in row.draws}
    assert targets == {
        "web": 20_000,
        "news": 30_000,
        None: 10_000,
        "rare": 54,
        "unweighted": 0,
    }
    assert sampled_tokens == pytest.approx(targets, abs=80) and len(plan) == len(rows)
    # "web" can meet its target without the shared documents, so they all go to the smaller source.
    assert not any(row.draws[1].copies for row in plan if len(row.draws) == 2)
    assert_colliding_columns_preserved(plan)
    draws = [(row.doc_id, row.draws) for row in plan]
    assert_same_rows(
        [(row.doc_id, row.draws) for row in collect_plan(docs.repartition(5))], draws
    )
    assert {row.doc_id: row.draws for row in collect_plan(docs, seed=1)} != dict(draws)


@pytest.mark.parametrize(
    ("sizes", "cuts", "moved"),
    [
        ([5, 100, 3, 9, 2], [10], {2: (1, 10), 4: (1, 10)}),
        ([5, 100, 3, 9, 2], [5], {}),
        ([5, 100, 3, 9, 2], [95], {}),
        ([100, 9, 3, 2], [5, 14], {2: (0, 5), 3: (0, 5), 1: (0, 14)}),
        ([100], [1, 1, 99], {}),
    ],
)
def test_fill_gaps_moves_small_items_before_cutoff_only_if_error_decreases(
    sizes, cuts, moved
):
    assert fill_gaps(dict(enumerate(sizes)), cuts) == moved


def test_target_error_stays_within_short_document_size_despite_long_documents(spread):
    rng = Random(2)
    sizes = [5000 if n % 101 == 0 else rng.randint(1, 400) for n in range(2400)]
    rows = [(n, f"source {min(n % 12, 8)}", size) for n, size in enumerate(sizes)]
    docs = table(spread, rows, doc_id="int64", source="string", tokens="int64")
    weights = {f"source {n}": n + 1 for n in range(9)}
    sampled_tokens, targets = Counter(), {}
    for row in plan_mix(docs, weights, col("tokens"), budget=200_000).collect():
        (draw,) = row.draws
        sampled_tokens[row.source] += draw.copies * row.tokens
        targets[row.source] = draw.target
    assert sampled_tokens == pytest.approx(targets, abs=sorted(sizes)[len(sizes) // 10])


def test_mix_corpus_upsamples_and_drops_rows(spark):
    rows = [(1, "a b\tc", "x"), (2, None, "x"), (3, "", "x")]
    rows += [(4, "w " * 50_000, None), (5, "z", "y")]
    docs = with_colliding_columns(
        table(spark, rows, doc_id="int64", text="string", source="string")
    )
    mixed = mix_corpus(docs, {"x": 1, None: 1}, count_words(docs.text), budget=100_009)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 3, 4: 2}
    assert mix_corpus(docs.limit(0), {"x": 1}, lit(1)).isEmpty()
    with pytest.raises(ValueError, match="more than 2 distinct"):
        mix_corpus(docs, {}, lit(1), max_patterns=2)
