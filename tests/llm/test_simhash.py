"""Test SimHash fingerprints and the pigeonhole Hamming search against brute force."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cobasket.llm import hamming
from cobasket.llm.simhash import drop_near_duplicates, near_duplicate_groups
from cobasket.plans.limits import MAX_ROWS_PER_KEY
from tests.llm.corpus import (
    make_documents,
    lower,
    edge_case_rows,
    generate_text,
    sliding_windows,
    words_of,
)
from tests.support.frames import frame, rows, settings


def signed(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = words_of(lower(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def make_near_duplicates():
    """Yield a chain of documents, each differing from the previous one by a single word."""
    rng = random.Random(0)
    words = words_of(generate_text(5, 600))
    for i in range(40):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield 300 - i, " ".join(words)


def expected_groups(docs):
    groups = []
    for row in [(doc_id, fingerprint(text)) for doc_id, text in docs]:
        connected_groups = [
            g for g in groups if any(distance(row[1], value) <= 2 for _, value in g)
        ]
        groups = [g for g in groups if g not in connected_groups] + [
            [row, *sum(connected_groups, [])]
        ]
    return [(min((i for i, _ in g if i is not None), default=None), g) for g in groups]


@pytest.mark.parametrize("rows_per_key", [1, MAX_ROWS_PER_KEY.default])
def test_groups_match_brute_force(spark, rows_per_key):
    docs = [*edge_case_rows(), *make_near_duplicates()]
    groups = expected_groups(docs)
    assert any(
        distance(a, b) > 2 for _, g in groups for (_, a), (_, b) in combinations(g, 2)
    )
    with settings(spark, {MAX_ROWS_PER_KEY.setting: rows_per_key}):
        groups_df = near_duplicate_groups(make_documents(spark, docs))
    assert rows(groups_df) == Counter(
        (*row, min_doc_id) for min_doc_id, group in groups for row in group
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = [*edge_case_rows(), (None, "one")]
    deduped_df = drop_near_duplicates(make_documents(spark, docs))
    assert rows(deduped_df, "doc_id", "keeper") == Counter(
        (i, "extra") for i, _ in expected_groups(docs)
    )


@pytest.mark.parametrize(
    ("limit", "probe_cost"), [(0, 32), (2, 32), (2, 0.5), (2, 0.01), (5, 1)]
)
def test_hamming_pairs_match_brute_force_across_probe_plans(spark, limit, probe_cost):
    rng = random.Random(0)
    values = {rng.getrandbits(64) for _ in range(100)} | {0, 2**63, 2**64 - 1}
    for centre, size in zip(sorted(values)[::40], (500, 30, 5), strict=True):
        bit_flips = [rng.sample(range(64), rng.randint(0, 4)) for _ in range(size)]
        values |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    values = sorted(map(signed, values))
    pairs_df = hamming.find_hamming_pairs(
        frame(spark, zip(values), "value long"), limit, probe_cost
    )
    assert rows(pairs_df) == Counter(
        (high, low)
        for low, high in combinations(values, 2)
        if distance(low, high) <= limit
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 4, 50)).cumsum(axis=1)
    thresholds, min_costs = hamming.allocate_thresholds(costs, 2)
    valid_allocations = [
        allocation for allocation in product(range(4), repeat=3) if sum(allocation) == 3
    ]
    for value in range(50):
        best = min(
            valid_allocations,
            key=lambda allocation, value=value: costs[
                range(3), allocation, value
            ].sum(),
        )
        assert tuple(thresholds[:, value] + 1) == best
        assert min_costs[value] == pytest.approx(costs[range(3), best, value].sum())


def test_probe_plan_skips_skewed_partition():
    masks = [2**21 - 1, 2**42 - 2**21, -(2**42)]
    histogram = np.zeros((3, hamming._NUM_BUCKETS))
    histogram[0, 5] = 10_000
    probes = hamming.ProbePlan(2, 32, masks, histogram).probes(np.array([5]))
    probe_counts = Counter(
        partition for batch in probes for partition in batch["part"].to_pylist()
    )
    assert probe_counts == {1: 22, 2: 1}


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 2)) < 0.5, 32) ^ (rng.random((2000, 64)) < 0.2)
    ).astype(float)
    even_mask = int("01" * 32, 2)
    assert set(hamming.group_correlated_bits(bits.T @ bits, 2000, 2)) == {
        even_mask,
        signed(even_mask << 1),
    }


def test_partition_count_decreases_as_input_size_grows():
    assert [
        hamming.choose_partition_count(n_values, 2) for n_values in (0, 10**6, 10**11)
    ] == [3, 3, 2]
