"""Tests for candidate generation under each pruning rule, verification and chunk-local mining."""

from collections import Counter

import pytest
from pyspark.sql.functions import substring

from cobasket.operators.candidates import (
    PRUNING_RULES,
    candidate_itemsets,
    candidate_threshold,
    chunk_local_candidates,
    compare_rules,
    verify_candidates,
)
from tests.support import brute_force
from tests.support.frames import (
    GOLDEN_BASKETS,
    frame,
    collect_as_dict,
    make_pairs,
    rows,
    skewed_baskets,
    supports,
)

# False-positive (infrequent) candidates for GOLDEN_BASKETS with minimum support 3 and 2 chunks.
FALSE_CANDIDATES = {
    "none": "a ac be bf cd bce bcf bef cde cdf bcef cdef",
    "items": "a be bf cd bce bcf bef cde cdf cdef",
    "two_subsets": "a be bf cd bce bcf cde cdf cdef",
    "all_but_one": "a be bf cd bce bcf cde cdf",
}


@pytest.mark.parametrize(
    "support, chunks, threshold", [(50, 2, 25), (45, 2, 23), (3, 9, 1)]
)
def test_candidate_threshold_rounds_up(support, chunks, threshold):
    assert candidate_threshold(support, chunks) == threshold


@pytest.mark.parametrize("rule", PRUNING_RULES)
def test_golden_candidates(spark, rule):
    result = collect_as_dict(
        candidate_itemsets(make_pairs(spark, GOLDEN_BASKETS), 3, 2, rule),
        "itemset",
        "frequent",
    )
    false_positives = dict.fromkeys(map(tuple, FALSE_CANDIDATES[rule].split()), False)
    assert (
        result
        == dict.fromkeys(brute_force.frequent(GOLDEN_BASKETS, 3), True)
        | false_positives
    )


@pytest.mark.parametrize("rule", ["items", "all_but_one"])
def test_levelwise_pruning_on_skewed_baskets(spark, tight_limits, rule):
    baskets = skewed_baskets()
    result = candidate_itemsets(make_pairs(spark, baskets), 6, 2, rule)
    assert supports(result) == brute_force.candidates(baskets, 6, 3, rule)


def test_single_chunk_yields_only_frequent_candidates(spark):
    result = collect_as_dict(
        candidate_itemsets(make_pairs(spark, GOLDEN_BASKETS), 3, 1),
        "itemset",
        "frequent",
    )
    assert result == dict.fromkeys(brute_force.frequent(GOLDEN_BASKETS, 3), True)


def test_never_frequent_item_remains_singleton_candidate(spark):
    pairs = make_pairs(spark, {user: ["", "a", "b"] for user in "xyz"})
    result = candidate_itemsets(pairs, 3, 2, "two_subsets", never_frequent=[""])
    expected = {("",): False, ("a",): True, ("b",): True, ("a", "b"): True}
    assert collect_as_dict(result, "itemset", "frequent") == expected


def test_verification_ignores_input_support_counts(spark):
    candidate_rows = [(2, ["c", "e"], 1), (2, ["a", "f"], 99)]
    candidates = frame(
        spark, candidate_rows, "k int, itemset array<string>, support long"
    )
    verified = verify_candidates(make_pairs(spark, GOLDEN_BASKETS), candidates, 4)
    assert rows(verified) == Counter(
        [(2, ("c", "e"), 4, True), (2, ("a", "f"), 0, False)]
    )


def test_compare_rules_counts_candidates_by_size(spark):
    result = rows(
        compare_rules(make_pairs(spark, GOLDEN_BASKETS), 3, 2),
        "rule",
        "k",
        "candidates",
    )
    expected_counts = {
        "none": [6, 10, 7, 2],
        "items": [6, 9, 7, 1],
        "two_subsets": [6, 9, 6, 1],
        "all_but_one": [6, 9, 6],
    }
    assert result == Counter(
        (rule, k, count)
        for rule, counts in expected_counts.items()
        for k, count in enumerate(counts, 1)
    )


def test_candidates_are_mined_per_chunk_and_verified_globally(spark):
    basket_number = substring("basket", 2, 1).cast("int")
    result = chunk_local_candidates(
        make_pairs(spark, GOLDEN_BASKETS), 3, 2, (basket_number > 4).cast("int")
    )
    chunks = dict(list(GOLDEN_BASKETS.items())[:4]), dict(
        list(GOLDEN_BASKETS.items())[4:]
    )
    chunk_counts = Counter(
        itemset for chunk in chunks for itemset in brute_force.frequent(chunk, 2)
    )
    global_supports = brute_force.frequent(GOLDEN_BASKETS, 2)
    assert collect_as_dict(result, "itemset", "chunks", "support", "frequent") == {
        itemset: (chunk_count, global_supports[itemset], global_supports[itemset] >= 3)
        for itemset, chunk_count in chunk_counts.items()
    }


def test_hash_partitioned_chunks_find_all_frequent_itemsets(spark):
    baskets = skewed_baskets()
    result = chunk_local_candidates(make_pairs(spark, baskets), 10, 3)
    assert supports(result.filter("frequent")) == brute_force.frequent(baskets, 10)


def test_rejects_unknown_pruning_rule(spark):
    with pytest.raises(ValueError, match="rule must be one of"):
        candidate_itemsets(make_pairs(spark, GOLDEN_BASKETS), 3, 2, "apriori")
