"""Test basket similarity and lockstep detection against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql.functions import explode, lit, spark_partition_id

from cobasket.operators import lockstep
from cobasket.operators.lockstep import lockstep_baskets
from cobasket.operators.similarity import approx_similar_baskets, similar_baskets
from cobasket.queries.similarity import approx_similar_businesses
from tests.support import brute_force
from tests.support.frames import at_hour, frame, make_pairs, rows, skewed_baskets


@pytest.fixture(scope="module")
def baskets():
    """Return the skewed baskets plus larger ones with decreasing overlap with a base itemset."""
    rng = random.Random(0)
    base_items = [f"m{n}" for n in range(40)]
    noise_items = [f"o{n}" for n in range(60)]
    return skewed_baskets() | {
        f"copy{n}": rng.sample(base_items, 40 - n) + rng.sample(noise_items, n % 9)
        for n in range(26)
    }


def collect_similarities(df):
    return {(row[0], row[1]): row[-1] for row in rows(df)}


@pytest.mark.parametrize("min_jaccard", [1 / 3, 0.5, 1])
def test_similar_baskets_match_brute_force(spark, limits, baskets, min_jaccard):
    similar_df = similar_baskets(make_pairs(spark, baskets), min_jaccard, larger_than=1)
    assert collect_similarities(similar_df) == brute_force.similar_pairs(
        baskets, min_jaccard, larger_than=1
    )


def test_items_common_to_all_baskets_do_not_create_spurious_pairs(spark):
    items_expr = "array(-1, -2, -3, 4 * id, 4 * id + 1, 4 * id + 2)"
    pairs = spark.range(40_000).selectExpr(
        "id AS basket", f"explode({items_expr}) AS item"
    )
    duplicate_basket = pairs.filter("basket = 7").selectExpr("-7", "item")
    assert rows(similar_baskets(pairs.union(duplicate_basket), 0.5)) == Counter(
        [(-7, 7, 6, 1.0)]
    )


def test_minhash_has_no_false_positives_and_high_recall(spark, limits, baskets):
    actual = collect_similarities(
        approx_similar_baskets(make_pairs(spark, baskets), 0.5)
    )
    expected = brute_force.similar_pairs(baskets, 0.5)
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.98 * len(expected)


def test_approx_similar_businesses_match_brute_force(spark, site, site_dir):
    expected = brute_force.similar_pairs(
        brute_force.transpose(site.baskets), 0.5, larger_than=24
    )
    assert (
        collect_similarities(approx_similar_businesses(spark, site_dir))
        == expected
        != {}
    )


@pytest.mark.parametrize("min_items", [1, 2, 3])
def test_lockstep_baskets_match_brute_force(spark, limits, min_items):
    rng = random.Random(0)
    window = timedelta(hours=24)
    visits = [
        (
            rng.choice(["", *"tuvwxyz"]),
            rng.choice("aaaabbcdefgh"),
            at_hour(8 * rng.randrange(-20, 20)),
        )
        for _ in range(110)
    ]
    matched_items = defaultdict(set)
    for (a, item_a, time_a), (b, item_b, time_b) in product(visits, repeat=2):
        if a < b and item_a == item_b and abs(time_a - time_b) <= window:
            matched_items[a, b].add(item_a)

    pairs = frame(spark, visits, "basket string, item string, time timestamp")
    expected = Counter(
        (*pair, len(items))
        for pair, items in matched_items.items()
        if len(items) >= min_items
    )
    assert (
        rows(lockstep_baskets(pairs, "time", window, min_items))
        == expected
        != Counter()
    )


def test_lockstep_prunes_candidates_for_hot_items(spark, monkeypatch):
    timestamp_expr = (
        "timestamp_seconds(pmod(xxhash64(id % 7999, item), 30 * 86400) + id) AS time"
    )
    user_items = spark.range(8000).withColumn("item", explode(lit(list(range(8)))))
    candidates = []
    original_search = lockstep._meetings_in_crowds

    def spy(*args):
        candidates.append(original_search(*args))
        return candidates[0]

    monkeypatch.setattr(lockstep, "_meetings_in_crowds", spy)
    pairs = user_items.selectExpr("id AS basket", "item", timestamp_expr)
    assert rows(lockstep_baskets(pairs, "time", timedelta(hours=24), 8)) == Counter(
        [(0, 7999, 8)]
    )
    # For any single item, about 2.1 million user pairs fall within the time window.
    assert candidates[0].count() < 210_000


def test_tiled_skew_join_splits_hot_key_across_partitions(spark, tight_limits):
    probe_df, index_df = (
        spark.range(30).selectExpr(f"id AS {side}", "id DIV 99 key") for side in "ab"
    )
    partition_sizes = rows(
        lockstep._tiled_skew_join(probe_df, index_df).select(spark_partition_id())
    )
    assert partition_sizes.total() == 900 > max(partition_sizes.values())
