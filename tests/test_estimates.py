"""Tests that sketch- and sample-based estimates stay within their error bounds."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from cobasket.operators import estimates
from cobasket.plans.limits import MAX_SKETCH_COUNTERS
from cobasket.queries import estimates as queries
from tests.support import brute_force
from tests.support.frames import frame, collect_as_dict, make_pairs, rows, settings


@pytest.fixture
def multiples(spark):
    """Return pairs where each basket ``n`` < 120,000 has its divisors among 2, 3 and 1000, twice each."""
    items_expr = "explode(array(2, 2, 3, 3, 1000, 1000)) AS item"
    return (
        spark.range(120_000)
        .selectExpr("id AS basket", items_expr)
        .filter("basket % item = 0")
    )


def test_small_item_supports_are_exact(spark, site, site_dir):
    result = collect_as_dict(
        queries.approx_item_support(spark, site_dir), "business_id", "estimate"
    )
    users_by_item = brute_force.transpose(site.baskets)
    assert result == {item: len(users_by_item[item]) for item in users_by_item}


def test_large_item_supports_are_within_tolerance(multiples):
    result = collect_as_dict(
        estimates.approx_item_supports(multiples), "item", "estimate"
    )
    assert result == pytest.approx({2: 60_000, 3: 40_000, 1000: 120}, rel=0.04)


def test_small_itemset_supports_are_exact(spark, site, site_dir):
    item_lists = site.tables()["watch_itemsets"]["business_ids"].to_pylist()
    itemsets = {
        itemset_id: set(items or []) - {None}
        for itemset_id, items in enumerate(item_lists)
    }
    result = queries.approx_itemset_support(spark, site_dir)
    assert collect_as_dict(result, "itemset_id", "k", "estimate") == {
        itemset_id: (
            len(items),
            len(brute_force.baskets_containing(site.baskets, items)),
        )
        for itemset_id, items in itemsets.items()
        if items
    }


def test_estimates_large_itemset_supports_from_bounded_sketches(spark, multiples):
    sketches = estimates.build_item_sketches(multiples)
    assert max(len(sketch) for _, sketch in sketches.collect()) <= 65_600
    itemsets = frame(spark, zip([[2], [2, 3], [2, 7]]), "itemset array<int>")
    result = collect_as_dict(
        estimates.estimate_support(sketches, itemsets), "itemset", "estimate"
    )
    assert result == pytest.approx({(2,): 60_000, (2, 3): 20_000, (2, 7): 0}, rel=0.1)


def test_heavy_pairs_query_is_within_error_bounds(spark, site, site_dir):
    max_error = 0.001 * len(site.baskets)
    exact_supports = brute_force.frequent(site.baskets, 1, max_size=2)
    result = {
        (a, b): n for a, b, n in rows(queries.approx_heavy_pairs(spark, site_dir))
    }
    assert result.keys() >= {
        key for key, n in exact_supports.items() if len(key) == 2 and n >= 2 * max_error
    }
    assert all(
        exact_supports[key] >= max_error and abs(n - exact_supports[key]) <= max_error
        for key, n in result.items()
    )


def test_saturated_sketch_finds_all_heavy_pairs(spark):
    rng = random.Random(0)
    items = [f"i{index}" for index in range(250)]
    baskets = {
        f"u{n}": rng.sample(items, 5) + ["", "x"] * (n % 50 == 0) for n in range(10_000)
    }
    result = rows(estimates.heavy_pairs(make_pairs(spark, baskets), 0.015, 0.005))
    [(a, b, estimate)] = result
    assert (a, b) == ("", "x")
    assert 200 <= estimate <= 250


@pytest.mark.parametrize("counters", [1000, MAX_SKETCH_COUNTERS.default])
def test_heavy_pairs_uses_sketch_for_hot_items_and_wide_basket(
    spark, tight_limits, counters
):
    rng = random.Random(0)
    items = [f"i{index}" for index in range(100)]
    baskets = {f"u{n}": rng.sample(items, 5) for n in range(3000)}
    baskets |= {f"same{n}": ["", "x"] for n in range(120)} | {"wide": [*items, "", "x"]}
    with settings(spark, {MAX_SKETCH_COUNTERS.setting: counters}):
        result = estimates.heavy_pairs(make_pairs(spark, baskets), 0.03, 0.01)
    assert "approx_top_k" in result._jdf.queryExecution().optimizedPlan().toString()
    [(a, b, estimate)] = rows(result)
    assert (a, b) == ("", "x")
    assert 121 <= estimate <= 121 + 0.01 * len(baskets)


def test_hot_item_sketch_join_spans_multiple_partitions(spark, tight_limits):
    sketches = estimates.build_item_sketches(make_pairs(spark, {"u": ["hub"]}))
    watchlist = frame(
        spark, [(["hub", f"i{n}"],) for n in range(40)], "itemset array<string>"
    )
    rows_per_partition = rows(
        estimates._with_item_sketches(watchlist, sketches).select(spark_partition_id())
    )
    assert rows_per_partition.total() == 40 > max(rows_per_partition.values())


def test_skips_sampling_for_small_input(spark, site, site_dir):
    result = collect_as_dict(
        queries.sampled_itemsets(spark, site_dir), "itemset", "estimate"
    )
    assert result == {
        ",".join(key): n for key, n in brute_force.frequent(site.baskets, 50).items()
    }


def test_sampling_is_deterministic_and_within_tolerance(spark):
    rng = random.Random(0)
    probabilities = {"": 0.7, "a": 0.5, "b": 0.3, "c": 0.15, "d": 0.04}
    baskets = {
        f"u{n}": [i for i, p in probabilities.items() if rng.random() < p]
        for n in range(12_000)
    }
    exact_supports = brute_force.frequent(baskets, 1)
    threshold = 0.1 * sum(map(bool, baskets.values()))
    pairs = make_pairs(spark, baskets)

    result = collect_as_dict(
        estimates.sampled_itemsets(pairs, 0.1), "itemset", "estimate"
    )
    assert result.keys() >= {
        key for key, n in exact_supports.items() if n >= 1.25 * threshold
    }
    assert all(exact_supports[key] >= 0.5 * threshold for key in result)
    assert result == pytest.approx(
        {key: exact_supports[key] for key in result}, rel=0.2
    )
    repartitioned_result = estimates.sampled_itemsets(pairs.repartition(3), 0.1)
    assert collect_as_dict(repartitioned_result, "itemset", "estimate") == result


def test_quantiles_are_within_rank_error(spark, site, site_dir):
    baskets_by_direction = {
        "user": site.baskets,
        "business": brute_force.transpose(site.baskets),
    }
    result = rows(queries.approx_basket_size_quantiles(spark, site_dir))
    assert len(result) == 8
    for direction, per_mille, size in result:
        sizes = [len(items) for items in baskets_by_direction[direction].values()]
        assert size in sizes
        assert (
            1000 * sum(other < size for other in sizes) / len(sizes) <= per_mille + 0.5
        )
        assert (
            1000 * sum(other <= size for other in sizes) / len(sizes) >= per_mille - 0.5
        )
