"""Tests that item vectors are trained without shuffling a vector per basket-item pair."""

import numpy as np
import pytest

from cobasket.models.vectors import item_vectors
from tests.conftest import TIGHT_LIMITS
from tests.support.frames import collect_as_dict, make_pairs, settings, skewed_baskets
from tests.support.work import measure_shuffles


def test_does_not_shuffle_a_vector_per_basket(spark):
    pairs_df = spark.range(60_000).selectExpr(
        "id DIV 3 AS basket", "id DIV 3 % 50 * 10 + pmod(hash(id), 10) AS item"
    )
    _, low_dim_bytes = measure_shuffles(
        spark, lambda: item_vectors(pairs_df, 4).collect()
    )
    _, high_dim_bytes = measure_shuffles(
        spark, lambda: item_vectors(pairs_df, 16).collect()
    )
    assert high_dim_bytes - low_dim_bytes < 20_000 * (16 - 4) * 8 / 2


def test_skew_handling_preserves_vector_similarities(spark):
    def compute_similarities():
        by_item = collect_as_dict(
            item_vectors(make_pairs(spark, skewed_baskets()), 3, 8), "item", "vector"
        )
        vectors = np.array([by_item[item] for item in sorted(by_item)])
        return vectors @ vectors.T

    baseline = compute_similarities()
    with settings(spark, TIGHT_LIMITS):
        assert compute_similarities() == pytest.approx(baseline, abs=1e-9)
