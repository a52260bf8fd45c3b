"""Tests for the recommendation, item embedding and segmentation models on synthetic data."""

from collections import defaultdict

import numpy as np
import pytest

from cobasket.models.neighbours import NeighbourModel
from cobasket.models.segments import find_segments
from cobasket.models.vectors import item_vectors
from tests.support.frames import frame, collect_as_dict, make_pairs, rows


def collect_recommendations(recommendations_df):
    """Return ranked items per basket, asserting consecutive ranks and finite, non-increasing scores."""
    by_basket = defaultdict(list)
    for basket, position, item, score in sorted(rows(recommendations_df).elements()):
        assert position == len(by_basket[basket]) + 1
        assert np.isfinite(score) and all(
            score <= prev_score for _, prev_score in by_basket[basket]
        )
        by_basket[basket].append((item, score))
    return {
        basket: [item for item, _ in scored_items]
        for basket, scored_items in by_basket.items()
    }


def test_recommendations_fall_back_to_popular_items_until_exhausted(spark, tmp_path):
    pairs = make_pairs(
        spark, {"u": "ab", "v": "ab", "w": "abc", "x": "a", "y": "cd", "z": "abcd"}
    )
    NeighbourModel.fit(pairs).save(tmp_path)
    recommendations = collect_recommendations(
        NeighbourModel.load(spark, tmp_path).recommend(pairs, 3)
    )
    assert {user: "".join(items) for user, items in recommendations.items()} == {
        "u": "cd",
        "v": "cd",
        "w": "d",
        "x": "bcd",
        "y": "ab",
    }


def test_indistinguishable_items_still_get_unit_vectors(spark):
    vectors = collect_as_dict(
        item_vectors(make_pairs(spark, {"u": "ab", "v": "ab"}), 4), "item", "vector"
    )
    assert np.dot(vectors["a"], vectors["b"]) == pytest.approx(1)


def test_fewer_profiles_than_segments(spark):
    records = [("u", "a", 1.0), ("v", "a", 1.0), ("w", "b", 0.5), ("w", "c", 0.5)]
    result = find_segments(
        frame(spark, records, "basket string, category string, share double"), 8
    )
    members = collect_as_dict(result.members, "basket", "segment", "distance")
    assert members["u"] == members["v"] != members["w"]
    assert [distance for _, distance in members.values()] == [0, 0, 0]


@pytest.mark.parametrize("poor_start", [False, True])
def test_segmentation_converges_on_high_dimensional_profiles(
    spark, monkeypatch, poor_start
):
    rng = np.random.default_rng(0)
    profiles = np.zeros((160, 1200))
    for user, profile in enumerate(profiles):
        profile[150 * (user % 8) + rng.choice(150, 120, replace=False)] = 1 / 120
    records = [
        (int(user), f"c{category}", 1 / 120) for user, category in np.argwhere(profiles)
    ]
    if poor_start:
        initial_assignments = spark.range(160).selectExpr(
            "id AS basket", "int((id + id DIV 100) % 8) AS segment"
        )
        monkeypatch.setattr(
            "cobasket.models.segments._cluster", lambda *_: initial_assignments
        )

    result = find_segments(
        frame(spark, records, "basket long, category string, share double"), 8
    )
    _, segments, distances = map(
        np.array, zip(*sorted(rows(result.members)), strict=True)
    )
    segment_ids = np.unique(segments)
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in segment_ids]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(segment_ids[squared_distances.argmin(axis=1)] == segments) >= 0.95
    assert distances.sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
