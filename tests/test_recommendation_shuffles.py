"""Test that the recommender avoids shuffling a neighbour list per (basket, item) row."""

from cobasket.models.neighbours import NeighbourModel
from cobasket.plans.scratch import materialize
from tests.conftest import TIGHT_LIMITS
from tests.support.frames import make_pairs, rows, settings, skewed_baskets
from tests.support.work import record_stored_rows


def test_fit_does_not_materialize_input_pairs(spark, monkeypatch):
    pairs = spark.range(8000).selectExpr("id DIV 8 AS basket", "id % 400 AS item")
    stored_row_counts = record_stored_rows(monkeypatch)
    assert NeighbourModel.fit(pairs).items.filter("size(neighbours) = 7").count() == 400
    assert max(stored_row_counts) <= 1000


def test_skewed_baskets_and_unknown_items_are_scored_consistently(spark):
    baskets = skewed_baskets()
    model = NeighbourModel(
        materialize(NeighbourModel.fit(make_pairs(spark, baskets)).items)
    )
    pairs = make_pairs(
        spark, baskets | {"stranger": ["new", "newer", "warm"], "lost": "xyz"}
    )
    baseline = rows(model.recommend(pairs, 4, min_basket_size=3))
    assert sum(basket in ("stranger", "lost") for basket, *_ in baseline) == 8
    with settings(spark, TIGHT_LIMITS):
        assert rows(model.recommend(pairs, 4, min_basket_size=3)) == baseline
