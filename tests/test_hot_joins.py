"""Tests that joins never send a hot business key to a single task, even with AQE disabled."""

import pytest
from pyspark.sql.functions import spark_partition_id

from cobasket.operators import listings
from cobasket.operators.mining.codebook import Codebook
from cobasket.plans import limits
from tests.support.frames import rows, settings
from tests.support.work import measure_shuffles

HOT_REVIEW_COUNT = 10_000


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 8,
        limits.MAX_ROWS_PER_KEY.setting: 1000,
    }
    with settings(spark, shuffle_join_conf):
        yield


@pytest.fixture
def reviews(spark):
    """Return reviews where business 0 is a hot key and businesses 1 to 100 have one review each."""
    return spark.range(1, HOT_REVIEW_COUNT + 101, numPartitions=8).selectExpr(
        "id AS user_id", "if(id > 100, 0, id) AS business_id"
    )


@pytest.fixture
def businesses(spark):
    """Return businesses 0 to 90, each listed twice. Those with even IDs are in NV."""
    return spark.range(182).selectExpr(
        "id DIV 2 AS business_id",
        "if(id % 4 < 2, 'NV', 'AZ') AS state",
        "'Tea, Pie' AS categories",
    )


def test_audit_avoids_shuffling_hot_and_null_keys(spark, reviews, businesses):
    null_key_reviews = spark.range(HOT_REVIEW_COUNT).selectExpr(
        "id % 3", "bigint(NULL)"
    )
    repeat_user_reviews = reviews.selectExpr(
        "user_id % 10 AS user_id", "business_id"
    ).union(null_key_reviews)
    audit = listings.audit_extraction(repeat_user_reviews, businesses, "NV")
    result = set()
    shuffle_row_counts, _ = measure_shuffles(spark, lambda: result.update(rows(audit)))
    assert result == {
        ("kept", HOT_REVIEW_COUNT + 45, 10, 46),
        ("other_state", 45, 5, 45),
        ("unknown_business", 10, 10, 10),
        ("null_id", HOT_REVIEW_COUNT, 3, 0),
    }
    assert max(shuffle_row_counts) < HOT_REVIEW_COUNT / 10


def test_joins_hot_keys_exceeding_broadcast_limit(spark, reviews, businesses):
    low_limits_conf = {
        limits.MAX_ROWS_PER_KEY.setting: 1,
        limits.MAX_BROADCAST_BYTES.setting: 20_000,
    }
    with settings(spark, low_limits_conf):
        audit = listings.audit_extraction(reviews.union(reviews), businesses, "AZ")
        assert set(rows(audit, "outcome", "review_rows")) == {
            ("kept", 90),
            ("other_state", 2 * HOT_REVIEW_COUNT + 90),
            ("unknown_business", 20),
        }


def partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_category_join_spreads_hot_key_across_partitions(reviews, businesses):
    sizes = partition_sizes(
        listings.with_categories(reviews.toDF("basket", "item"), businesses)
    )
    assert sum(sizes) == 2 * (HOT_REVIEW_COUNT + 90)
    assert max(sizes) < sum(sizes) / 4


@pytest.mark.parametrize("room", [1000, 1_000_000])
def test_state_and_codebook_joins_spread_hot_key_across_partitions(
    spark, reviews, businesses, room
):
    pairs_with_state = listings.with_states(reviews.toDF("basket", "item"), businesses)
    pairs = pairs_with_state.selectExpr("basket", "struct(state, item) AS item")
    with settings(spark, {limits.MAX_BROADCAST_BYTES.setting: room}):
        codebook = Codebook.build(pairs)
    encoded_pairs = codebook.encode_pairs(pairs).toDF("basket", "code")
    assert rows(encoded_pairs.join(codebook.table, "code"), "basket", "item") == rows(
        pairs
    )
    assert max(partition_sizes(encoded_pairs)) < HOT_REVIEW_COUNT / 4


def test_review_filter_spreads_hot_key_across_partitions(reviews, businesses):
    sizes = partition_sizes(
        listings.filter_reviews_by_business(
            reviews, listings.get_businesses_in_state(businesses, "NV")
        )
    )
    assert sum(sizes) == HOT_REVIEW_COUNT + 45
    assert max(sizes) < sum(sizes) / 4
