"""Test that partition sizes stay bounded as the input grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from cobasket.operators.baskets import basket_positions
from cobasket.plans.limits import MAX_ROWS_PER_KEY, MAX_TASK_BYTES
from cobasket.plans.partitioning import shuffle_partition_count
from cobasket.plans.sizing import configure_task_sizes
from cobasket.queries.baskets import business_baskets
from cobasket.queries.common import user_pairs

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
REVIEW_COUNT = 20_000


@pytest.fixture
def small_tasks(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 2)
    isolated_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", 1
    )
    isolated_session.conf.set(MAX_TASK_BYTES.setting, 16_000)
    return isolated_session


@pytest.fixture
def reviews_dir(spark, tmp_path):
    reviews = spark.range(0, REVIEW_COUNT, numPartitions=20).selectExpr(
        "string(id) AS user_id", "string(id % 5000) AS business_id"
    )
    reviews.write.parquet(str(tmp_path / "reviews.parquet"))
    return str(tmp_path)


def max_partition_size(df):
    return max(
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    )


def test_scan_and_shuffle_partitions_scale_with_input_size(small_tasks, reviews_dir):
    pairs = user_pairs(small_tasks, reviews_dir)
    assert max_partition_size(pairs) <= REVIEW_COUNT / 8
    assert max_partition_size(pairs.distinct()) <= REVIEW_COUNT / 8


def test_config_is_preserved_for_small_inputs_or_finer_partitioning(small_tasks):
    original_max_bytes = small_tasks.conf.get(MAX_PARTITION_BYTES_KEY)
    configure_task_sizes(small_tasks, 16_000)
    assert (
        small_tasks.conf.get(MAX_PARTITION_BYTES_KEY),
        shuffle_partition_count(small_tasks),
    ) == (original_max_bytes, 2)
    small_tasks.conf.set(MAX_PARTITION_BYTES_KEY, "2k")
    small_tasks.conf.set("spark.sql.shuffle.partitions", 900)
    configure_task_sizes(small_tasks, 160_000)
    assert (
        small_tasks.conf.get(MAX_PARTITION_BYTES_KEY).rstrip("b"),
        shuffle_partition_count(small_tasks),
    ) == ("2048", 900)


def test_skew_join_threshold_equals_max_task_bytes(small_tasks, reviews_dir):
    user_pairs(small_tasks, reviews_dir)
    threshold = small_tasks.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    assert int(threshold.rstrip("b")) == MAX_TASK_BYTES.in_session(small_tasks)


def test_basket_positions_are_computed_in_small_partitions(small_tasks, reviews_dir):
    assert (
        max_partition_size(business_baskets(small_tasks, reviews_dir))
        <= REVIEW_COUNT / 8
    )


def test_row_numbering_scales_with_row_count_not_shuffle_partitions(small_tasks):
    small_tasks.conf.set(MAX_ROWS_PER_KEY.setting, 1000)
    # Half of the items are in one basket, and the others in baskets of four.
    pairs = small_tasks.range(REVIEW_COUNT).selectExpr(
        f"least(id, {REVIEW_COUNT // 2}) DIV 4 AS basket", "id AS item"
    )
    positions = basket_positions(pairs)
    assert positions.filter("position = item - 4 * basket + 1").count() == REVIEW_COUNT
    assert max_partition_size(positions.filter("basket_size = 4")) <= REVIEW_COUNT / 20
