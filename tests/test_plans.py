"""Tests for scratch tables, skew handling and the physical plans used for mining."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from cobasket.operators.mining.counting import count_pairs
from cobasket.operators.mining.packing import PackedBaskets
from cobasket.plans import scratch
from cobasket.plans.limits import MAX_BROADCAST_BYTES, MAX_ROWS_PER_KEY
from cobasket.plans.partitioning import task_count
from cobasket.plans.ranking import top_per_group
from cobasket.plans.skew import Lookup, Salting
from cobasket.queries.catalog import QUERIES
from tests.support.frames import GOLDEN_BASKETS, make_pairs, rows, settings


def input_file_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.fixture
def plans_of(monkeypatch, capsys):
    """Return a helper that captures the physical plans of a function's scratch tables and result."""
    original_write = scratch._write_and_reopen

    def explain_and_write(df, path):
        df.explain("formatted")
        return original_write(df, path)

    def capture_plans(func, *args):
        func(*args).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(scratch, "_write_and_reopen", explain_and_write)
    return capture_plans


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_snapshot = scratch.snapshot(spark.range(5), total=F.sum("id"))
    assert (inner_snapshot.rows, inner_snapshot.metrics) == (5, {"total": 10})
    assert not any(path.exists() for path in input_file_paths(inner_snapshot.frame))
    shared_path = urlparse(scratch.get_shared_folder(spark)).path
    assert all(
        path.exists() and path.is_relative_to(shared_path)
        for path in input_file_paths(outer_df)
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_shared_folder(cluster_session) == "hdfs:///shared"


def test_invalid_limit_is_rejected(spark):
    with settings(spark, {MAX_ROWS_PER_KEY.setting: 0}), pytest.raises(
        ValueError, match="RowsPerKey"
    ):
        MAX_ROWS_PER_KEY.of(spark.range(1))


def test_task_count_scales_with_row_count_up_to_shuffle_limit(spark):
    assert [task_count(spark, row_count) for row_count in (0, 1e6, 2e7, 1e13)] == [
        1,
        4,
        10,
        64,
    ]
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 5000}
    ):
        assert task_count(spark, 1e13) == 5000


def test_salting_splits_hot_key_and_preserves_join_result(spark):
    facts = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    salting = Salting.measure(facts, "key", 100)
    salted_df = salting.scatter(facts, "id")
    assert salted_df.groupBy(salting.keys).count().agg(F.max("count")).first()[0] < 150
    joined_df = salted_df.join(
        salting.replicate(facts.select("key").distinct()), salting.keys
    )
    assert rows(joined_df, "id") == Counter(zip(range(3000)))


def test_top_per_group_ranks_large_groups_across_partitions(spark, tight_limits):
    ids_df = spark.range(3000).selectExpr("id", "id < 2 AS small")
    assert rows(top_per_group(ids_df, ["small"], [desc("id")], 1500)) == Counter(
        [(1, True, 1), (0, True, 2), *((3000 - n, False, n) for n in range(1, 1501))]
    )


@pytest.mark.parametrize(
    "name", ["chunk_local_mining", "triple_support", "similar_users"]
)
def test_plans_avoid_python_udfs_and_read_only_id_columns(
    spark, site_dir, plans_of, name
):
    plans = plans_of(QUERIES[name], spark, site_dir)
    for forbidden in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "loaded_at",
        "stars",
    ):
        assert forbidden not in plans
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(business_id)]" in plans


def test_packing_and_counting_rare_pairs_shuffle_once_each(spark, plans_of):
    pairs = spark.range(100_000).selectExpr("id div 4 AS basket", "id % 1000 AS item")
    plans = plans_of(lambda: count_pairs(PackedBaskets.of(pairs, 2)))
    # The two extra shuffles are for the pre-aggregated row counts per item and per basket.
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)#", plans)
    assert sorted(shuffle_keys) == ["a", "basket", "basket", "item"]


def test_tables_above_size_limit_are_not_broadcast(spark, tight_limits, plans_of):
    def project_baskets():
        baskets = PackedBaskets.of(make_pairs(spark, GOLDEN_BASKETS), 2)
        counts = scratch.snapshot(count_pairs(baskets))
        return baskets.project(counts.frame, counts.rows).arrays.frame

    assert "Broadcast" not in plans_of(project_baskets)


@pytest.mark.parametrize(("broadcast_bytes", "is_split"), [(2**20, True), (1, False)])
def test_lookup_splits_hot_keys_within_broadcast_limit(
    spark, broadcast_bytes, is_split
):
    facts = spark.range(900).selectExpr("id", "nullif(if(id < 600, 0, id), 899) AS key")
    shuffle_join_conf = {
        MAX_ROWS_PER_KEY.setting: 20,
        MAX_BROADCAST_BYTES.setting: broadcast_bytes,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 8,
    }
    with settings(spark, shuffle_join_conf):
        key_stats_df = facts.groupBy("key").agg(
            F.max("id"), count("*").alias("row_count")
        )
        joined_df = Lookup.of(key_stats_df, "key").join(facts, "id")
        actual = rows(joined_df.withColumn("task", spark_partition_id()))
    assert Counter(row[:3] for row in actual.elements()) == Counter(
        (0, row_id, 599) if row_id < 600 else (row_id,) * 3 for row_id in range(899)
    )
    assert (max(Counter(row[3] for row in actual).values()) < 300) == is_split


def test_rare_item_pairs_are_shuffled_by_block(spark, site_dir, plans_of):
    plans = plans_of(QUERIES["reidentification_risk"], spark, site_dir)
    assert "hashpartitioning(block#" in plans
    assert "hashpartitioning(a#" not in plans
