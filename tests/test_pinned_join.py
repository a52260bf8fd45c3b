"""Tests for joining values to a pre-partitioned table without reshuffling it."""

from pyspark.sql.functions import spark_partition_id

from cobasket.plans import partitioning
from cobasket.plans.limits import MAX_ROWS_PER_KEY
from cobasket.plans.skew import pinned_join
from tests.support.frames import rows, settings


def test_colocates_cliques_and_splits_hot_keys_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_ROWS_PER_TASK", 100)
    cliques = spark.range(4000).selectExpr(
        "id DIV 10 AS node", "id DIV 100 * 10 + id % 10 AS next"
    )
    edges = cliques.union(spark.range(1000, 3000).selectExpr("400L", "id"))
    node_values = spark.range(401).selectExpr("id AS node", "2 * id AS value")
    conf = {"spark.sql.shuffle.partitions": 20, MAX_ROWS_PER_KEY.setting: 200}
    with settings(spark, conf), pinned_join(edges, "node", "next") as join_to_edges:
        joined_df = join_to_edges(node_values).withColumn("task", spark_partition_id())
        actual = list(rows(joined_df, "node", "next", "value", "task").elements())
    assert sorted(row[:3] for row in actual) == sorted(
        (src, dst, 2 * src) for src, dst in rows(edges)
    )
    assert (
        len({(dst, partition_id) for src, dst, _, partition_id in actual if src < 400})
        == 400
    )
    assert len({partition_id for src, *_, partition_id in actual if src == 400}) > 3
