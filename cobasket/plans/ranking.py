"""Skew-resistant row numbering and top-N selection that never send a hot group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cobasket.plans.limits import MAX_ROWS_PER_KEY
from cobasket.plans.scratch import materialize, snapshot
from cobasket.plans.sizing import sort_task_count
from cobasket.plans.skew import find_keys_above, split_by_keys

Order = Sequence[str | Column]


def number_rows(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate rows and add their ``position`` (1-based, by ``order``) and ``group_size``.

    ``order`` must have no ties within a group, and the ``by`` columns must be non-null. ``df`` is
    read more than once. The task count scales with the row count, regardless of the session's
    shuffle partition count.
    """
    spark = df.sparkSession
    total_rows = expr("coalesce(sum(row_count), 0)")
    hot_keys = snapshot(
        find_keys_above(df, by, MAX_ROWS_PER_KEY.of(df)), hot_rows=total_rows
    )
    regular_df, hot_df = split_by_keys(df, by, hot_keys)
    hot_row_count = hot_keys.metrics["hot_rows"]
    window = Window.partitionBy(*by).orderBy(*order)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_partitions = sort_task_count(spark, df.count() - hot_row_count) if by else 1
    partitioned = regular_df.repartition(num_partitions, *by)
    numbered = partitioned.distinct().select(
        *df.columns,
        row_number().over(window).cast("long").alias("position"),
        count("*").over(group_window).alias("group_size"),
    )
    if hot_df is None:
        return numbered
    num_hot_partitions = sort_task_count(spark, hot_row_count)
    deduplicated = hot_df.repartition(num_hot_partitions, *df.columns).distinct()
    return numbered.unionByName(
        _number_rows_by_range(deduplicated, by, order, num_hot_partitions)
    )


def _number_rows_by_range(
    df: DataFrame, by: Sequence[str], order: Order, num_partitions: int
) -> DataFrame:
    """Number rows using range partitioning, so that large groups are sorted in parallel.

    The window that computes the offsets only processes one summary row per partition and group.
    """
    sorted_df = materialize(
        df.repartitionByRange(num_partitions, *by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*by)
    rows_before = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets = materialize(
        sorted_df.groupBy("_slice", *by)
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            "_slice",
            *by,
            (rows_before - col("_first") + 1).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    position = (col("_row") + col("_offset")).alias("position")
    return sorted_df.join(offsets, ["_slice", *by]).select(
        *df.columns, position, "group_size"
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their 1-based ``position``.

    ``order`` must have no ties within a group. Spark applies the group limit before the shuffle,
    but only up to a configured threshold. Larger limits use :func:`number_rows` instead.
    """
    pushdown_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(pushdown_threshold):
        window = Window.partitionBy(*by).orderBy(*order)
        numbered = df.withColumn("position", row_number().over(window))
    else:
        numbered = number_rows(materialize(df), by, order).drop("group_size")
    position = col("position")
    return numbered.filter(position <= limit).withColumn(
        "position", position.cast("int")
    )


def top_rows(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their 1-based ``position``.

    The limit is applied first, so only those rows reach the unpartitioned window.
    """
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order)))
