"""Parquet tables hash-partitioned by key, so updates process only the affected buckets."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import replace
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cobasket.filesystem import child, exists, list_names, read_text, write_text
from cobasket.plans.limits import MAX_ROWS_PER_KEY, STORE_BUCKETS
from cobasket.plans.partitioning import core_count, shuffle_partition_count
from cobasket.plans.skew import Salting

_ROWS_PER_SLICE = 250_000

# Stores are read and rewritten repeatedly, so better compression is worth the extra CPU time.
_COMPRESSION = "zstd"


class TableFolder:
    """A table directory with optional bucketing by ``key`` and state metadata.

    State writes alternate between two files, so the previous state survives an interrupted write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str | None
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._schema = schema
        self._key = key
        bucket_setting = replace(
            STORE_BUCKETS, default=max(STORE_BUCKETS.default, core_count(spark))
        )
        self._first_state = {"writes": 0, "buckets": bucket_setting.in_session(spark)}

    def _state(self) -> dict:
        states = [self._first_state]
        for path in map(self._state_path, range(2)):
            with suppress(json.JSONDecodeError):
                if exists(self.spark, path):
                    states.append(json.loads(read_text(self.spark, path)))
        return max(states, key=lambda state: state["writes"])

    def _record(self, **updates: object) -> None:
        state = self._state() | updates
        state["writes"] += 1
        write_text(self.spark, self._state_path(state["writes"]), json.dumps(state))

    def _state_path(self, write_count: int) -> str:
        return child(self.path, f"_state-{write_count % 2}.json")

    def _hash_below(self, modulus: int) -> Column:
        key = col(self._key).cast(StructType.fromDDL(self._schema)[self._key].dataType)
        return pmod(xxhash64(key), lit(modulus))

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", self._hash_below(self._state()["buckets"]))

    def _buckets_of(self, keys: DataFrame | None) -> set[str] | None:
        """Return the bucket directory names for the given keys; ``None`` means all buckets."""
        if keys is None or self._key is None:
            return None
        buckets = self._with_bucket(keys).select("bucket").distinct().collect()
        return {f"bucket={bucket}" for (bucket,) in buckets}

    def _open(
        self, subdirs: Sequence[str], buckets: Collection[str] | None = None
    ) -> DataFrame:
        paths = [child(self.path, subdir) for subdir in subdirs]
        if self._key is not None:
            paths = [
                child(path, name)
                for path in paths
                for name in list_names(self.spark, path)
                if name.startswith("bucket=") and (buckets is None or name in buckets)
            ]
        if not paths:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self._key is None:
            return df.write.option("compression", _COMPRESSION).mode("overwrite")
        # Rebalancing assigns each bucket to one task, or to several if it contains a hot key.
        return _bucket_writer(
            self._with_bucket(df).hint("rebalance", "bucket"), "static"
        )

    def _grouped_writer(
        self,
        df: DataFrame,
        group_keys: Sequence[str],
        agg_expr: Column,
        predicate: Column,
    ) -> DataFrameWriter:
        """Return a writer for the groups aggregated by ``agg_expr`` that satisfy ``predicate``.

        Aggregation and bucketing share one shuffle. ``group_keys`` must include the table's key.
        Hot keys are salted to spread their groups across tasks.
        """
        salting = Salting.measure(df, self._key, MAX_ROWS_PER_KEY.of(df))
        num_buckets = self._state()["buckets"]
        partition_cols = ["slice", *salting.keys[1:]]
        grouped = (
            salting.scatter(df.withColumn("group", xxhash64(*group_keys)), "group")
            .withColumn(
                "slice",
                self._hash_below(
                    num_buckets
                    * ceil(shuffle_partition_count(self.spark) / num_buckets)
                ),
            )
            .select(*partition_cols, *df.columns)
            .repartition(*partition_cols)
            .groupBy(*group_keys, *partition_cols)
        )
        filtered = self._with_bucket(
            grouped.agg(agg_expr).filter(predicate).drop(*partition_cols)
        )
        return _bucket_writer(
            filtered.sortWithinPartitions("bucket", self._key), "static"
        )


class BucketedTable(TableFolder):
    """A plain Parquet dataset that is updated in place and does not retain replaced rows.

    An update first stages the new bucket contents and records them in the table state. If the copy
    from staging is interrupted, the next access completes it. Concurrent writers are not supported,
    and direct readers of the files should wait for the writer to finish.
    """

    _STAGED = "_staged"

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, pruning to the buckets for the keys in ``near`` if provided."""
        self._finish_update()
        return self._open([""], self._buckets_of(near))

    def update(
        self, near: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets for the keys in ``near`` by applying ``transform`` to their rows.

        ``transform`` may add rows only for those keys.
        """
        self._finish_update()
        if buckets := self._buckets_of(near):
            self._replace(buckets, self._writer(transform(self._open([""], buckets))))

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge ``df`` into the affected buckets, overwriting them with the result of ``combine``.

        ``combine`` receives existing and new rows partitioned by ``slice``, a column derived from
        the key. If it also groups by ``slice``, the update needs only one shuffle. Each slice is
        processed by one task, so callers must bound the rows per key. ``df`` is evaluated twice.
        """
        self._finish_update()
        if not (
            incoming_counts := dict(
                self._with_bucket(df).groupBy("bucket").count().collect()
            )
        ):
            return
        buckets = {f"bucket={bucket}" for bucket in incoming_counts}
        existing = self._open([""], buckets)
        slices_per_bucket = ceil(
            (existing.count() + sum(incoming_counts.values()))
            / len(buckets)
            / _ROWS_PER_SLICE
        )
        slice_id = self._hash_below(slices_per_bucket * self._state()["buckets"])
        partitioned = (
            existing.unionByName(df).withColumn("slice", slice_id).repartition("slice")
        )
        combined = self._with_bucket(combine(partitioned).drop("slice"))
        sorted_rows = combined.sortWithinPartitions("bucket", self._key)
        self._replace(buckets, _bucket_writer(sorted_rows, "static"))

    def _replace(self, buckets: Collection[str], writer: DataFrameWriter) -> None:
        writer.parquet(child(self.path, self._STAGED))
        self._record(staged=sorted(buckets))
        self._finish_update()

    def _finish_update(self) -> None:
        if not (buckets := self._state().get("staged")):
            return
        staged = self._open([self._STAGED])
        _bucket_writer(self._with_bucket(staged), "dynamic").parquet(self.path)
        # Dynamic partition overwrite skips buckets with no staged rows, so clear them explicitly.
        for bucket in set(buckets) - set(
            list_names(self.spark, child(self.path, self._STAGED))
        ):
            staged.limit(0).write.parquet(child(self.path, bucket), mode="overwrite")
        self._record(staged=[])


def _bucket_writer(df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    writer = df.write.partitionBy("bucket").mode("overwrite")
    return writer.options(
        partitionOverwriteMode=overwrite_mode, compression=_COMPRESSION
    )
