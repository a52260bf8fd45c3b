"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cobasket.plans.limits import MAX_BROADCAST_BYTES, MAX_ROWS_PER_KEY
from cobasket.plans.partitioning import core_count, shuffle_partition_count, task_count
from cobasket.plans.scratch import Snapshot, materialize, snapshot
from cobasket.plans.sizing import is_auto_broadcast

# Per-key overhead in a broadcast hash table, excluding the key itself.
_BROADCAST_ROW_BYTES = 96

# Broadcast size budget for one hot key and its few matching rows in a materialized table.
_HOT_KEY_BYTES = 4096

# At or below this partition count, colocating similar keys costs more than it saves.
_FEW_PARTITIONS = 16
_COLOCATION_GROUPS_PER_PARTITION = 64

# When enabled, Spark reshuffles join inputs that are partitioned by only one of the join keys.
_PARTITION_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def find_keys_above(frame: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return ``(*keys, row_count)`` for keys with more than ``threshold`` rows."""
    counts = frame.groupBy(*keys).agg(count("*").alias("row_count"))
    return counts.filter(col("row_count") > threshold)


def split_by_keys(
    frame: DataFrame, keys: Sequence[str], key_snapshot: Snapshot
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``frame`` into ``(unmatched, matched)`` rows against ``key_snapshot``.

    The second element is ``None`` if the snapshot is empty.
    """
    if not key_snapshot.rows:
        return frame, None
    if not keys:
        return frame.limit(0), frame
    keys = list(keys)
    return frame.join(key_snapshot.frame, keys, "left_anti"), frame.join(
        key_snapshot.frame, keys, "left_semi"
    )


def split_hot_keys(
    frame: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``frame`` into non-skewed rows and hot key rows (``None`` if no key is hot)."""
    return split_by_keys(
        frame, keys, snapshot(find_keys_above(frame, keys, MAX_ROWS_PER_KEY.of(frame)))
    )


def skew_aware_join(
    frame: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``frame`` to a materialized ``table`` with few rows per ``key``.

    A shuffle would send all rows of a hot key to one task, so those rows are broadcast joined to
    the matching subset of the table instead. ``frame`` is then read more than once.
    """
    if frame.isStreaming or is_auto_broadcast(table):
        return frame.join(table, key, how)
    hot_keys = snapshot(find_keys_above(frame, [key], MAX_ROWS_PER_KEY.of(frame)))
    if not hot_keys.rows:
        return frame.join(table, key, how)
    max_keys = max(1, MAX_BROADCAST_BYTES.of(frame) // _HOT_KEY_BYTES)
    top_keys = broadcast(
        hot_keys.frame.orderBy(desc("row_count"), key).limit(max_keys).select(key)
    )
    hot_lookup = broadcast(table.join(top_keys, key, "left_semi"))
    hot_joined = frame.join(top_keys, key, "left_semi").join(hot_lookup, key, how)
    return (
        frame.join(top_keys, key, "left_anti")
        .join(table, key, how)
        .unionByName(hot_joined)
    )


def with_salt(frame: DataFrame, salts: Column, spread_by: str) -> DataFrame:
    """Add a ``salt`` column in ``[0, salts)`` by hashing the ``spread_by`` column."""
    return frame.withColumn("salt", pmod(xxhash64(spread_by), salts))


def with_every_salt(frame: DataFrame, salts: Column) -> DataFrame:
    """Replicate each row once per salt value, for joining to the output of :func:`with_salt`."""
    return frame.withColumn("salt", explode(sequence(lit(0), salts.cast("long") - 1)))


@dataclass(frozen=True)
class Salting:
    """Salts the hot keys (``hubs``) of a join on ``key`` into buckets of about ``max_rows`` rows.

    Apply :meth:`scatter` to one side and :meth:`replicate` to the other, then join on :attr:`keys`.
    Both are no-ops when there are no hot keys.
    """

    key: str
    max_rows: int
    hubs: Snapshot

    @classmethod
    def measure(cls, frame: DataFrame, key: str, max_rows: int) -> Salting:
        """Detect hot keys on the skewed side of the join."""
        return cls(key, max_rows, snapshot(find_keys_above(frame, [key], max_rows)))

    @property
    def keys(self) -> list[str]:
        """The columns to join on."""
        return [self.key, "salt"] if self.hubs.rows else [self.key]

    def scatter(self, frame: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row of a hot key to one salt bucket by hashing the ``spread_by`` column."""
        return self._salted(frame, lambda df, salts: with_salt(df, salts, spread_by))

    def replicate(self, frame: DataFrame) -> DataFrame:
        """Replicate each row of a hot key to all of that key's salt buckets."""
        return self._salted(frame, with_every_salt)

    def _salted(
        self, frame: DataFrame, add_salt: Callable[[DataFrame, Column], DataFrame]
    ) -> DataFrame:
        if not self.hubs.rows:
            return frame
        salts = ceil(coalesce("row_count", lit(1)) / self.max_rows)
        return add_salt(frame.join(self.hubs.frame, self.key, "left"), salts).drop(
            "row_count"
        )


@dataclass(frozen=True)
class Lookup:
    """A materialized aggregate with one row per ``key``, for joining back to its source rows.

    Its ``row_count`` column holds the number of source rows per key. Hot keys are therefore known
    without another scan, and are salted whether or not adaptive query execution would detect them.
    """

    key: str
    table: Snapshot

    @classmethod
    def of(
        cls,
        aggregate: DataFrame,
        key: str,
        write: Callable[..., Snapshot] = snapshot,
        **metrics: Column,
    ) -> Lookup:
        """Materialize ``aggregate`` with ``write``, collecting hot key stats and any ``metrics``."""
        is_hot = col("row_count") > MAX_ROWS_PER_KEY.of(aggregate)
        hot_rows = F.sum(when(is_hot, col("row_count")))
        key_bytes = F.max(when(is_hot, octet_length(col(key).cast("string"))))
        return cls(
            key, write(aggregate, hot_rows=hot_rows, key_bytes=key_bytes, **metrics)
        )

    def join(self, frame: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join ``frame`` to the lookup table, salting hot keys by the ``spread_by`` column."""
        table = self.table.frame
        if not self.table.metrics["hot_rows"]:
            return frame.join(table.drop("row_count"), self.key, how)
        rows_per_salt = self._rows_per_share()
        hot_keys = table.filter(col("row_count") > rows_per_salt).select(
            self.key, "row_count"
        )
        salts = ceil(coalesce("row_count", lit(1)) / rows_per_salt)
        salted = with_salt(
            frame.join(broadcast(hot_keys), self.key, "left"), salts, spread_by
        )
        replicated = with_every_salt(table, salts).drop("row_count")
        return (
            salted.drop("row_count")
            .join(replicated, [self.key, "salt"], how)
            .drop("salt")
        )

    def _rows_per_share(self) -> int:
        """Return a salt bucket size large enough that all keys exceeding it fit in a broadcast."""
        frame = self.table.frame
        metrics = self.table.metrics
        max_keys = MAX_BROADCAST_BYTES.of(frame) // (
            (metrics["key_bytes"] or 0) + _BROADCAST_ROW_BYTES
        )
        return max(MAX_ROWS_PER_KEY.of(frame), metrics["hot_rows"] // (max_keys + 1))


@contextmanager
def pinned_join(
    table: DataFrame, key: str, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins one value per ``key`` to the materialized ``table``.

    The table is partitioned and cached once, with its hot keys salted, so each join shuffles only
    the values. Lost cache blocks are recomputed from the materialized table.

    Aggregating the join result by ``spread_by`` shuffles one row for each partition a value occurs
    in. Keys with similar values are colocated so this does not grow with the partition count.
    """
    spark = table.sparkSession
    salting = Salting.measure(table, key, MAX_ROWS_PER_KEY.of(table))
    num_partitions = min(
        shuffle_partition_count(spark),
        max(core_count(spark), task_count(spark, table.count())),
    )
    salted = salting.scatter(table, spread_by)
    groups = (
        _assign_colocation_groups(salted, salting, spread_by, num_partitions)
        if num_partitions > _FEW_PARTITIONS
        else None
    )

    def copartition(frame: DataFrame) -> DataFrame:
        if groups is None:
            return frame.repartition(num_partitions, *salting.keys)
        return frame.join(groups, salting.keys).repartition(num_partitions, "home")

    cached_table = copartition(salted).persist()

    def join(values: DataFrame) -> DataFrame:
        values = salting.replicate(values)
        if groups is not None or num_partitions < shuffle_partition_count(spark):
            # Otherwise Spark would shuffle the cached table to match the values.
            values = copartition(values)
        join_keys = salting.keys if groups is None else [*salting.keys, "home"]
        return cached_table.join(values.hint("shuffle_hash"), join_keys).drop("home")

    original_setting = spark.conf.get(_PARTITION_BY_ALL_KEYS)
    spark.conf.set(
        _PARTITION_BY_ALL_KEYS, original_setting if groups is None else False
    )
    try:
        yield join
    finally:
        spark.conf.set(_PARTITION_BY_ALL_KEYS, original_setting)
        cached_table.unpersist()


def _assign_colocation_groups(
    frame: DataFrame, salting: Salting, spread_by: str, num_partitions: int
) -> DataFrame:
    """Assign each salted key a group id (``home``) by MinHash, splitting oversized groups."""
    key_stats = materialize(
        frame.groupBy(*salting.keys).agg(
            F.min(xxhash64(spread_by)).alias("least_hash"),
            count("*").alias("row_count"),
        )
    )
    num_splits = ceil(F.sum("row_count") / salting.max_rows).alias("shares")
    large_groups = materialize(
        key_stats.groupBy("least_hash").agg(num_splits).filter("shares > 1")
    )
    split_id = pmod(xxhash64(*salting.keys), coalesce("shares", lit(1)))
    group_id = pmod(
        xxhash64("least_hash", split_id),
        lit(_COLOCATION_GROUPS_PER_PARTITION * num_partitions),
    )
    assignments = key_stats.join(large_groups, "least_hash", "left").select(
        *salting.keys, group_id.alias("home")
    )
    return materialize(assignments)
