"""A merge-on-read Parquet table whose updates append deltas instead of rewriting the table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from cobasket.filesystem import child
from cobasket.sources.buckets import TableFolder

MergeFunction = Callable[[DataFrame], DataFrame]


class _Part(NamedTuple):
    """A directory holding either the delta for ``version`` or a base snapshot as of it."""

    folder: str
    version: int
    is_base: bool


def merge_by_aggregate(agg_fn: Callable[[str], Column], *keys: str) -> MergeFunction:
    """Return a merge function that aggregates each value column per key with ``agg_fn``."""

    def merge(log: DataFrame) -> DataFrame:
        value_cols = [name for name in log.columns if name not in (*keys, "version")]
        agg_exprs = [agg_fn(name).alias(name) for name in value_cols]
        return log.groupBy(*keys).agg(*agg_exprs, F.max("version").alias("version"))

    return merge


def merge_by_latest(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the latest record for each key."""
    return merge_by_aggregate(lambda name: max_by(name, "version"), *keys)


class VersionedTable(TableFolder):
    """A table with one delta directory per version. Concurrent writers are not supported.

    A version is committed once the table's state lists it, so updates are atomic to :meth:`read`.

    ``merge_fn`` merges the deltas into the current rows. ``key`` is the bucketing column, which
    lets readers prune buckets. If either is set, the table is compacted into a base snapshot every
    ``compact_every`` versions, and directories older than the last two snapshots are reused, which
    bounds their number. If neither is set, the table is a plain append-only Parquet dataset.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFunction | None = None,
        compact_every: int = 32,
        key: str | None = None,
    ) -> None:
        super().__init__(spark, path, f"{schema}, version long", key)
        self._fold = merge_fn
        self._compact_every = compact_every

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max((part.version for part in self._parts()), default=None)

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def commit(self, version: int, changes: DataFrame) -> None:
        """Commit ``version``. Retrying the latest version, e.g. after a crash, is a no-op."""
        latest = self.latest_version()
        if latest is not None and version < latest:
            raise ValueError(
                f"{self.path} is at version {latest}; cannot add version {version}"
            )
        if version == latest:
            # A stream only commits its state when the batch is evaluated, so force evaluation.
            changes.write.format("noop").mode("overwrite").save()
            return
        self._publish(
            self._write(
                self._writer(_with_version(changes, version)), version, is_base=False
            )
        )

    def commit_unseen(self, version: int, df: DataFrame) -> bool:
        """Insert the distinct rows missing from a keyed table and return whether there were any."""
        combined = self.log(near=df).unionByName(_with_version(df, version))
        first_version = F.min("version").alias("version")
        is_new = col("version") == version
        writer = self._grouped_writer(combined, df.columns, first_version, is_new)
        part = self._write(writer, version, is_base=False)
        has_rows = not self._open([part.folder]).isEmpty()
        if has_rows:
            self._publish(part)
        return has_rows

    def changes(self, start_version: int) -> DataFrame:
        """Return the rows added in ``start_version`` or later."""
        parts = [part for part in self._parts() if part.version >= start_version]
        # A base snapshot is only needed when it comes first, where it replaces expired deltas.
        folders = [
            part.folder for part in parts if part is parts[0] or not part.is_base
        ]
        return self._open(folders).filter(col("version") >= start_version)

    def log(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the unmerged change log, optionally limited to versions older than ``before``.

        If ``near`` is given, only the buckets containing its keys are read.
        """
        parts = self._parts()
        buckets = self._buckets_of(near)
        if before is not None and self._fold is None:
            return self._open(_folders_since_last_base(parts), buckets).filter(
                col("version") < before
            )
        if (
            before is not None
            and parts
            and parts[0].is_base
            and parts[0].version >= before
        ):
            raise ValueError(f"{self.path} no longer has the versions before {before}")
        earlier_parts = [
            part for part in parts if before is None or part.version < before
        ]
        return self._open(_folders_since_last_base(earlier_parts), buckets)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the merged rows as of the latest version, or just ``before`` a given one.

        If ``matching`` is given, only rows with its keys are returned.
        """
        log = self.log(before, near=matching)
        merged = log if self._fold is None else self._fold(log)
        if matching is None:
            return merged
        return merged.join(matching, matching.columns, "left_semi").select(
            merged.columns
        )

    def _parts(self) -> list[_Part]:
        return [_Part(*part) for part in self._state().get("parts", [])]

    def _write(self, writer: DataFrameWriter, version: int, is_base: bool) -> _Part:
        used_folders = {part.folder for part in self._parts()}
        folder = next(
            name for n in count() if (name := f"part={n}") not in used_folders
        )
        writer.parquet(child(self.path, folder))
        return _Part(folder, version, is_base)

    def _publish(self, new_part: _Part) -> None:
        parts = [*self._parts(), new_part]
        self._record(parts=parts)
        num_active_parts = len(_folders_since_last_base(parts))
        if (self._fold or self._key) and num_active_parts > self._compact_every:
            base = self._write(
                self._writer(self.read()), new_part.version, is_base=True
            )
            self._record(parts=[*parts[-num_active_parts:], base])


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn("version", lit(version).cast("long"))


def _folders_since_last_base(parts: list[_Part]) -> list[str]:
    start = max((index for index, part in enumerate(parts) if part.is_base), default=0)
    return [part.folder for part in parts[start:]]
