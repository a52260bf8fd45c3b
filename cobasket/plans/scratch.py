"""Intermediate tables in the cluster's shared checkpoint folder.

Iterative jobs truncate their lineage by writing a step's result as Parquet under
``spark.checkpoint.dir``. These tables survive executor loss. They also have accurate size
statistics, so Spark only broadcasts them when they are actually small, and they enter a join
through a plain shuffle, which lets adaptive query execution split a hot key on the other side.

Only folders that this module named and created in the running application are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cobasket.filesystem import child, get_fs_and_path

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    # Dictionary encoding is slow for IDs, and makes a table look smaller than it is in memory.
    "parquet.enable.dictionary": False,
}

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="cobasket-")).as_uri()
    fs, hadoop_path = get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = child(get_shared_folder(spark), f"cobasket-{uuid.uuid4().hex}")
        fs, hadoop_path = get_fs_and_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[app_id] = folder
    return _application_folders[app_id]


def _delete_path(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, own_path)
    fs.delete(hadoop_path, True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, deleted on scope exit or, outside a scope, application exit."""
    parent = _scope_folder.get() or _get_application_folder(spark)
    return child(parent, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Results must be written elsewhere before then. Jobs and streaming micro-batches run in a scope,
    so a long-running application does not accumulate intermediate data.
    """
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_path(spark, folder)


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    _path: str

    def discard(self) -> None:
        """Delete the table early. Call this only when nothing will read it again."""
        _delete_path(self.frame.sparkSession, self._path)


def _write_and_reopen(frame: DataFrame, path: str) -> DataFrame:
    frame.write.options(**_WRITE_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and return it with its lineage truncated."""
    return _write_and_reopen(frame, scratch_path(frame.sparkSession, "table"))


def snapshot(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Like :func:`materialize`, but also collect the row count and ``metrics`` in the same pass."""
    path = scratch_path(frame.sparkSession, "table")
    observation = Observation()
    exprs = [metric.alias(name) for name, metric in metrics.items()]
    table = _write_and_reopen(
        frame.observe(observation, count("*").alias("rows"), *exprs), path
    )
    observed = dict(observation.get)
    return Snapshot(table, observed.pop("rows"), observed, path)
