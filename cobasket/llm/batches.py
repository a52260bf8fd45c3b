"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded blocks of rows.

A *kernel* takes one Arrow array per input column and returns its output columns by name. Batches
are split into blocks at row boundaries based on the size of the first input, so task memory depends
on the longest text rather than on the partition size.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cobasket.llm.documents import temp_column_name

Kernel = Callable[..., Mapping[str, Any]]

BLOCK_SIZE = 2 * 2**20

# Sending a batch to a Python worker keeps several copies of it outside the executor's heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` using a kernel that returns one output row per input row."""
    configure_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _iter_blocks(batch.flatten(), block_size):
                yield pa.RecordBatch.from_pydict(
                    kernel(*block), arrow_schema
                ).to_struct_array()

    # Marked nondeterministic only to stop Catalyst from evaluating the kernel again for a filter.
    kernel_udf = arrow_udf(apply_kernel, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, kernel_udf(struct(*_alias_inputs(inputs))))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def flat_map(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply a kernel that returns any number of rows per block, with the given ``schema``."""
    configure_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _iter_blocks(batch.columns, block_size):
                yield pa.RecordBatch.from_pydict(kernel(*block), arrow_schema)

    return df.select(*_alias_inputs(inputs)).mapInArrow(apply_kernel, spark_schema)


def configure_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, and let local workers import this package.

    On a cluster, the package is distributed to workers with ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    import_root = str(Path(__file__).parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and import_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def _alias_inputs(inputs: Sequence[Column]) -> list[Column]:
    return [column.alias(f"input_{i}") for i, column in enumerate(inputs)]


def _iter_blocks(
    columns: Sequence[pa.Array], block_size: int
) -> Iterator[list[pa.Array]]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    row_sizes = length_fn(columns[0]).fill_null(0).to_numpy()
    block_ids = (np.cumsum(row_sizes) - row_sizes) // block_size
    for start, end in pairwise(
        np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
    ):
        yield [column[start:end] for column in columns]
    pa.default_memory_pool().release_unused()
