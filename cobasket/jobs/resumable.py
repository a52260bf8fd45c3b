"""Resumable mining that checkpoints its results after each level (itemset size)."""

from __future__ import annotations

from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cobasket.filesystem import child, list_names, write_text
from cobasket.jobs.settings import fingerprint, save_or_validate_settings
from cobasket.operators.candidates import candidate_threshold
from cobasket.operators.mining import itemsets_by_size
from cobasket.plans.scratch import scratch_scope
from cobasket.sources.itemset_table import (
    CANDIDATES,
    to_sections,
    read_itemsets,
    write_itemsets,
    overwrite_level,
)
from cobasket.validation import require_at_least

_ALL_SIZES = "all"


def mine_resumably(
    pairs: DataFrame,
    support: int,
    chunks: int,
    store_path: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Mine itemsets up to size ``stop_after`` into the store's ``itemsets`` table and return it.

    A level is complete once it has a marker in ``_finished``. A later run reuses completed levels
    without recounting them, and overwrites an incomplete one. Raises ``ValueError`` if the store
    was created with a different support, chunk count or input.
    """
    threshold = candidate_threshold(support, chunks)
    if stop_after is not None:
        require_at_least(1, stop_after=stop_after)
    spark = pairs.sparkSession
    table_path = child(store_path, "itemsets")
    markers_path = child(store_path, "_finished")
    digest = fingerprint(pairs.select("basket", "item"))
    save_or_validate_settings(
        spark, store_path, support=support, chunks=chunks, input=digest
    )

    def read_stored_itemsets() -> DataFrame:
        return read_itemsets(
            spark, table_path, pairs.schema["item"].dataType.simpleString()
        )

    markers = list_names(spark, markers_path)
    completed_sizes = list(takewhile(lambda size: str(size) in markers, count(1)))
    if not markers:
        empty_itemsets = pairs.limit(0).selectExpr(
            "'' AS section", "0 AS k", "array(item) AS itemset"
        )
        write_itemsets(empty_itemsets, table_path)
    if _ALL_SIZES in markers or stop_after in completed_sizes:
        return read_stored_itemsets()

    candidates = read_stored_itemsets().filter(col("section") == CANDIDATES)
    completed_levels = [candidates.filter(col("k") == size) for size in completed_sizes]
    with scratch_scope(spark):
        for size, itemsets in enumerate(
            itemsets_by_size(pairs, threshold, completed_levels),
            len(completed_levels) + 1,
        ):
            flagged_itemsets = itemsets.withColumn(
                "frequent", col("support") >= support
            )
            overwrite_level(to_sections(flagged_itemsets), table_path, size)
            write_text(spark, child(markers_path, str(size)), "")
            if size == stop_after:
                break
        else:
            write_text(spark, child(markers_path, _ALL_SIZES), "")
    return read_stored_itemsets()
