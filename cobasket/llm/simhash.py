"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so a large group of duplicates costs no more to
search than a single document. When results are joined back, such a group is spread over many tasks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from cobasket.llm.batches import with_kernel_columns
from cobasket.llm.documents import row_key, store, temp_column_name, sanitized_text
from cobasket.llm.hamming import find_hamming_pairs
from cobasket.llm.tokens import hash_strings, counts_to_offsets, split_words
from cobasket.operators.graph import connected_components
from cobasket.plans.partitioning import task_count
from cobasket.plans.scratch import Snapshot
from cobasket.plans.skew import Lookup
from cobasket.validation import require_at_least


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority vote over the XXH64 hashes of a text's shingles.

    Shingles are ASCII-lowercased word n-grams, and every occurrence counts. A tied bit is 0. A text
    shorter than ``shingle_words`` is a single shingle, and a null or empty text has fingerprint 0.
    """
    require_at_least(1, shingle_words=shingle_words)
    kernel = partial(_compute_fingerprints, shingle_words)
    return with_kernel_columns(docs, kernel, "fingerprint long", sanitized_text())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, or null if all of its ids are
    null. Texts without words are matched like any others. Rows with duplicate ids are each grouped
    by their own text, and other columns are ignored.
    """
    groups = _with_group_representatives(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "row_key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, from each group of :func:`near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. If several rows share that id, only one is kept.
    """
    groups = _with_group_representatives(docs, shingle_words, max_distance)
    representatives = store(
        groups.filter("row_key = keeper").groupBy("keeper").count(), most=F.max("count")
    )
    key = temp_column_name()
    deduplicated = docs.withColumn(key, row_key()).join(
        representatives.frame.toDF(key, "count"), key, "left_semi"
    )
    if (representatives.metrics["most"] or 0) > 1:
        deduplicated = deduplicated.dropDuplicates([key])
    return deduplicated.drop(key)


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(fingerprint, row_key, keeper)``, where ``keeper`` is the group representative's key."""
    keyed_docs = docs.select(row_key(), "text")
    fingerprints = store(with_fingerprints(keyed_docs, shingle_words).drop("text"))
    n_partitions = task_count(docs.sparkSession, fingerprints.rows)

    def materialize(df: DataFrame, **metrics: Column) -> Snapshot:
        return store(df.coalesce(n_partitions), **metrics)

    min_key = F.min(struct(col("row_key.doc_id").isNull().alias("lacks_id"), "row_key"))
    fingerprint_stats = fingerprints.frame.groupBy("fingerprint").agg(
        min_key, count("*")
    )
    vertices = materialize(fingerprint_stats.toDF("value", "first", "copies")).frame
    edges = find_hamming_pairs(vertices.select("value"), max_distance).toDF(
        "item_a", "item_b"
    )
    components = materialize(
        connected_components(edges.coalesce(n_partitions)).toDF(
            "value", "group", "size"
        )
    )
    groups = components.frame.join(vertices, "value").groupBy("group")
    group_min_keys = groups.agg(
        F.min("first").alias("least"), count("*").alias("row_count")
    )
    members = Lookup.of(group_min_keys, "group", materialize).join(
        components.frame, "value"
    )
    representatives = vertices.join(members, "value", "left").selectExpr(
        "value AS fingerprint",
        "coalesce(least, first).row_key AS keeper",
        "copies AS row_count",
    )
    return Lookup.of(representatives, "fingerprint", materialize).join(
        fingerprints.frame, "row_key"
    )


def _compute_fingerprints(width: int, texts: pa.Array) -> dict:
    words = split_words(pc.ascii_lower(texts))
    fingerprints = np.zeros(len(texts), np.int64)
    is_short = (words.counts > 0) & (words.counts < width)
    short_texts = words.joined(is_short[words.owners], words.counts[is_short])
    fingerprints[is_short] = hash_strings(short_texts)

    starts = words.window_starts(width)
    is_long = words.counts >= width
    columns = [
        words.vocabulary.take(words.codes[starts + offset]) for offset in range(width)
    ]
    hashes = hash_strings(pc.binary_join_element_wise(*columns, " "))
    shingle_counts = words.counts[is_long] - width + 1
    shingle_offsets = counts_to_offsets(shingle_counts)[:-1]
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        fingerprints[is_long] |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return {"fingerprint": fingerprints}
