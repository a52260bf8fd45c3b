"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item is *contained* in a document that has at least a given fraction of the item's distinct word
shingles. Case and ASCII punctuation are ignored.

A short item has near-zero Jaccard similarity with a long document that quotes it, so fixed-length
signatures would miss it. Instead, items are partitioned by size, and each partition uses bottom-k
MinHash signatures with ``k`` derived from its maximum item size. For each partition, a document's
sketch consists of its hashes up to the largest signature value, so the sketch grows with the
document. ``k`` exceeds the number of shingles that may be missing for a contained item, so there
are no false negatives. Candidates are then verified against their full shingle sets.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, ceil, col, log2, sort_array

from cobasket.llm.batches import with_kernel_columns
from cobasket.llm.documents import min_count_for_share, store, sanitized_text
from cobasket.llm.tokens import (
    to_list_array,
    bytes_to_strings,
    hash_strings,
    split_words,
    text_bytes,
    window_hashes,
)
from cobasket.plans.limits import MAX_BROADCAST_BYTES
from cobasket.validation import require_at_least, require_fraction

# Minimum signature hits for a candidate, so that a single common phrase does not produce one.
_SIGNATURE_MARGIN = 3

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: object
    shingles: np.ndarray
    required: int


class _SizePartition:
    """Items of similar size, with an inverted index of their signatures of length ``k``."""

    def __init__(self, k: int, items: list[_BenchmarkItem]) -> None:
        self.items = items
        signatures = [item.shingles[:k] for item in items]
        lengths = np.array([len(signature) for signature in signatures])
        self.min_hits = lengths - [len(item.shingles) - item.required for item in items]
        values = np.concatenate(signatures)
        order = np.argsort(values)
        self.values, starts = np.unique(values[order], return_index=True)
        self.starts = np.append(starts, len(values))
        self.postings = np.repeat(np.arange(len(items)), lengths)[order]

    def candidates(
        self, hashes: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, _BenchmarkItem]]:
        """Yield ``(text index, item)`` pairs where the text's sketch has enough signature hits."""
        sketch = np.flatnonzero(hashes <= self.values[-1])
        slots = np.searchsorted(self.values, hashes[sketch])
        is_hit = self.values[slots] == hashes[sketch]
        hits_by_text = defaultdict(set)
        for text_idx, slot in zip(
            text_indices[sketch[is_hit]], slots[is_hit].tolist(), strict=True
        ):
            hits_by_text[text_idx].add(slot)
        for text_idx, hit_slots in hits_by_text.items():
            posting_lists = [
                self.postings[self.starts[slot] : self.starts[slot + 1]]
                for slot in hit_slots
            ]
            item_indices, hit_counts = np.unique_counts(np.concatenate(posting_lists))
            for item_idx in item_indices[hit_counts >= self.min_hits[item_indices]]:
                yield text_idx, self.items[item_idx]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the contained items with their ``containment``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matches are deduplicated and sorted,
    and the threshold is inclusive. A text shorter than ``shingle_words`` is treated as one shingle,
    so such an item only matches a document with exactly the same words. Null or empty text on
    either side never matches. A null item id is reported as null. Documents are processed
    independently, so duplicate rows are preserved.

    The documents are not shuffled. A benchmark too large to broadcast is searched in blocks.
    """
    require_at_least(1, shingle_words=shingle_words)
    require_fraction(containment=containment)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    matches_type = f"array<struct<item_id {id_type}, containment double>>"
    result_df = docs.withColumn("matches", array().cast(matches_type))
    checkpoint = None
    for block_idx, index in enumerate(
        _build_index_blocks(benchmark, shingle_words, containment)
    ):
        if block_idx:
            # Materialize the previous block's results so a worker holds one index at a time.
            previous_checkpoint = checkpoint
            checkpoint = store(result_df)
            result_df = checkpoint.frame
            if previous_checkpoint:
                previous_checkpoint.discard()
        kernel = partial(
            _search_index,
            shingle_words,
            docs.sparkSession.sparkContext.broadcast(index),
        )
        inputs = sanitized_text(), col("matches")
        result_df = with_kernel_columns(
            result_df, kernel, f"matches {matches_type}", *inputs
        )
    matches = sort_array(array_distinct("matches"))
    return result_df.withColumns(
        {"matches": matches, "contaminated": F.size("matches") > 0}
    )


def _build_index_blocks(
    benchmark: DataFrame, shingle_words: int, containment: float
) -> Iterator[list[_SizePartition]]:
    """Yield blocks of size partitions. Each block fits the broadcast limit or has a single item."""
    items = with_kernel_columns(
        benchmark.select("item_id", "text"),
        partial(_sorted_shingles, shingle_words),
        "shingles array<long>",
        sanitized_text(),
    )
    size = F.size("shingles")
    max_size = F.pow(2, ceil(log2(size))).cast("long")
    k = max_size - min_count_for_share(max_size, containment) + _SIGNATURE_MARGIN
    items = items.filter(size > 0).select(
        "item_id", "shingles", min_count_for_share(size, containment), k
    )

    items_by_k, block_bytes, max_bytes = (
        defaultdict(list),
        0,
        MAX_BROADCAST_BYTES.of(benchmark),
    )
    for item_id, shingles, min_overlap, signature_length in items.toLocalIterator(True):
        item_bytes = 8 * len(shingles) + 24 * signature_length + 256
        if block_bytes and block_bytes + item_bytes > max_bytes:
            yield [_SizePartition(*partition) for partition in items_by_k.items()]
            items_by_k, block_bytes = defaultdict(list), 0
        items_by_k[signature_length].append(
            _BenchmarkItem(item_id, np.array(shingles, np.int64), min_overlap)
        )
        block_bytes += item_bytes
    if block_bytes:
        yield [_SizePartition(*partition) for partition in items_by_k.items()]


def _hash_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source text index of every shingle, ordered by text index."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    normalized = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    words = split_words(bytes_to_strings(normalized, offsets))
    starts = words.window_starts(width)
    hashes = window_hashes(words.hashes, width)[starts]
    text_indices = words.owners[starts]

    is_short = (words.counts > 0) & (words.counts < width)
    short_indices = np.flatnonzero(is_short)
    short_hashes = hash_strings(
        words.joined(is_short[words.owners], words.counts[short_indices])
    )
    insert_at = np.searchsorted(text_indices, short_indices)
    return np.insert(hashes, insert_at, short_hashes), np.insert(
        text_indices, insert_at, short_indices
    )


def _sorted_shingles(width: int, texts: pa.Array) -> dict:
    hashes, text_indices = _hash_shingles(width, texts)
    text_indices, hashes = np.unique(np.column_stack([text_indices, hashes]), axis=0).T
    return {
        "shingles": to_list_array(
            pa.array(hashes), np.bincount(text_indices, minlength=len(texts))
        )
    }


def _search_index(
    width: int, index: Broadcast, texts: pa.Array, earlier: pa.Array
) -> dict:
    hashes, text_indices = _hash_shingles(width, texts)
    matches, shingle_sets = earlier.to_pylist(), {}
    for partition in index.value:
        for text_idx, item in partition.candidates(hashes, text_indices):
            if text_idx not in shingle_sets:
                start, end = np.searchsorted(text_indices, [text_idx, text_idx + 1])
                shingle_sets[text_idx] = set(hashes[start:end].tolist())
            overlap = len(shingle_sets[text_idx].intersection(item.shingles.tolist()))
            if overlap >= item.required:
                containment = overlap / len(item.shingles)
                matches[text_idx].append(
                    {"item_id": item.item_id, "containment": containment}
                )
    return {"matches": matches}
