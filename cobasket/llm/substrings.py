"""Exact substring deduplication using a compacted De Bruijn graph of the corpus.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and each
text is a walk along such edges. A node is a *junction* if the walks through it do not all share the
same incoming and outgoing edge. There are no branches between two junctions, so two walks that
share one edge there share the whole path. The job has four steps:

1. Prefilter. Equal windows have the same minimiser, so only the passages around a repeated
   minimiser enter the graph. This has no false negatives and shuffles a tenth of the windows.
2. Compact. Nodes are grouped to find the junctions, which are joined back to the walks to split
   them into nonbranching paths (Minkin, Pham and Medvedev, 2017).
3. Verify. Each path is read back from its source position. It is a duplicate only if the same words
   occur at another position, so a node hash collision cannot cause a false removal.
4. Remove the duplicate paths from their texts.

Occurrences of a duplicate are only counted and joined to, never collected or compared pairwise.
Those of a very frequent duplicate are spread over many tasks to avoid skew.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    monotonically_increasing_id,
    size,
    struct,
)

from cobasket.llm.batches import flat_map, with_kernel_columns
from cobasket.llm.documents import row_key, store, temp_column_name, sanitized_text
from cobasket.llm.tokens import (
    Tokens,
    to_list_array,
    combine,
    split_words,
    window_hashes,
    window_minima,
)
from cobasket.plans.scratch import Snapshot
from cobasket.plans.skew import Lookup
from cobasket.validation import require_at_least

_LOW_32_MASK = 2**32 - 1


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated spans, adding ``n_words``, ``n_removed``, ``removed`` and ``kept_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur elsewhere, in the
    same text or another. Every occurrence is removed, so duplicate rows all end up empty.
    ``removed`` lists the maximal ``(start, end)`` ranges as zero-based, end-exclusive word offsets,
    and ``kept_text`` is the remaining words joined by spaces. A text shorter than the window keeps
    all its words, and a null text has none. ``docs`` is scanned three times.
    """
    require_at_least(2, window=window)
    passages = _find_candidate_passages(docs.select(row_key(), "text"), window)
    paths = _nonbranching_paths(passages.frame, window)
    passages.discard()
    repeated_spans = _repeated_spans(paths.frame)
    paths.discard()

    key_col = temp_column_name()
    spans_col = temp_column_name()
    return with_kernel_columns(
        docs.withColumn(key_col, row_key()).join(
            repeated_spans.frame.toDF(key_col, spans_col), key_col, "left"
        ),
        _remove_spans,
        "n_words long, n_removed long, removed array<struct<start int, end int>>, kept_text string",
        sanitized_text(),
        col(spans_col),
    ).drop(key_col, spans_col)


def _find_candidate_passages(docs: DataFrame, window: int) -> Snapshot:
    """Return ``(row_key, start, text, passage)`` for passages that cover all repeated windows."""
    schema = "runs array<struct<minimiser long, places int, start int, end int>>"
    with_runs = with_kernel_columns(
        docs, partial(_minimiser_runs, window), schema, sanitized_text()
    )
    runs_snapshot = store(with_runs.drop("text"))
    runs = runs_snapshot.frame.select("row_key", inline("runs"))
    duplicate_minimisers = _find_duplicate_keys(runs, "minimiser", col("places"))
    candidates = store(
        _collect_spans_by_row(duplicate_minimisers.join(runs, "row_key", "left_semi"))
    )
    runs_snapshot.discard()
    duplicate_minimisers.table.discard()

    schema = "passages array<struct<start int, text string>>"
    inputs = sanitized_text(), col("spans")
    with_passages = with_kernel_columns(
        docs.join(candidates.frame, "row_key"), _extract_passages, schema, *inputs
    )
    passages = with_passages.select("row_key", inline("passages"))
    return store(passages.withColumn("passage", monotonically_increasing_id()))


def _nonbranching_paths(passages: DataFrame, window: int) -> Snapshot:
    """Return ``(row_key, digest, length, starts)`` for each distinct path in each passage."""
    visits = flat_map(
        passages,
        partial(_node_visits, window),
        "node long, edges long, passage long, position int",
        col("text"),
        col("passage"),
    )
    is_junction = (F.min("edges") != F.max("edges")).alias("branches")
    nodes = visits.groupBy("node").agg(is_junction, count("*").alias("row_count"))
    junctions = Lookup.of(nodes.filter("branches").drop("branches"), "node", store)
    split_points = store(
        junctions.join(visits, "passage", "left_semi")
        .groupBy("passage")
        .agg(collect_list("position").alias("cuts"))
    )
    with_paths = with_kernel_columns(
        passages.join(split_points.frame, "passage", "left"),
        partial(_extract_paths, window),
        "paths array<struct<digest binary, length int, starts array<int>>>",
        *map(col, ("text", "start", "cuts")),
    )
    paths = store(with_paths.select("row_key", inline("paths")))
    junctions.table.discard()
    split_points.discard()
    return paths


def _repeated_spans(paths: DataFrame) -> Snapshot:
    """Return ``(row_key, spans)`` for the paths whose text occurs more than once."""
    duplicate_digests = _find_duplicate_keys(paths, "digest", size("starts"))
    repeated_paths = duplicate_digests.join(paths, "row_key", "left_semi")
    occurrences = repeated_paths.withColumn("start", explode("starts"))
    spans = store(
        _collect_spans_by_row(
            occurrences.withColumn("end", col("start") + col("length"))
        )
    )
    duplicate_digests.table.discard()
    return spans


def _find_duplicate_keys(df: DataFrame, key: str, n_occurrences: Column) -> Lookup:
    key_counts = df.groupBy(key).agg(F.sum(n_occurrences).alias("row_count"))
    return Lookup.of(key_counts.filter("row_count > 1"), key, store)


def _collect_spans_by_row(spans: DataFrame) -> DataFrame:
    return spans.groupBy("row_key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _minimiser_runs(window: int, texts: pa.Array) -> dict:
    """Group each text's windows into runs that share a minimiser (the lowest-hash half-window).

    ``places`` is 2 if the minimiser occurs at multiple positions within the run itself.
    """
    words = split_words(texts)
    half_width = window // 2
    half_hashes = window_hashes(words.hashes, half_width)
    starts = words.window_starts(window)
    # Pack the position into the low bits so that the sliding minimum also gives the argmin.
    packed = half_hashes & ~_LOW_32_MASK | np.arange(len(half_hashes))
    min_positions = (
        window_minima(packed, window - half_width + 1)[starts] & _LOW_32_MASK
    )
    minimisers = half_hashes[min_positions]

    is_run_start = np.diff(starts, prepend=-2) > 1
    is_run_start[1:] |= minimisers[1:] != minimisers[:-1]
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    text_indices = words.owners[starts[first]]
    runs = {
        "minimiser": minimisers[first],
        "places": 1 + (min_positions[first] != min_positions[last]),
        "start": starts[first] - words.offsets[text_indices],
        "end": starts[last] + window - words.offsets[text_indices],
    }
    return {"runs": _group_by_text(words, text_indices, runs)}


def _extract_passages(texts: pa.Array, spans: pa.Array) -> dict:
    words = split_words(texts)
    is_covered = _span_coverage_mask(words, spans)
    text_indices, starts, ends = _mask_to_ranges(words, is_covered)
    passages = {"start": starts, "text": words.joined(is_covered, ends - starts)}
    return {"passages": _group_by_text(words, text_indices, passages)}


def _node_visits(window: int, texts: pa.Array, passages: pa.Array) -> dict:
    """Emit each node on each walk, with a hash of the walk's incoming and outgoing edges.

    For a given node, an edge is identified by the word it adds. The missing edge at either end of
    a walk is encoded as 0.
    """
    words = split_words(texts)
    starts = words.window_starts(window - 1)
    text_indices = words.owners[starts]
    ends = starts + window - 1
    in_edges = words.hashes[starts - 1] * (starts > words.offsets[text_indices])
    out_edges = words.hashes.take(ends, mode="clip") * (
        ends < words.offsets[text_indices + 1]
    )
    return {
        "node": window_hashes(words.hashes, window - 1)[starts],
        "edges": combine(in_edges, out_edges),
        "passage": passages.to_numpy()[text_indices],
        "position": starts - words.offsets[text_indices],
    }


def _extract_paths(window: int, *columns: pa.Array) -> dict:
    paths = []
    for text, start, split_points in zip(
        *(column.to_pylist() for column in columns), strict=True
    ):
        words, starts_by_path = text.encode().split(b" "), defaultdict(list)
        for first, last in pairwise(
            sorted({0, *(split_points or ()), len(words) - window + 1})
        ):
            path = words[first : last + window - 1]
            digest = blake2b(b" ".join(path), digest_size=16).digest()
            starts_by_path[digest, len(path)].append(start + first)
        paths.append(
            [(*path_key, starts) for path_key, starts in starts_by_path.items()]
        )
    return {"paths": paths}


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = split_words(texts)
    is_covered = _span_coverage_mask(words, spans)
    text_indices, starts, ends = _mask_to_ranges(words, is_covered)
    n_removed = words.totals(is_covered)
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": _group_by_text(words, text_indices, {"start": starts, "end": ends}),
        "kept_text": words.joined(~is_covered, words.counts - n_removed),
    }


def _span_coverage_mask(words: Tokens, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words covered by their text's spans, which may overlap."""
    text_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(spans).fill_null(0)
    )
    start_counts, end_counts = (
        np.bincount(text_offsets + bound.to_numpy(), minlength=len(words.codes) + 1)
        for bound in spans.flatten().flatten()
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _mask_to_ranges(
    words: Tokens, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal run of words selected by ``mask``."""
    positions = np.flatnonzero(mask)
    is_run_start = np.diff(positions + words.owners[positions], prepend=-2) > 1
    first = positions[is_run_start]
    last = positions[np.roll(is_run_start, -1)]
    text_indices = words.owners[first]
    return (
        text_indices,
        first - words.offsets[text_indices],
        last + 1 - words.offsets[text_indices],
    )


def _group_by_text(
    words: Tokens, text_indices: np.ndarray, fields: dict
) -> pa.ListArray:
    records = pa.record_batch(fields).to_struct_array()
    return to_list_array(
        records, np.bincount(text_indices, minlength=len(words.counts))
    )
