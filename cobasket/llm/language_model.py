"""An n-gram language model with counts stored in a log-frequency Bloom filter.

Each text is tokenized into ASCII-lowercased words followed by an end token. N-grams are keyed by
64-bit hashes. Each order is smoothed towards the next lower order with a Dirichlet prior:

    P(w | h) = (c(h w) + strength * P(w | shorter h)) / (c(h) + strength)

The base case is the add-one unigram probability. Every count ``c`` is read from the filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from cobasket.llm.batches import flat_map, with_kernel_columns
from cobasket.llm.bloom import (
    BITS_PER_ENTRY,
    LogFrequencyFilter,
    keys_to_addresses,
    build_segment,
    keys_to_segments,
    keys_to_tags,
    dequantize_levels,
)
from cobasket.llm.documents import row_key, store, sanitized_text
from cobasket.llm.tokens import (
    Tokens,
    to_list_array,
    combine,
    counts_to_offsets,
    split_words,
)
from cobasket.llm.weights import sum_token_weights
from cobasket.plans.limits import Limit
from cobasket.plans.scratch import Snapshot
from cobasket.plans.skew import with_every_salt, with_salt
from cobasket.validation import require_at_least

# Maximum filter size to broadcast. Above this, n-gram lookups are shuffled by filter segment.
BROADCAST_FILTER_BYTES = Limit("spark.cobasket.maxBroadcastFilterBytes", 192 * 2**20)

# End token that cannot collide with a word. Also used as the start-of-text context.
_BOUNDARY_TOKEN = " "

_SEGMENT_LOAD = 8 * 2**20
_MIN_SEGMENTS = 256


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting quantized n-gram counts (levels) to probabilities."""

    order: int
    strength: float
    train_tokens: int
    distinct_tokens: int

    @property
    def unigram_mass(self) -> int:
        """The add-one smoothing denominator, including one unknown token."""
        return self.train_tokens + self.distinct_tokens + 1

    def scores(self, levels: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability, given levels aligned with :func:`_ngram_keys`."""
        text_indices, positions = _text_indices_and_positions(lengths)
        level = levels[:, 0]
        probability = np.minimum((dequantize_levels(level) + 1) / self.unigram_mass, 1)
        for context_len in range(1, self.order):
            context_level = np.roll(level, 1)
            # An n-gram cannot outnumber its prefix or suffix; capping removes many false positives.
            level = np.minimum(levels[:, context_len], np.minimum(level, context_level))
            smoothed = dequantize_levels(level) + self.strength * probability
            smoothed /= dequantize_levels(context_level) + self.strength
            probability = np.where(positions >= context_len, smoothed, probability)
        return np.bincount(
            text_indices, np.log10(probability) * (positions > 0), len(lengths)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``table`` stores one row per filter segment: bits and exact word counts."""

    table: DataFrame
    segments: int
    filter_bytes: int
    smoothing: Smoothing


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    strength: float = 200.0,
    bits_per_entry: int = BITS_PER_ENTRY,
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens, without pruning.

    Counts are pre-aggregated per block before the shuffle, so a hot n-gram adds only one entry per
    block to its segment. Rows are not deduplicated. Empty input gives every token probability 1.
    """
    require_at_least(1, order=order, bits_per_entry=bits_per_entry)
    if strength <= 0:
        raise ValueError(f"strength must be above 0, not {strength!r}")
    n_bytes = docs.agg(F.sum(octet_length(sanitized_text()) + 1)).first()[0] or 0
    segments = max(_MIN_SEGMENTS, _choose_segment_count(n_bytes, order))
    partial_counts = flat_map(
        docs,
        partial(_count_ngrams, order, segments),
        "segment long, keys array<long>, counts array<int>, tags array<int>, tag_counts array<int>",
        sanitized_text(),
    )
    table = store(
        partial_counts.groupBy("segment").applyInArrow(
            lambda group: _build_segment_row(group, bits_per_entry),
            "segment long, size long, bits binary, keys array<long>, counts array<long>",
        ),
        size=F.sum("size"),
        tokens=F.sum(aggregate("counts", lit(0).cast("long"), lambda acc, x: acc + x)),
        distinct=F.sum(F.size("keys")),
    )
    n_bytes, n_tokens, vocab_size = (
        table.metrics[name] or 0 for name in ("size", "tokens", "distinct")
    )
    return LanguageModel(
        table.frame, segments, n_bytes, Smoothing(order, strength, n_tokens, vocab_size)
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, unigram_score, score, perplexity)`` for each row.

    ``score`` is the text's log10 probability under the model. ``unigram_score`` is a baseline using
    exact word counts with add-one smoothing, and ``n_known`` counts the tokens seen in training.
    Null or empty text is scored as a single end token. Rows with null or duplicate ids are scored
    independently, and other columns are ignored.
    """
    keyed_docs = docs.select(row_key(), "text")
    can_broadcast = model.filter_bytes <= BROADCAST_FILTER_BYTES.of(docs)
    scores = (
        _score_by_broadcast(keyed_docs, model)
        if can_broadcast
        else _score_by_shuffle(keyed_docs, model)
    )
    word_weights = model.table.select(inline(arrays_zip("keys", "counts"))).select(
        col("keys").alias("key"),
        col("counts").alias("frequency"),
        lit(1).alias("known"),
        log10(col("counts") + 1).alias("log_count"),
    )
    length = col("length")
    unigram_mass = lit(model.smoothing.unigram_mass)
    return (
        sum_token_weights(keyed_docs, _tokenize, word_weights)
        .join(
            scores.frame.groupBy("row_key").agg(F.min("score").alias("score")),
            "row_key",
        )
        .select(
            "row_key.doc_id",
            length.alias("n_tokens"),
            col("known").cast("long").alias("n_known"),
            (col("log_count") - length * log10(unigram_mass)).alias("unigram_score"),
            "score",
            F.pow(10, -col("score") / length).alias("perplexity"),
        )
    )


def _score_by_broadcast(docs: DataFrame, model: LanguageModel) -> Snapshot:
    """Materialize ``(row_key, score)`` using a broadcast filter, then destroy the broadcast."""
    sizes = np.zeros(model.segments, np.int64)
    for segment, size in model.table.select("segment", "size").collect():
        sizes[segment] = size
    data = bytearray(model.filter_bytes)
    offsets = counts_to_offsets(sizes)
    for segment, bits in model.table.select("segment", "bits").toLocalIterator(True):
        data[offsets[segment] : offsets[segment + 1]] = bits
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        LogFrequencyFilter(data, offsets)
    )
    kernel = partial(_score_block, model.smoothing, broadcast_filter)
    scores = store(
        with_kernel_columns(docs, kernel, "score double", sanitized_text()).drop("text")
    )
    broadcast_filter.destroy()
    return scores


def _score_block(smoothing: Smoothing, shared: Broadcast, texts: pa.Array) -> dict:
    keys, lengths = _ngram_keys(texts, smoothing.order)
    encoded = pa.array(keys.ravel()).dictionary_encode()
    levels = shared.value.levels(encoded.dictionary.to_numpy())[
        encoded.indices.to_numpy()
    ]
    return {"score": smoothing.scores(levels.reshape(keys.shape), lengths)}


def _score_by_shuffle(docs: DataFrame, model: LanguageModel) -> Snapshot:
    """Materialize ``(row_key, score)`` by shuffling n-gram lookups to their filter segments.

    Each block of texts batches its distinct n-grams into one lookup request per segment.
    """
    order = model.smoothing.order
    segments = model.segments
    key_type = docs.schema["row_key"].dataType.simpleString()
    schema = f"texts array<string>, row_keys array<{key_type}>, size long"
    packed = flat_map(docs, _pack_block, schema, sanitized_text(), col("row_key"))
    blocks = store(
        packed.withColumn("block", monotonically_increasing_id()), size=F.sum("size")
    )
    requests = flat_map(
        blocks.frame,
        partial(_build_lookup_requests, order, segments),
        "block long, segment long, tags array<int>",
        *map(col, ("texts", "block")),
        block_size=1,
    )
    # The input may be far larger than the training set, so salt the segments to spread the load.
    n_salts = lit(
        1 + _choose_segment_count(blocks.metrics["size"] or 0, order) // segments
    )
    salted_segments = with_every_salt(model.table.select("segment", "bits"), n_salts)
    responses = store(
        with_salt(requests, n_salts, "block")
        .groupBy("segment", "salt")
        .cogroup(salted_segments.groupBy("segment", "salt"))
        .applyInArrow(_probe_segment, "block long, segment long, levels array<byte>")
    )
    levels = flatten(sort_array(collect_list(struct("segment", "levels")))["levels"])
    scored = flat_map(
        blocks.frame.join(
            responses.frame.groupBy("block").agg(levels.alias("levels")), "block"
        ),
        partial(_score_from_responses, model.smoothing, segments),
        f"row_key {key_type}, score double",
        *map(col, ("texts", "row_keys", "levels")),
        block_size=1,
    )
    scores = store(scored)
    blocks.discard()
    responses.discard()
    return scores


def _pack_block(texts: pa.Array, row_keys: pa.Array) -> dict:
    return {
        "texts": to_list_array(texts, [len(texts)]),
        "row_keys": to_list_array(row_keys, [len(texts)]),
        "size": [texts.nbytes],
    }


def _build_lookup_requests(
    order: int, segments: int, texts: pa.Array, block: pa.Array
) -> dict:
    ngram_keys, _ = _ngram_keys(texts.flatten(), order)
    addresses = np.unique_counts(keys_to_addresses(ngram_keys, segments)).values
    segment_ids, sizes = np.unique_counts(keys_to_segments(addresses, segments))
    return {
        "block": pa.repeat(block[0], len(segment_ids)),
        "segment": segment_ids,
        "tags": to_list_array(keys_to_tags(addresses), sizes),
    }


def _probe_segment(requests: pa.Table, segment: pa.Table) -> pa.Table:
    bits = b"".join(segment["bits"].to_pylist())
    tags = requests["tags"].combine_chunks()
    levels = LogFrequencyFilter(bits, np.array([0, len(bits)])).levels(
        tags.flatten().to_numpy()
    )
    responses = to_list_array(levels, tags.value_lengths().to_numpy())
    return requests.select(["block", "segment"]).append_column("levels", responses)


def _score_from_responses(
    smoothing: Smoothing,
    segments: int,
    texts: pa.Array,
    row_keys: pa.Array,
    answers: pa.Array,
) -> dict:
    ngram_keys, lengths = _ngram_keys(texts.flatten(), smoothing.order)
    _, inverse = np.unique_inverse(keys_to_addresses(ngram_keys, segments))
    levels = answers.flatten().to_numpy()[inverse]
    return {"row_key": row_keys.flatten(), "score": smoothing.scores(levels, lengths)}


def _choose_segment_count(text_bytes: int, order: int) -> int:
    """Estimate the segment count from the text size, targeting about a million n-grams each."""
    return order * text_bytes // _SEGMENT_LOAD


def _tokenize(texts: pa.Array) -> Tokens:
    words = split_words(pc.ascii_lower(texts))
    return Tokens(
        pa.concat_arrays([words.vocabulary, pa.array([_BOUNDARY_TOKEN])]),
        np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
        counts_to_offsets(words.counts + 1),
    )


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key matrix and the number of rows per text.

    Each text has a leading boundary row, then one row per token. Column ``n`` holds the key of the
    ``n + 1`` tokens ending at that row, or 0 if there are not enough tokens.
    """
    tokens = _tokenize(texts)
    lengths = tokens.counts + 1
    boundary_key = tokens.keys[-1]
    hashes = np.insert(tokens.hashes, tokens.offsets[:-1], boundary_key)
    _, positions = _text_indices_and_positions(lengths)
    columns = [hashes]
    for context_len in range(1, order):
        columns.append(
            combine(np.roll(columns[-1], 1), hashes) * (positions >= context_len)
        )
    return np.column_stack(columns), lengths


def _text_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        text_indices,
        np.arange(len(text_indices)) - counts_to_offsets(lengths)[text_indices],
    )


def _count_ngrams(order: int, segments: int, texts: pa.Array) -> dict:
    """Count a block's n-grams into one row per segment: unigrams by key, higher orders by tag."""
    ngram_keys, lengths = _ngram_keys(texts, order)
    _, positions = _text_indices_and_positions(lengths)
    keys, counts = np.unique_counts(ngram_keys[positions > 0, 0])
    higher_order_keys = ngram_keys[:, 1:][positions[:, None] >= np.arange(1, order)]
    addresses, tag_counts = np.unique_counts(
        keys_to_addresses(higher_order_keys, segments)
    )

    segment_ids, row_indices = np.unique_inverse(
        keys_to_segments(np.append(keys, addresses), segments)
    )
    key_rows, tag_rows = np.split(row_indices, [len(keys)])
    n_keys, n_tags = (
        np.bincount(rows, minlength=len(segment_ids)) for rows in (key_rows, tag_rows)
    )
    sort_order = np.argsort(key_rows)
    return {
        "segment": segment_ids,
        "keys": to_list_array(keys[sort_order], n_keys),
        "counts": to_list_array(counts[sort_order], n_keys),
        "tags": to_list_array(keys_to_tags(addresses), n_tags),
        "tag_counts": to_list_array(tag_counts, n_tags),
    }


def _build_segment_row(group: pa.Table, bits_per_entry: int) -> pa.Table:
    keys, counts = _sum_counts_by_key(group["keys"], group["counts"])
    tags, tag_counts = _sum_counts_by_key(group["tags"], group["tag_counts"])
    bits = build_segment(
        np.append(keys, tags), np.append(counts, tag_counts), bits_per_entry
    )
    return pa.table(
        {
            "segment": group["segment"][:1],
            "size": [len(bits)],
            "bits": [bits],
            "keys": to_list_array(keys, [len(keys)]),
            "counts": to_list_array(counts, [len(keys)]),
        }
    )


def _sum_counts_by_key(
    keys: pa.ChunkedArray, counts: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique_inverse(pc.list_flatten(keys).to_numpy())
    return unique_keys, np.bincount(inverse, pc.list_flatten(counts).to_numpy()).astype(
        np.int64
    )
