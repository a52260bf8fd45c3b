"""Test the Bloom filter's one-sided error, and scoring against exact counts and on held-out text."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from cobasket.llm import bloom
from cobasket.llm.bloom import (
    LogFrequencyFilter,
    build_segment,
    quantize_counts,
    dequantize_levels,
)
from cobasket.llm.language_model import (
    BROADCAST_FILTER_BYTES,
    score_documents,
    train_language_model,
)
from cobasket.llm.weights import BROADCAST_TOKENS
from tests.llm.corpus import (
    make_documents,
    lower,
    edge_case_rows,
    sliding_windows,
    words_of,
)
from tests.support.frames import collect_as_dict, rows, settings

COLUMNS = "doc_id", "n_tokens", "n_known", "unigram_score", "score"


def tokenize(text):
    return [*words_of(lower(text)), None]


def expected_scores(train_docs, eval_docs, order, strength):
    """Yield the expected score rows, assuming the Bloom filter has no false positives."""
    counts = Counter((token,) for _, text in train_docs for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    for _, text in train_docs:
        for width in range(2, order + 1):
            counts.update(sliding_windows([None, *tokenize(text)], width))

    def quantized_count(ngram):
        return (
            (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2 if counts[ngram] else 0
        )

    def probability(ngram):
        if len(ngram) == 1:
            return (quantized_count(ngram) + 1) / smoothed_total
        prior = strength * probability(ngram[1:])
        return (quantized_count(ngram) + prior) / (
            quantized_count(ngram[:-1]) + strength
        )

    for doc_id, text in eval_docs:
        token_counts, padded_tokens = [counts[token,] for token in tokenize(text)], (
            None,
            *tokenize(text),
        )
        ngrams = [
            padded_tokens[max(0, end - order) : end]
            for end in range(2, len(padded_tokens) + 1)
        ]
        unigram_score = sum(
            log10((count + 1) / smoothed_total) for count in token_counts
        )
        score = sum(log10(probability(ngram)) for ngram in ngrams)
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), unigram_score, score


def sort_rows(values):
    return sorted(values, key=lambda row: repr(row[:3]))


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, 40_000)
    counts = rng.zipf(1.8, 20_000)
    bits = build_segment(keys[:20_000], counts)
    levels = LogFrequencyFilter(bits, np.array([0, len(bits)])).levels(keys)
    errors = levels - np.append(quantize_counts(counts), np.zeros(20_000))
    assert errors.min() == 0
    assert np.mean(errors > 0) < 0.02
    assert dequantize_levels(quantize_counts(np.arange(5))).tolist() == [
        0,
        1,
        2.5,
        2.5,
        5.5,
    ]


def test_segment_lookup_by_tag_matches_full_filter_lookup_by_key():
    rng = np.random.default_rng(1)
    keys = rng.integers(-(2**63), 2**63, 3000)
    counts = rng.integers(0, 9, 3000)
    segment_masks = [bloom.keys_to_segments(keys, 3) == segment for segment in range(3)]
    segments = [
        build_segment(bloom.keys_to_tags(keys[mask]), counts[mask])
        for mask in segment_masks
    ]
    full_filter = LogFrequencyFilter(
        b"".join(segments), np.cumsum([0, *map(len, segments)])
    )
    levels = full_filter.levels(keys)
    assert (levels >= quantize_counts(counts)).all()
    assert (full_filter.levels(bloom.keys_to_addresses(keys, 3)) == levels).all()
    for mask, bits in zip(segment_masks, segments, strict=True):
        segment_filter = LogFrequencyFilter(bits, np.array([0, len(bits)]))
        assert (
            segment_filter.levels(bloom.keys_to_tags(keys[mask])) == levels[mask]
        ).all()


def test_scores_match_exact_counts_with_and_without_broadcast(spark):
    train_docs = edge_case_rows()[::2]
    docs_df = make_documents(spark, edge_case_rows())
    # This many bits per entry eliminates false positives, so the scores must be exact.
    model = train_language_model(
        make_documents(spark, train_docs), 3, strength=20, bits_per_entry=4000
    )
    broadcast_rows = sort_rows(
        rows(score_documents(docs_df, model), *COLUMNS).elements()
    )
    with settings(
        spark, {BROADCAST_FILTER_BYTES.setting: 1, BROADCAST_TOKENS.setting: 50}
    ):
        shuffle_rows = sort_rows(
            rows(score_documents(docs_df, model), *COLUMNS).elements()
        )

    expected_rows = sort_rows(expected_scores(train_docs, edge_case_rows(), 3, 20))
    for broadcast_row, shuffle_row, expected_row in zip(
        broadcast_rows, shuffle_rows, expected_rows, strict=True
    ):
        assert broadcast_row == pytest.approx(expected_row)
        assert shuffle_row == pytest.approx(expected_row)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(0)

    def generate_random_walk():
        return [f"w{step % 40}" for step in np.cumsum(rng.choices([1, 2], k=300))]

    model = train_language_model(
        make_documents(
            spark, [(n, " ".join(generate_random_walk())) for n in range(100)]
        )
    )
    fluent_words = generate_random_walk()
    held_out = [
        (0, " ".join(fluent_words)),
        (1, " ".join(rng.sample(fluent_words, len(fluent_words)))),
    ]
    scored_df = score_documents(make_documents(spark, held_out), model)
    scores = collect_as_dict(
        scored_df, "doc_id", "score", "unigram_score", "perplexity"
    )
    assert scores[0][0] > scores[0][1] > scores[1][0]
    assert 2 < scores[0][2] < 3


def test_scores_are_unchanged_when_segment_lookups_are_split(spark, monkeypatch):
    model = train_language_model(make_documents(spark, [(1, "la")]))
    docs_df = make_documents(spark, edge_case_rows())
    expected = rows(score_documents(docs_df, model), "doc_id", "score")
    monkeypatch.setattr("cobasket.llm.language_model._SEGMENT_LOAD", 400)
    with settings(spark, {BROADCAST_FILTER_BYTES.setting: 1}):
        assert rows(score_documents(docs_df, model), "doc_id", "score") == expected
        assert score_documents(docs_df.limit(0), model).collect() == []


def test_empty_training_set_gives_no_known_tokens(spark):
    model = train_language_model(make_documents(spark, []))
    scored_df = score_documents(make_documents(spark, [(1, "a b")]), model)
    assert rows(scored_df, *COLUMNS) == Counter([(1, 3, 0, 0.0, 0.0)])
