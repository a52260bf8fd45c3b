"""Test the containment search against a brute-force comparison of documents and benchmark items."""

import random
import string
from collections import Counter

import pytest

from cobasket.llm.decontamination import find_contamination
from cobasket.plans.limits import MAX_BROADCAST_BYTES
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    sliding_windows,
    words_of,
)
from tests.support.frames import frame, collect_as_dict, rows, settings

ITEMS_SCHEMA = "item_id long, text string"
PUNCTUATION_TO_SPACES = str.maketrans(dict.fromkeys(string.punctuation, " "))


def shingles(text):
    words = words_of((text or "").lower().translate(PUNCTUATION_TO_SPACES))
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


@pytest.mark.parametrize("broadcast_bytes", [6000, MAX_BROADCAST_BYTES.default])
def test_matches_brute_force_with_single_or_multiple_broadcast_blocks(
    spark, broadcast_bytes
):
    rng = random.Random(0)
    items = [
        (size, generate_text(50 + size, size))
        for size in (5, 6, 9, 14, 20, 21, 37, 70, 300)
    ]
    docs = edge_case_rows()
    for i in range(150):
        excerpt = words_of(rng.choice(items)[1])
        excerpt = excerpt[: round(len(excerpt) * rng.uniform(0.7, 1.1))]
        if i % 3 == 0:
            excerpt[rng.randrange(len(excerpt))] = "changed"
        padding = generate_text(i, 5000 if i < 3 else 30)
        docs.append((200 + i, f"{padding} {' '.join(excerpt).upper()}, {padding}"))
    items += [
        items[3],
        (None, items[4][1]),
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, "la"),
    ]

    item_shingles = {(item_id, frozenset(shingles(text))) for item_id, text in items}

    def expected_matches(text):
        doc_shingles = shingles(text)
        containments = [
            (item_id, len(item & doc_shingles) / len(item))
            for item_id, item in item_shingles
            if item
        ]
        return tuple(
            sorted((m for m in containments if m[1] >= 0.8), key=lambda m: m[0] or -1)
        )

    with settings(spark, {MAX_BROADCAST_BYTES.setting: broadcast_bytes}):
        result_df = find_contamination(
            make_documents(spark, docs), frame(spark, items, ITEMS_SCHEMA)
        )
    expected = Counter(
        (doc_id, expected_matches(text), bool(expected_matches(text)))
        for doc_id, text in docs
    )
    assert rows(result_df, "doc_id", "matches", "contaminated") == expected
    assert 40 < sum(contaminated for *_, contaminated in expected) < 140


def test_non_contiguous_overlap_matches_at_exact_threshold(spark):
    item_words = [f"w{i}" for i in range(14)]
    fragmented_text = f"{' '.join(item_words[6:])} {generate_text(1, 3000)} {' '.join(item_words[:8])}"
    docs_df = make_documents(
        spark, [(1, fragmented_text), (2, " ".join(item_words[:11] * 2))]
    )
    result_df = find_contamination(
        docs_df, frame(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA)
    )
    assert collect_as_dict(result_df, "doc_id", "matches") == {1: ((7, 0.8),), 2: ()}


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents(spark, [(1, "a")]), frame(spark, [], ITEMS_SCHEMA)
    )
    assert collect_as_dict(result_df, "doc_id", "contaminated") == {1: False}
