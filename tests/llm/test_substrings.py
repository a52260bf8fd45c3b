"""Test compacted-graph substring deduplication against brute-force window counting."""

import random
from collections import Counter

import pytest

from cobasket.llm import substrings
from cobasket.llm.documents import row_key
from cobasket.llm.substrings import remove_repeated_spans
from cobasket.plans.limits import MAX_ROWS_PER_KEY
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    sliding_windows,
    words_of,
)
from tests.support.frames import collect_as_dict, rows, settings

COLUMNS = "doc_id", "n_words", "n_removed", "kept_text"


def brute_force_deduplicate(docs, width):
    window_counts = Counter(
        window for _, text in docs for window in sliding_windows(words_of(text), width)
    )
    for doc_id, text in docs:
        words = words_of(text)
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if window_counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(kept_words)


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.mark.parametrize("rows_per_key", [3, MAX_ROWS_PER_KEY.default])
def test_matches_brute_force_on_edge_cases_and_frequent_passage(spark, rows_per_key):
    passage = generate_text(77, 60)
    docs = edge_case_rows()
    docs += [
        (n, f"{generate_text(n, 50)} {passage}\n{generate_text(n + 99, 9)}")
        for n in range(30, 70)
    ]
    with settings(spark, {MAX_ROWS_PER_KEY.setting: rows_per_key}):
        deduped_df = remove_repeated_spans(make_documents(spark, docs))
    assert rows(deduped_df, *COLUMNS) == Counter(brute_force_deduplicate(docs, 35))


@pytest.mark.parametrize(("width", "letters"), [(2, 70), (5, 6), (12, 2)])
def test_matches_brute_force_on_graph_with_branches_and_cycles(spark, width, letters):
    rng = random.Random(width)
    texts = [rng.choices(range(letters), k=rng.randrange(60)) for _ in range(100)]
    texts += [
        [f"p{period}-{n % period}" for n in range(width + period)]
        for period in range(1, 9)
    ]
    docs = [(doc_id, " ".join(map(str, text))) for doc_id, text in enumerate(texts)]
    deduped_df = remove_repeated_spans(make_documents(spark, docs), width)
    assert rows(deduped_df, *COLUMNS) == Counter(brute_force_deduplicate(docs, width))


def test_repeated_span_must_cover_full_window_within_one_document(spark):
    full_span = make_numbered_words("a", 35)
    short_span = make_numbered_words("b", 34)
    docs = [
        (1, f"x {full_span} y {short_span}"),
        (2, f"b34 {full_span}"),
        (3, f"{short_span} b34"),
    ]
    removed_spans = collect_as_dict(
        remove_repeated_spans(make_documents(spark, docs)), "doc_id", "removed"
    )
    assert removed_spans == {1: ((1, 36),), 2: ((1, 36),), 3: ()}


def test_long_repeated_span_compacts_to_one_path(spark):
    shared_text = make_numbered_words("s", 500)
    docs_df = make_documents(
        spark,
        [
            (n, f"{make_numbered_words(f'd{n}-', 80)} {shared_text} end{n}")
            for n in range(3)
        ],
    )
    passages = substrings._find_candidate_passages(
        docs_df.select(row_key(), "text"), 35
    )
    paths_df = substrings._nonbranching_paths(passages.frame, 35).frame
    repeated_df = (
        paths_df.groupBy("digest", "length", "starts").count().filter("count > 1")
    )
    assert rows(repeated_df, "length", "starts", "count") == Counter([(500, (80,), 3)])
