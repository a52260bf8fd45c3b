"""Tests for learning the abuse rule's blocked-word list. The offensive words are synthetic."""

import pytest

from cobasket.llm import quality
from cobasket.llm.blocked_words import BLOCKED_WORDS, learn_blocked_words
from cobasket.llm.queries import load_blocked_words
from tests.llm.corpus import make_documents, generate_text, words_of
from tests.support.frames import frame, collect_as_dict

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 40)} Grûmpf! {generate_text(n + 50, 40)} zorgl.")
    for n in range(100, 112)
]


def make_labels(spark, clean, toxic, *extra_rows):
    label_rows = [
        (doc_id, label)
        for label, docs in enumerate((clean, toxic))
        for doc_id, _ in docs
    ]
    return frame(spark, [*label_rows, *extra_rows], "doc_id long, toxic int")


def test_learned_words_flag_unlabelled_documents(spark):
    edge_case_docs = [
        (None, TOXIC_DOCS[0][1]),
        (200, None),
        (201, ""),
        (202, "!"),
        (203, "zorgl"),
        TOXIC_DOCS[0],
    ]
    edge_case_labels = (None, 0), (200, 1), (201, 0), (202, 1), (203, None), (100, 0)
    docs_df = make_documents(spark, [*CLEAN_DOCS, *TOXIC_DOCS, *edge_case_docs])
    learned_words = learn_blocked_words(
        docs_df, make_labels(spark, CLEAN_DOCS, TOXIC_DOCS, *edge_case_labels)
    )
    assert sorted(learned_words) == ["grûmpf", "zorgl"]

    text = generate_text(500, 200)
    unseen_df = make_documents(
        spark, enumerate([text, f"Zorgl. {text}", f"ZORGL, grûmpf. {text}"])
    )
    result_df = quality.apply_policy(
        quality.measure_quality(unseen_df, blocked_words=learned_words)
    )
    assert collect_as_dict(result_df, "doc_id", "kept") == {0: True, 1: True, 2: False}


def test_learns_no_words_from_near_duplicates_of_one_toxic_document(spark):
    words = [f"{word}q" for word in words_of(generate_text(300, 120))]
    near_duplicates = [
        (300 + n, " ".join([*words[:n], f"edit{n}", *words[n + 1 :]]))
        for n in range(120)
    ]
    docs_df = make_documents(spark, [*CLEAN_DOCS, *near_duplicates])
    assert (
        learn_blocked_words(docs_df, make_labels(spark, CLEAN_DOCS, near_duplicates))
        == []
    )


@pytest.mark.parametrize(
    ("clean", "toxic"), [([], []), (CLEAN_DOCS, []), ([], TOXIC_DOCS)]
)
def test_learns_no_words_when_a_class_is_missing(spark, clean, toxic):
    docs_df = make_documents(spark, [*clean, *toxic])
    assert learn_blocked_words(docs_df, make_labels(spark, clean, toxic)) == []


def test_respects_max_words_and_max_documents(spark):
    docs_df = make_documents(spark, [*CLEAN_DOCS, *TOXIC_DOCS])
    labels_df = make_labels(spark, CLEAN_DOCS, TOXIC_DOCS)
    assert len(learn_blocked_words(docs_df, labels_df, max_words=1)) == 1
    assert learn_blocked_words(docs_df, labels_df, max_documents=5) == []


def test_falls_back_to_default_list_without_labels(spark, tmp_path):
    assert (
        load_blocked_words(spark, make_documents(spark, TOXIC_DOCS), str(tmp_path))
        == BLOCKED_WORDS
    )
