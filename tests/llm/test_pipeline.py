"""Test that each pipeline stage is applied and that clean documents pass through unchanged."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from cobasket.llm.sentence_pieces import decode
from cobasket.plans.scratch import materialize
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support.frames import collect_as_dict, rows

COLUMNS = list(corpus_pipeline.DOCUMENT_COLUMNS)


def make_full_documents(spark, docs):
    return make_documents(spark, docs).withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": lit("web"),
            "n_chars": length("text").cast("long"),
        }
    )


def test_pipeline_filters_documents_and_redacts_secrets(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 400) for doc_id in range(4)}
    benchmark_text = generate_text(9, 30)
    dirty_docs = {
        10: "too short",
        11: clean_docs[0].replace(" ", "### "),
        12: clean_docs[1],
        13: clean_docs[2].replace("\n", " ").replace(" th", " Th"),
        14: f"{generate_text(5, 200)} {benchmark_text} {generate_text(6, 200)}",
        # Fake password, used only for this test.
        15: f"{generate_text(7, 100)} password = hunter2hunter2",
    }
    docs_df = make_full_documents(spark, (clean_docs | dirty_docs).items())
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = make_documents(spark, [(1, benchmark_text)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*COLUMNS, "ids", "n_tokens"]
    expected = clean_docs | {15: f"{generate_text(7, 100)} password = [REDACTED]"}
    assert collect_as_dict(
        decode(result_df), "doc_id", "text", "decoded", "n_chars"
    ) == {doc_id: (text, text, len(text)) for doc_id, text in expected.items()}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", 14),
        ("simhash_near_dedup", 7),
        ("benchmark_decontamination", 1),
        ("secret_scans", 0),
        ("sentencepiece_encoding", 0),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, name, dropped):
    docs_df = materialize(make_full_documents(spark, edge_case_rows()))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert result_df.dtypes[:5] == docs_df.select(COLUMNS).dtypes
    before = rows(docs_df, *COLUMNS)
    after = rows(result_df, *COLUMNS)
    assert (after - before, (before - after).total()) == (Counter(), dropped)


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
