"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages return only the columns of ``documents``; the last also adds ``ids`` and ``n_tokens``. Texts
are never truncated, nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cobasket.llm.decontamination import find_contamination
from cobasket.llm.documents import store
from cobasket.llm.quality import apply_policy, measure_quality
from cobasket.llm.queries import (
    SIMHASH_DISTANCE,
    SIMHASH_SHINGLE_WORDS,
    load_blocked_words,
)
from cobasket.llm.secrets import redact_secrets
from cobasket.llm.sentence_pieces import encode
from cobasket.llm.simhash import drop_near_duplicates
from cobasket.queries.common import table
from cobasket.session import cluster_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts.

    Duplicates are kept. If ``sf_dir`` has a ``labels`` table, it is used to extend the policy's
    blocklist of abusive words.
    """
    quality_metrics = measure_quality(
        docs, blocked_words=load_blocked_words(spark, docs, sf_dir)
    )
    return _select_document_columns(apply_policy(quality_metrics).filter("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the lowest id (nulls last) in each group.

    Exact duplicates belong to the same group, as do all null and empty texts.
    """
    return drop_near_duplicates(
        _select_document_columns(docs), SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Duplicates and null or empty texts are kept."""
    flagged = find_contamination(
        _select_document_columns(docs), table(spark, sf_dir, "benchmark")
    )
    return _select_document_columns(flagged.filter("NOT contaminated"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Other rows are unchanged."""
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return _select_document_columns(redact_secrets(docs).withColumn("n_chars", n_chars))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids to each row. Null and empty texts produce no tokens."""
    return encode(_select_document_columns(docs))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to the shared directory."""
    docs = table(spark, sf_dir, "documents")
    checkpoint = None
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        previous_checkpoint = checkpoint
        checkpoint = store(stage(spark, docs, sf_dir))
        docs = checkpoint.frame
        if previous_checkpoint:
            previous_checkpoint.discard()
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line or via ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(cluster_session("corpus-pipeline"), args.data_dir).write.parquet(
        args.output_path
    )


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*(name for name in DOCUMENT_COLUMNS if name in df.columns))


if __name__ == "__main__":
    main()
