"""Queries that run each corpus operator over a full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    lit,
    regexp_extract,
    sha2,
    size,
)

from cobasket.filesystem import child, get_fs_and_path
from cobasket.llm import quality
from cobasket.llm.blocked_words import BLOCKED_WORDS, learn_blocked_words
from cobasket.llm.decontamination import find_contamination
from cobasket.llm.documents import store
from cobasket.llm.language_model import score_documents, train_language_model
from cobasket.llm.licenses import scan_licenses
from cobasket.llm.sentence_pieces import encode
from cobasket.llm.simhash import near_duplicate_groups
from cobasket.llm.substrings import remove_repeated_spans
from cobasket.llm.token_counts import count_tokens
from cobasket.llm.url_reputation import UrlRule, classify_urls, url_path
from cobasket.queries.common import table

CONTEXT_TOKENS = 4096
REPEAT_WINDOW = 35
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_DISTANCE = 2
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids and check that they round-trip to the original text."""
    encoded = encode(_load_documents(spark, data_dir), verify=True)
    return encoded.select("doc_id", "n_tokens", "ids", "round_trip")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bigram model on 6/7 of the corpus and return every document's log10 probability."""
    docs = _load_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and max containment."""
    return find_contamination(
        _load_documents(spark, data_dir), table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules, falling back to host reputation.

    The last segment of a page's URL path is its document id. A page counts as bad if that document
    is labelled toxic or low quality.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_path(col("url")), r"/([0-9]+)(\.html|/)?$", 1).try_cast(
        "long"
    )
    labelled = pages.withColumn("doc_id", doc_id).join(
        table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = labelled.select(pages["url"], expr("quality = 0 OR toxic = 1 AS bad"))
    return classify_urls(pages, outcomes, URL_RULES)


def load_blocked_words(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> tuple[str, ...]:
    """Return the default blocklist, plus words learned from the ``labels`` table if it exists."""
    fs, labels_path = get_fs_and_path(spark, child(data_dir, "labels.parquet"))
    if not fs.exists(labels_path):
        return BLOCKED_WORDS
    return (
        *BLOCKED_WORDS,
        *learn_blocked_words(docs, table(spark, data_dir, "labels")),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and filter decision.

    If a document fails exactly one rule, ``only_failure`` is that rule's name and ``n_regained`` is
    the number of additional documents that would be kept with the rule disabled.
    """
    docs = _load_documents(spark, data_dir)
    blocked_words = load_blocked_words(spark, docs, data_dir)
    metrics = store(
        quality.measure_quality(docs, blocked_words=blocked_words).drop("text")
    ).frame
    # Safe to broadcast: one row per rule, and at most 63 rules.
    ablation = broadcast(
        quality.ablate_rules(metrics).withColumnRenamed("bit", "failures")
    )
    return (
        quality.apply_policy(metrics)
        .join(ablation, "failures", "left")
        .select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
            *("kept", "failures", "policy_version"),
            col("rule").alias("only_failure"),
            "n_regained",
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(_load_documents(spark, data_dir))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans and return each document's removed word count and remaining text's hash."""
    deduplicated = remove_repeated_spans(
        _load_documents(spark, data_dir), REPEAT_WINDOW
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    docs = _load_documents(spark, data_dir)
    groups = near_duplicate_groups(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document by name or notice text."""
    licenses = scan_licenses(_load_documents(spark, data_dir)).drop("notices")
    label_strings = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    return licenses.withColumns(label_strings)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")
