"""Default blocklist for the toxicity quality rule, and its extension from labelled documents."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    when,
    xxhash64,
)

from cobasket.llm.batches import flat_map, with_kernel_columns
from cobasket.llm.documents import store, sanitized_text
from cobasket.llm.tokens import Tokens, hash_strings, split_words, window_hashes
from cobasket.plans.scratch import Snapshot
from cobasket.validation import require_at_least

# Common English insults and obscenities.
BLOCKED_WORDS = tuple("""
    asshole bastard bitch bullshit clown cretin disgusting dumbass fuck fucking idiot imbecile
    jerk loser moron pathetic scum scumbag shit slut stupid trash whore worthless
    """.split())

_SHINGLE_WORDS = 3


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation to match the blocklist format."""
    return pc.ascii_trim(pc.utf8_lower(words), string.punctuation)


def learn_blocked_words(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_words: int = 20_000,
    min_uses: int = 6,
    min_lift: int = 30,
) -> list[str]:
    """Return words, in any language, that are predictive of the ``toxic`` label in ``labels``.

    The blocklist is fitted on the ``max_documents`` labelled ids with the smallest hashes. It has
    at most ``max_words`` words, sorted by descending frequency and then by word. A word must occur
    in at least ``min_uses`` toxic documents and be ``min_lift`` times as frequent in toxic
    documents as in clean ones. Duplicates of a toxic text would make all its words look predictive,
    so texts are deduplicated by MinHash, and toxic occurrences by their preceding word.

    Null ids and labels are ignored, an id with conflicting labels is treated as toxic, and null
    text is treated as empty. The result is empty unless there are both toxic and clean documents.
    """
    require_at_least(
        1, max_documents=max_documents, max_words=max_words, min_uses=min_uses
    )
    require_at_least(1, min_lift=min_lift)
    sample = _deduplicated_sample(docs, labels, max_documents)
    n_toxic = sample.metrics["toxic"] or 0
    n_clean = sample.rows - n_toxic

    toxic = col("toxic")
    schema = "word string, before long, toxic boolean"
    predictive_words = (
        flat_map(sample.frame, _first_word_occurrences, schema, col("text"), toxic)
        .filter("word != ''")
        .groupBy("word")
        .agg(count_distinct(when(toxic, col("before"))), count_if(~toxic))
        .toDF("word", "uses", "clean_uses")
        .filter(col("uses") >= min_uses)
        .filter(col("uses") * n_clean >= (col("clean_uses") + 1) * (min_lift * n_toxic))
    )
    words = [
        row["word"]
        for row in predictive_words.orderBy(desc("uses"), "word").take(max_words)
    ]
    sample.discard()
    return words


def _deduplicated_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> Snapshot:
    """Return a snapshot of sampled ``(toxic, text)`` rows, deduplicated by MinHash and label."""
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    hashed_df = with_kernel_columns(texts, _min_hashes, "min_hash long", col("text"))
    deduplicated_df = hashed_df.groupBy("min_hash", "toxic").agg(
        F.min("text").alias("text")
    )
    return store(deduplicated_df.drop("min_hash"), toxic=count_if("toxic"))


def _min_hashes(texts: pa.Array) -> dict:
    """Compute the minimum of each text's full-text hash and shingle hashes."""
    words = split_words(texts)
    min_hashes = hash_strings(texts)
    starts = words.window_starts(_SHINGLE_WORDS)
    np.minimum.at(
        min_hashes,
        words.owners[starts],
        window_hashes(words.hashes, _SHINGLE_WORDS)[starts],
    )
    return {"min_hash": min_hashes}


def _first_word_occurrences(texts: pa.Array, toxic: pa.Array) -> dict:
    """Return each word's first occurrence per text, with the preceding word's hash (0 if none)."""
    raw_words = split_words(texts)
    words = Tokens.of(
        normalize_words(raw_words.vocabulary).take(raw_words.codes), raw_words.offsets
    )
    _, first_positions = np.unique(words.owners << 32 | words.codes, return_index=True)
    text_indices = words.owners[first_positions]
    return {
        "word": words.vocabulary.take(words.codes[first_positions]),
        "before": words.hashes[first_positions - 1]
        * (first_positions > words.offsets[text_indices]),
        "toxic": toxic.take(text_indices),
    }
