"""Count the tokens in a corpus without encoding it.

Pieces never cross a pre-token boundary, so a text's token count is the sum of the counts of its
words. Each distinct word in the corpus is segmented once, and its piece count is joined to the
per-document word frequencies.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from cobasket.llm.batches import flat_map, with_kernel_columns
from cobasket.llm.documents import store, sanitized_text
from cobasket.llm.piece_model import load_model, broadcast_model
from cobasket.llm.tokens import Tokens
from cobasket.llm.weights import Tokenizer, sum_token_weights


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, n_pre_tokens)`` per row, using a SentencePiece model.

    BOS and EOS tokens are not counted, and all counts are 0 for a null or empty text. Rows with null
    or duplicate ids are counted independently. Other columns are ignored.
    """
    model = broadcast_model(docs.sparkSession, model_path)
    tokenize = partial(_pre_tokens, model)
    word_frequencies = (
        flat_map(
            docs,
            partial(_frequencies, tokenize),
            "word string, frequency long",
            sanitized_text(),
        )
        .groupBy("word")
        .agg(F.sum("frequency").alias("frequency"))
        .sortWithinPartitions("word")
    )
    piece_counts = with_kernel_columns(
        word_frequencies, partial(_count_pieces, model), "pieces long", col("word")
    )
    weights = store(
        piece_counts.select(xxhash64("word").alias("key"), "frequency", "pieces")
    ).frame
    n_bytes = octet_length(sanitized_text()).cast("long").alias("n_bytes")
    return sum_token_weights(
        docs.select("doc_id", "text", n_bytes), tokenize, weights
    ).select(
        "doc_id",
        "n_bytes",
        col("pieces").cast("long").alias("n_tokens"),
        col("length").alias("n_pre_tokens"),
    )


def _pre_tokens(model: Broadcast, texts: pa.Array) -> Tokens:
    return load_model(model.value).marked_words(texts)


def _frequencies(tokenize: Tokenizer, texts: pa.Array) -> dict:
    words = tokenize(texts)
    return {"word": words.vocabulary, "frequency": np.bincount(words.codes)}


def _count_pieces(model: Broadcast, words: pa.Array) -> dict:
    segmentations = load_model(model.value).split(words.to_numpy(zero_copy_only=False))
    return {"pieces": np.fromiter(map(len, segmentations), np.int64, len(words))}
