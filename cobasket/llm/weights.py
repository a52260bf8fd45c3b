"""Skew-aware join of per-token weights to per-document token frequencies.

Token frequencies are so skewed that a plain join would send a large share of all rows to a few
tasks. The most frequent tokens, up to the broadcast limit, are therefore joined map-side in the task
that reads the text. Only the remaining rare tokens are shuffled. The result does not depend on the
frequency threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    monotonically_increasing_id,
    zeroifnull,
)

from cobasket.llm.batches import with_kernel_columns
from cobasket.llm.documents import store, sanitized_text
from cobasket.llm.tokens import Tokens, to_list_array
from cobasket.plans.limits import Limit

# Maximum number of tokens whose weights are broadcast. Each takes 8 bytes, plus 8 per weight.
BROADCAST_TOKENS = Limit("spark.cobasket.maxBroadcastTokens", 2**20)

Tokenizer = Callable[[pa.Array], Tokens]


def sum_token_weights(
    docs: DataFrame, tokenize: Tokenizer, weights: DataFrame
) -> DataFrame:
    """Replace ``text`` with its ``length`` in tokens and the per-document sum of each weight.

    ``weights`` is a materialized table of ``key`` (a token's xxhash64), ``frequency`` and the weight
    columns. Tokens missing from it have weight 0.
    """
    weight_cols = [name for name in weights.columns if name not in ("key", "frequency")]
    is_common = col("frequency") >= _broadcast_frequency_threshold(weights)
    common_weights = (
        weights.filter(is_common).drop("frequency").toArrow().sort_by("key")
    )
    weights_broadcast = docs.sparkSession.sparkContext.broadcast(
        {name: common_weights[name].to_numpy() for name in common_weights.column_names}
    )
    sums_schema = ", ".join(f"{name} double" for name in weight_cols)
    with_sums = with_kernel_columns(
        docs,
        partial(_sum_broadcast_weights, tokenize, weights_broadcast),
        f"length long, {sums_schema}, rare array<struct<key long, repeats int>>",
        sanitized_text(),
    )
    common_sums = store(
        with_sums.drop("text").withColumn("row", monotonically_increasing_id())
    ).frame
    rare_sums = (
        common_sums.select("row", inline("rare"))
        .join(weights.filter(~is_common), "key")
        .groupBy("row")
        .agg(
            *(
                F.sum(col("repeats") * col(name)).alias(f"rare_{name}")
                for name in weight_cols
            )
        )
    )
    totals = [
        (col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in weight_cols
    ]
    passthrough_cols = docs.drop("text").columns
    return common_sums.join(rare_sums, "row", "left").select(
        *passthrough_cols, "length", *totals
    )


def _broadcast_frequency_threshold(weights: DataFrame) -> int:
    """Return the smallest power-of-two frequency cutoff that keeps within the broadcast limit."""
    frequency_bits = length(F.bin("frequency"))
    remaining_capacity = BROADCAST_TOKENS.of(weights)
    for bit_length, n_tokens in sorted(
        weights.groupBy(frequency_bits).count().collect(), reverse=True
    ):
        remaining_capacity -= n_tokens
        if remaining_capacity < 0:
            return 2**bit_length
    return 1


def _sum_broadcast_weights(
    tokenize: Tokenizer, shared: Broadcast, texts: pa.Array
) -> dict:
    tokens = tokenize(texts)
    weights = dict(shared.value)
    keys = weights.pop("key")
    key_indices = np.searchsorted(keys, tokens.keys)
    is_common = key_indices < len(keys)
    is_common[is_common] = keys[key_indices[is_common]] == tokens.keys[is_common]

    pairs, counts = np.unique(tokens.owners << 32 | tokens.codes, return_counts=True)
    text_indices = pairs >> 32
    codes = pairs & 0xFFFFFFFF
    matched = is_common[codes]
    sums = {
        name: np.bincount(
            text_indices[matched],
            counts[matched] * values[key_indices[codes[matched]]],
            len(texts),
        )
        for name, values in weights.items()
    }
    rare_tokens = pa.StructArray.from_arrays(
        [tokens.keys[codes[~matched]], counts[~matched]], ["key", "repeats"]
    )
    rare_counts = np.bincount(text_indices[~matched], minlength=len(texts))
    return {
        "length": tokens.counts,
        **sums,
        "rare": to_list_array(rare_tokens, rare_counts),
    }
