"""Detect licence notices with an exact set-similarity join, using only DataFrame operations.

A text block matches a template if it contains a given fraction of the template's distinct tokens
(word shingles). Tokens are globally ordered by ascending corpus frequency, and three lossless
filters select the candidate pairs to verify (Xiao et al., 2008):

- Length: the block has enough template tokens to reach the required overlap.
- Prefix: the block and template share a token in their prefixes (their rarest tokens).
- Position: from that token onwards, both have enough tokens left to reach the required overlap.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from cobasket.llm.documents import row_key, min_count_for_share, store, sanitized_text
from cobasket.llm.license_notices import PHRASES, standard_notices
from cobasket.plans.limits import MAX_BROADCAST_BYTES
from cobasket.validation import require_at_least, require_fraction

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Blocks are paragraphs, delimited by lines that are blank or contain only comment markers.
_BLOCK_END = r"\n[ \t\r#*/;%-]*\n"

# Per-row overhead in a broadcast hash table, excluding the token's own bytes.
_ROW_BYTES = 96


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = 0.85,
    token_words: int = 2,
) -> DataFrame:
    """Return one row per document with the licences detected by phrase and template matching.

    Words are ASCII-lowercased runs of letters, digits and non-ASCII characters. ``n_base`` counts
    the occurrences of ``phrases``, ``first_word`` and ``last_word`` are the word positions of the
    first and last occurrence, and ``base_labels`` are the matched phrases' labels. ``notices``
    lists each ``(block, label, containment)`` matching ``templates``, a DataFrame of ``label`` and
    ``text``. ``labels`` is the sorted union of both label sets. ``score`` is the max containment.

    The threshold is inclusive. Null or empty text has no words, null positions and a score of 0.
    Templates with a null label or fewer than ``token_words`` words never match. Rows with null or
    duplicate ids are scanned independently, and other columns are ignored.
    """
    require_fraction(containment=containment)
    require_at_least(1, token_words=token_words)
    if templates is None:
        templates = standard_notices(docs.sparkSession)
    notice = struct("block", "label", "containment")
    notices = (
        _match_templates(docs, templates, containment, token_words)
        .groupBy("row_key")
        .agg(sort_array(collect_set(notice)).alias("notices"))
    )
    words, matches = col("words"), col("places")
    empty_matches = array().cast("array<struct<place long, label string>>")
    match_cols = [
        _find_phrase_positions(words, phrase.split(), label)
        for phrase, label in phrases.items()
    ]
    return (
        docs.select(row_key(), _words(sanitized_text()).alias("words"))
        .select(
            "row_key",
            F.size(words).alias("size"),
            concat(empty_matches, *match_cols).alias("places"),
        )
        .join(notices, "row_key", "left")
        .withColumn("notices", coalesce("notices", array()))
        .select(
            "row_key.doc_id",
            col("size").cast("long").alias("n_words"),
            F.size(matches).cast("long").alias("n_base"),
            array_min(matches["place"]).alias("first_word"),
            array_max(matches["place"]).alias("last_word"),
            sort_array(array_distinct(matches["label"])).alias("base_labels"),
            sort_array(array_union(matches["label"], "notices.label")).alias("labels"),
            coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
            "notices",
        )
    )


def _words(text: Column) -> Column:
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _find_phrase_positions(words: Column, phrase: list[str], label: str) -> Column:
    """Return ``(place, label)`` for each start position of ``phrase``.

    Texts missing any of the phrase's words are skipped.
    """

    def match_at_position(_: Column, position: Column) -> Column:
        conditions = [
            get(words, position + offset) == word for offset, word in enumerate(phrase)
        ]
        match_struct = struct(
            position.cast("long").alias("place"), lit(label).alias("label")
        )
        return when(reduce(operator.and_, conditions), match_struct)

    has_all_words = reduce(
        operator.and_, [array_contains(words, word) for word in phrase]
    )
    matches = array_compact(transform(words, match_at_position))
    return when(has_all_words, matches).otherwise(array())


def _explode_tokens(rows: DataFrame, width: int) -> DataFrame:
    """Explode ``text`` into one row per ``token`` of ``width`` words, keeping duplicates."""
    other_cols = rows.drop("text").columns
    words = col("words")
    n_tokens = greatest(F.size(words) - width + 1, lit(0))
    word_cols = [f"word_{offset}" for offset in range(width)]
    shifted = [
        F.slice(words, offset + 1, n_tokens).alias(name)
        for offset, name in enumerate(word_cols)
    ]
    return (
        rows.select(*other_cols, _words(col("text")).alias("words"))
        .select(*other_cols, inline(arrays_zip(*shifted)))
        .select(*other_cols, concat_ws(" ", *word_cols).alias("token"))
    )


def _match_templates(
    docs: DataFrame, templates: DataFrame, containment: float, token_words: int
) -> DataFrame:
    """Return ``(row_key, block, label, containment)`` for the best match per block and label."""
    labelled_templates = templates.filter("label IS NOT NULL").select(
        col("label").cast("string"),
        xxhash64("label", "text").alias("template"),
        sanitized_text().alias("text"),
    )
    estimated_bytes = F.sum(octet_length("token") + octet_length("label") + _ROW_BYTES)
    template_tokens = store(
        _explode_tokens(labelled_templates, token_words).distinct(),
        size=estimated_bytes,
    )
    can_broadcast = (template_tokens.metrics["size"] or 0) <= MAX_BROADCAST_BYTES.of(
        docs
    )
    maybe_broadcast: Callable[[DataFrame], DataFrame] = (
        broadcast if can_broadcast else lambda df: df
    )

    # Tokens absent from every template cannot add to an overlap, so drop them before the shuffle.
    paragraphs = docs.select(row_key(), "text").select(
        "row_key",
        posexplode(split(sanitized_text(), _BLOCK_END)).alias("block", "text"),
    )
    vocabulary = template_tokens.frame.select("token").distinct()
    block_tokens = _explode_tokens(paragraphs, token_words).join(
        maybe_broadcast(vocabulary), "token", "left_semi"
    )
    block_tokens = store(block_tokens.distinct()).frame
    frequencies = store(
        block_tokens.groupBy("token").agg(count("*").alias("frequency"))
    ).frame

    def collect_sorted_tokens(df: DataFrame, *keys: str) -> DataFrame:
        sort_key = struct(zeroifnull("frequency").alias("frequency"), "token")
        sorted_tokens = sort_array(collect_list(sort_key))["token"].alias("tokens")
        return (
            df.join(maybe_broadcast(frequencies), "token", "left")
            .groupBy(*keys)
            .agg(sorted_tokens)
        )

    required_overlap = min_count_for_share(F.size("tokens"), containment)
    template_sets = store(
        collect_sorted_tokens(template_tokens.frame, "template", "label").withColumn(
            "required", required_overlap
        ),
        least=F.min("required"),
    )
    min_overlap = template_sets.metrics["least"] or 1
    block_sets = store(
        collect_sorted_tokens(block_tokens, "row_key", "block").filter(
            F.size("tokens") >= min_overlap
        )
    ).frame
    candidates = (
        _prefix_tokens(block_sets, lit(min_overlap))
        .join(
            maybe_broadcast(
                _prefix_tokens(template_sets.frame, col("required")).drop(
                    "size", "position"
                )
            ),
            "token",
        )
        .filter("size >= required AND size - position >= required")
        .select("row_key", "block", "template")
        .distinct()
    )
    return (
        candidates.join(block_sets, ["row_key", "block"])
        .join(
            maybe_broadcast(
                template_sets.frame.withColumnRenamed("tokens", "expected")
            ),
            "template",
        )
        .withColumn("overlap", F.size(array_intersect("tokens", "expected")))
        .filter("overlap >= required")
        .groupBy("row_key", "block", "label")
        .agg(F.max(col("overlap") / F.size("expected")).alias("containment"))
    )


def _prefix_tokens(token_sets: DataFrame, required: Column) -> DataFrame:
    """Explode each set's first ``size - required + 1`` tokens into ``(size, position, token)``."""
    size = F.size("tokens")
    prefix = F.slice("tokens", 1, (size - required + 1).cast("int"))
    other_cols = token_sets.drop("tokens").columns
    return token_sets.select(
        *other_cols, size.alias("size"), posexplode(prefix).alias("position", "token")
    )
