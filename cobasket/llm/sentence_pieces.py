"""SentencePiece encoding and decoding, using a Viterbi search that reuses shared word prefixes.

Each batch of texts is deduplicated into distinct pre-tokens (words with their boundary marker).
These are sorted and segmented once each in trie order, and their ids are mapped back to the texts.
There is no shuffle: sending every word to a global trie and back would cost far more than
segmenting it again in each batch.
"""

from __future__ import annotations

from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cobasket.llm.batches import with_kernel_columns
from cobasket.llm.documents import sanitized_text
from cobasket.llm.piece_model import PieceModel, load_model, broadcast_model
from cobasket.llm.tokens import to_list_array

# Larger blocks allow more reuse of words and prefixes across texts.
_TRIE_BLOCK_SIZE = 8 * 2**20


def encode(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Encode each text with SentencePiece, adding ``ids`` and ``n_tokens`` (no BOS or EOS).

    A null or empty text has no ids, and a literal ``<s>`` is treated as ordinary text. ``verify``
    decodes the ids in the same pass and adds ``round_trip``, which is false where the model's
    normalisation is lossy, e.g. for a literal U+2581. Rows are encoded independently, so duplicates
    are preserved.
    """
    kernel = partial(_encode, broadcast_model(docs.sparkSession, model_path), verify)
    schema = "ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_kernel_columns(
        docs, kernel, schema, sanitized_text(), block_size=_TRIE_BLOCK_SIZE
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the ``ids`` column into a new ``decoded`` text column.

    A null or empty list decodes to an empty string, and control ids are skipped. Null and
    out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    model_broadcast = broadcast_model(encoded.sparkSession, model_path)

    def decode_batch(ids: pa.Array) -> dict:
        return {"decoded": _decode(load_model(model_broadcast.value), ids)}

    return with_kernel_columns(
        encoded, decode_batch, "decoded string", col("ids").cast("array<long>")
    )


def _encode(shared: Broadcast, verify: bool, texts: pa.Array) -> dict:
    model = load_model(shared.value)
    words = model.marked_words(texts)
    sort_order = pc.sort_indices(words.vocabulary).to_numpy()
    flat_ids, lengths = array("i"), array("i")
    for word_ids in model.split(
        words.vocabulary.take(sort_order).to_numpy(zero_copy_only=False)
    ):
        flat_ids.extend(word_ids)
        lengths.append(len(word_ids))

    word_ranks = np.argsort(sort_order)[words.codes]
    n_tokens = words.totals(np.asarray(lengths)[word_ranks])
    ids = to_list_array(
        to_list_array(np.asarray(flat_ids), lengths).take(word_ranks).flatten(),
        n_tokens,
    )
    verification = (
        {"round_trip": pc.equal(_decode(model, ids), texts)} if verify else {}
    )
    return {"ids": ids, "n_tokens": n_tokens, **verification}


def _decode(model: PieceModel, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown_id
    )
    surfaces = to_list_array(
        model.surfaces.take(valid_ids), ids.value_lengths().fill_null(0).to_numpy()
    )
    dummy_prefix = " " if model.adds_space else ""
    texts = (
        text.decode(errors="replace")
        for text in pc.binary_join(surfaces, b"").to_pylist()
    )
    return pa.array([text.removeprefix(dummy_prefix) for text in texts], pa.string())
