"""Test encoding, decoding and token counting against the SentencePiece library."""

import os
import random
import struct
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cobasket.llm.piece_model import DEFAULT_MODEL, PieceModel, load_model
from cobasket.llm.sentence_pieces import decode, encode
from cobasket.llm.token_counts import count_tokens
from cobasket.llm.weights import BROADCAST_TOKENS
from tests.llm.corpus import make_documents, edge_case_rows
from tests.support import frames
from tests.support.frames import frame, rows


@pytest.fixture(scope="module")
def serialized():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(serialized):
    return SentencePieceProcessor(model_proto=serialized)


def build_unigram_model(scores):
    """Serialize a synthetic unigram model with the given piece scores in protobuf wire format."""

    def serialize_piece(piece, score, piece_type):
        piece_bytes = piece.encode()
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*entry, 1) for entry in scores.items()
    )


def encode_text(model, text):
    words = model.marked_words(pa.array([text]))
    vocabulary = sorted(words.vocabulary.to_pylist())
    ids_by_word = dict(zip(vocabulary, model.split(vocabulary), strict=True))
    return [
        token_id
        for word in words.vocabulary.take(words.codes).to_pylist()
        for token_id in ids_by_word[word]
    ]


@settings(deadline=None, max_examples=300)
@given(text=st.text("aeinrst  ▁\r\n=-.*é𝔘", max_size=60) | st.text(max_size=20))
def test_bpe_segmentation_matches_library(serialized, library, text):
    assert encode_text(load_model(serialized), text) == library.encode(text)


def test_bpe_tie_breaking_on_repeated_characters_matches_library(serialized, library):
    for text in (
        character * length + "a" for character in " =-a" for length in range(50)
    ):
        assert encode_text(load_model(serialized), text) == library.encode(text)


def test_finds_most_likely_unigram_segmentation():
    rng = random.Random(0)
    stems = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    pieces = ["▁", *stems, *(f"▁{stem}" for stem in stems[:12])]
    serialized = build_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    model = PieceModel(serialized)
    library = SentencePieceProcessor(model_proto=serialized)
    for _ in range(200):
        text = "".join(rng.choices("aabbcc x", k=20))
        actual = encode_text(model, text)
        expected = library.encode(text)
        # Permutations of the same pieces have equal scores, so float rounding breaks the tie.
        assert (sorted(actual), library.decode(actual)) == (
            sorted(expected),
            library.decode(expected),
        )


def test_shared_prefix_is_scored_once(serialized):
    scored_substrings = []

    class SpyWord(str):
        def __getitem__(self, key):
            scored_substrings.append(super().__getitem__(key))
            return scored_substrings[-1]

    list(
        load_model(serialized).split(map(SpyWord, ["▁inter", "▁interest", "▁internal"]))
    )
    assert scored_substrings == ["▁inter", "est", "nal"]


def test_rejects_pieces_spanning_multiple_words():
    with pytest.raises(ValueError, match="span several words"):
        PieceModel(build_unigram_model({"▁": -1.5, "a": -1.5, "a▁a": -1.5}))


def test_token_ids_match_library_and_round_trip(spark, library):
    result_df = decode(encode(make_documents(spark, edge_case_rows()), verify=True))
    assert rows(
        result_df, "doc_id", "ids", "n_tokens", "round_trip", "decoded", "key"
    ) == Counter(
        (doc_id, tuple(ids), len(ids), True, text or "", "extra")
        for doc_id, text in edge_case_rows()
        for ids in [library.encode(text or "")]
    )


def test_literal_word_boundary_marker_fails_round_trip(spark):
    assert not encode(make_documents(spark, [(1, "a▁b")]), verify=True).first()[
        "round_trip"
    ]


def test_decodes_edge_case_token_ids(spark, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, 10**6],
        [invalid_byte_id],
    ]
    decoded = rows(decode(frame(spark, zip(id_lists), "ids array<int>")), "decoded")
    assert decoded == Counter(zip(["", "", "word", "word ⁇  ⁇ ", "\ufffd"]))


@pytest.mark.parametrize("broadcast_tokens", [1, 300, BROADCAST_TOKENS.default])
def test_token_counts_match_library_across_broadcast_limits(
    spark, library, broadcast_tokens
):
    with frames.settings(spark, {BROADCAST_TOKENS.setting: broadcast_tokens}):
        counts_df = count_tokens(make_documents(spark, edge_case_rows()))
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in edge_case_rows()
    )
