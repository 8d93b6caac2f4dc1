"""Test that shared-prefix Viterbi encoding matches the SentencePiece library and round-trips."""

import struct
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    read_table_rows,
    table,
)
from tickmart.llm import queries
from tickmart.llm.piece_lattice import Lattice, Vocabulary
from tickmart.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tickmart.llm.token_ids import tokenizer_path

MODEL = PieceModel.load(tokenizer_path(queries.PIECE_MODEL))
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL.file_content)
LATTICE = Lattice(MODEL.vocabulary)
SCORES = {
    "a": -2.0,
    "b": -3.1,
    "ab": -4.3,
    "ba": -4.7,
    "aab": -5.9,
    "bab": -9.0,
    " ": -1.5,
}


def write_unigram_model(path):
    """Write a protobuf model with ``<unk>`` and the pieces in ``SCORES``, and return its path."""

    def serialise_piece(text, score, piece_type):
        encoded = text.replace(" ", "▁").encode()
        payload = (
            bytes([0x0A, len(encoded)])
            + encoded
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(payload)]) + payload

    normal_pieces = (serialise_piece(text, score, 1) for text, score in SCORES.items())
    path.write_bytes(serialise_piece("<unk>", 0, 2) + b"".join(normal_pieces))
    return str(path)


def segment_words(lattice, words):
    ids, offsets = lattice.segment(words)
    return [ids[start:stop] for start, stop in pairwise(offsets)]


def best_score(word):
    candidate_scores = [
        score + best_score(word[len(p) :])
        for p, score in SCORES.items()
        if word.startswith(p)
    ]
    return max(candidate_scores, default=0.0)


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=9)).map(sorted))
def test_unigram_segmentation_is_optimal(words):
    pieces = list(SCORES)
    vocabulary = Vocabulary(
        {p: piece_id for piece_id, p in enumerate(pieces)}, SCORES, {}, -1, False
    )
    for word, ids in zip(words, segment_words(Lattice(vocabulary), words)):
        assert "".join(pieces[piece_id] for piece_id in ids) == word
        assert sum(SCORES[pieces[piece_id]] for piece_id in ids) == pytest.approx(
            best_score(word)
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("theranig =-.é\n🙃", min_size=1, max_size=24)).map(sorted))
def test_bpe_segmentation_matches_sentencepiece(words):
    assert segment_words(LATTICE, [" " + word for word in words]) == [
        REFERENCE_PROCESSOR.encode(w) for w in words
    ]


def test_shared_prefix_is_scored_once():
    lattice = Lattice(MODEL.vocabulary)
    lattice.segment([" inter", " internal", " internet", " interval"])
    assert lattice.nodes_visited == len(" inter" + "nal" + "et" + "val")


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        " " * 50,
        "=" * 5000,
        "<s> <0x41> <unk>",
        generate_text("long", 40_000),
    ]
    docs_df = table(spark, f"{TEXT_SCHEMA}, piece_ids string", enumerate(texts))
    decoded = decode_pieces(encode_pieces(docs_df, MODEL).drop("text"), MODEL).collect()
    assert [row.piece_ids for row in decoded] == [
        REFERENCE_PROCESSOR.encode(text or "") for text in texts
    ]
    assert [row.text for row in decoded] == [text or "" for text in texts]
    assert all(row.round_trip and row.n_pieces == len(row.piece_ids) for row in decoded)


def test_unigram_model_matches_sentencepiece_and_flags_lossy_encoding(spark, tmp_path):
    path = write_unigram_model(tmp_path / "unigram.model")
    texts = ["aabab baba", "ab  ba", "axyb", "a▁b"]
    rows = encode_pieces(
        table(spark, TEXT_SCHEMA, enumerate(texts)), PieceModel.load(path)
    ).collect()
    assert [row.piece_ids for row in rows] == SentencePieceProcessor(path).encode(texts)
    assert [row.round_trip for row in rows] == [True, False, False, False]


def test_decode_handles_null_special_and_invalid_ids(spark):
    hello_ids = REFERENCE_PROCESSOR.encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [None],
        [-1],
        [10**6],
        [REFERENCE_PROCESSOR.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_pieces(
        table(spark, "piece_ids array<int>", [(ids,) for ids in id_lists]), MODEL
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "Hello",
        *[" ⁇ "] * 3,
        "�",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(encode_pieces(table(spark, TEXT_SCHEMA), MODEL), MODEL).collect()
        == []
    )


def test_query_matches_sentencepiece(spark, tiny_folder):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_folder, "documents")
    }
    rows = queries.sentence_pieces(spark, tiny_folder).collect()
    assert {row.doc_id: row.piece_ids for row in rows if row.round_trip} == {
        doc_id: REFERENCE_PROCESSOR.encode(text) for doc_id, text in texts.items()
    }
