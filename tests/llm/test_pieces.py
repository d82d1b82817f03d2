"""Tests for encoding parity with the SentencePiece library and round-trip decoding."""

from dataclasses import replace
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rankdrift.llm import pieces, queries
from tests.feeds import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    collect_sorted_dicts,
    with_colliding_columns,
)


def with_model_type(model: pieces.PieceModel, model_type: int) -> bytes:
    """Return the serialized model with a second trainer spec that overrides only the model type."""
    return model.content + bytes([0x12, 2, 0x18, model_type])


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_proto=piece_model.content)


@pytest.fixture(scope="module")
def coders(piece_model):
    return pieces.Encoder(piece_model), pieces.Decoder(piece_model)


def test_document_token_ids_match_sentencepiece(
    spark, corpus_dir, sample_texts, library
):
    rows = collect_sorted_dicts(queries.encoded_documents(spark, corpus_dir))
    assert [row["token_ids"] for row in rows] == library.encode(sample_texts)
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text() | st.text(" \n.-=aeinst", max_size=60), min_size=1, max_size=5)
)
def test_arbitrary_text_matches_sentencepiece_and_round_trips(coders, library, texts):
    encoder, decoder = coders
    ids = encoder.encode(texts)
    assert ids.to_pylist() == library.encode(texts)
    assert decoder.decode(ids).to_pylist() == [
        text.replace(pieces.SPACE_MARKER, " ") for text in texts
    ]


def test_unigram_path_scores_match_sentencepiece(piece_model, sample_texts):
    model = pieces.PieceModel.parse(with_model_type(piece_model, pieces.UNIGRAM))
    texts = [" ".join(text.split()) for text in sample_texts[:40]]
    unigram_ids = pieces.Encoder(model).encode(texts).to_pylist()
    # SentencePiece's 1-best search loses precision on this vocabulary; its lattice search doesn't.
    encode_nbest = partial(
        SentencePieceProcessor(model_proto=model.content).nbest_encode, nbest_size=2
    )
    for text, ids in zip(texts, unigram_ids):
        expected = sum(
            model.scores[token_id]
            for word in text.split()
            for token_id in encode_nbest(word)[0]
        )
        assert sum(model.scores[token_id] for token_id in ids) == expected
    assert unigram_ids != pieces.Encoder(piece_model).encode(texts).to_pylist()


def test_each_trie_node_is_computed_once(piece_model, monkeypatch):
    visited = []
    merge_column = pieces.Encoder._merge_column

    def merge_column_spy(self, word, min_start, end, path):
        visited.append(word[:end])
        return merge_column(self, word, min_start, end, path)

    monkeypatch.setattr(pieces.Encoder, "_merge_column", merge_column_spy)
    words = ["tokens", "to", "tokenizer", "token", "toll", "to"]
    pieces.Encoder(piece_model).encode([" ".join(words)])
    assert visited == sorted(
        {pieces.SPACE_MARKER + w[:end] for w in words for end in range(len(w) + 1)}
    )


def test_consecutive_unknown_characters_merge_without_byte_fallback(piece_model):
    kinds = [
        pieces.CONTROL if kind == pieces.BYTE else kind for kind in piece_model.kinds
    ]
    (ids,) = (
        pieces.Encoder(replace(piece_model, kinds=kinds)).encode(["a\n\nb"]).to_pylist()
    )
    assert [piece_model.pieces[token_id] for token_id in ids] == [
        f"{pieces.SPACE_MARKER}a",
        "<unk>",
        "b",
    ]


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark, piece_model, library):
    texts = [*EDGE_CASE_TEXTS, "ab" * 30_000, " " * 5_000, "many words " * 500_000]
    docs = with_colliding_columns(documents(spark, texts), "token_ids", "decoded")
    rows = collect_sorted_dicts(pieces.encode_and_verify(docs.union(docs), piece_model))
    expected = [None if text is None else library.encode(text) for text in texts]
    assert (
        rows[::2] == rows[1::2] and [row["token_ids"] for row in rows[::2]] == expected
    )
    assert all(row["round_trip"] and row["decoded"] == "mine" for row in rows)
    assert_colliding_columns_preserved(rows)
    assert pieces.encode_and_verify(documents(spark, []), piece_model).count() == 0


def test_token_ids_decode_to_original_texts(spark, piece_model):
    texts = [*EDGE_CASE_TEXTS, *["many words " * 300_000] * 4]
    encoded_df = pieces.encode(documents(spark, texts).coalesce(1), piece_model).drop(
        "text"
    )
    assert [
        row["decoded"]
        for row in collect_sorted_dicts(pieces.decode(encoded_df, piece_model))
    ] == texts


def test_invalid_token_ids_decode_to_placeholders(spark, piece_model, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, -5, 10**6],
        [lead_byte_id],
    ]
    df = make_df(spark, enumerate(id_lists), "doc_id INT, token_ids ARRAY<INT>")
    decoded = [
        row["decoded"] for row in collect_sorted_dicts(pieces.decode(df, piece_model))
    ]
    assert decoded == [None, "", "word", "word" + 3 * pieces.UNKNOWN_SURFACE, "\ufffd"]


def test_rejects_unsupported_model_type(piece_model):
    with pytest.raises(ValueError, match="unigram and BPE"):
        pieces.PieceModel.parse(with_model_type(piece_model, 4))
