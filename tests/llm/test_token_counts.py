"""Tests for WordPiece token counts against naive greedy matching and Hugging Face tokenizers."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from rankdrift.llm import queries
from rankdrift.llm.token_counts import (
    COUNT_COLUMNS,
    WordPieceTrie,
    Vocabulary,
    count_tokens,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    collect_sorted_dicts,
    with_colliding_columns,
)

SMALL_VOCABULARY = Vocabulary.of_tokens(
    ["a", "abcdx", "##a", "##b", "##c", "##cdy", "##dz", ","]
)
PIECES = st.frozensets(st.text("abc", min_size=1, max_size=4), max_size=14)


def count_tokens_greedily(word: str, vocabulary: Vocabulary) -> int:
    count, candidates = 0, vocabulary.beginnings
    while word:
        if not (
            length := max((len(p) for p in candidates if word.startswith(p)), default=0)
        ):
            return 0
        word, count, candidates = word[length:], count + 1, vocabulary.continuations
    return count


@settings(deadline=None, database=None, max_examples=400)
@given(PIECES, PIECES, st.booleans(), st.lists(st.text("abc", min_size=1, max_size=10)))
def test_trie_counts_match_greedy_reference(
    initial_pieces, continuations, include_alphabet, words
):
    alphabet = frozenset("abc" if include_alphabet else "")
    vocabulary = Vocabulary(initial_pieces | alphabet, continuations | alphabet)
    counts = list(map(WordPieceTrie(vocabulary).count, words))
    assert counts == [count_tokens_greedily(word, vocabulary) for word in words]


def test_document_token_counts_match_reference_tokenizer(
    spark, corpus_dir, sample_texts, piece_model
):
    vocabulary = Vocabulary.of_piece_model(piece_model)
    initial_pieces = {
        piece for piece in vocabulary.beginnings if not piece.startswith("##")
    }
    tokens = {
        "[UNK]",
        *initial_pieces,
        *(f"##{piece}" for piece in vocabulary.continuations),
    }
    ids = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(
        models.WordPiece(ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    expected = [
        (len(set(encoding.word_ids)), len(encoding.ids), encoding.tokens.count("[UNK]"))
        for encoding in tokenizer.encode_batch(sample_texts)
    ]
    rows = collect_sorted_dicts(queries.word_piece_counts(spark, corpus_dir))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == expected


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    cases = {
        None: (None, None, None),
        "": (0, 0, 0),
        " \n\u00a0": (0, 0, 0),
        "ABCDZ,abcdx\u2003abcd é": (5, 8, 2),
        "a" * 200_000: (1, 200_000, 0),
        "ab " * 2_000_000: (2_000_000, 4_000_000, 0),
    }
    docs = with_colliding_columns(documents(spark, cases), "N_TOKENS")
    rows = collect_sorted_dicts(
        count_tokens(docs.union(docs), SMALL_VOCABULARY, lower_case=True)
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows[::2]] == list(
        cases.values()
    )
    assert rows[::2] == rows[1::2] and "N_TOKENS" not in rows[0]
    assert_colliding_columns_preserved(rows)
    assert count_tokens(documents(spark, []), SMALL_VOCABULARY).count() == 0


def test_tokenizer_json_requires_wordpiece_model():
    model = {
        "type": "WordPiece",
        "vocab": {"a": 0, "@b": 1},
        "continuing_subword_prefix": "@",
    }
    assert Vocabulary.of_tokenizer_json(json.dumps({"model": model})) == Vocabulary(
        {"a"}, {"b"}
    )
    with pytest.raises(ValueError, match="BPE"):
        Vocabulary.of_tokenizer_json(json.dumps({"model": model | {"type": "BPE"}}))
