"""Counts greedy longest-match WordPiece tokens in linear time, without materialising them.

The automaton is LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), with each
list of popped tokens replaced by its length.
"""

import json
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from rankdrift.llm.frames import Texts, map_texts, with_struct_fields
from rankdrift.llm.pieces import SPACE_MARKER, NORMAL, PieceModel
from rankdrift.llm.words import WordCache, sizes_to_offsets

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# As in BERT, a word is a single punctuation character (including ASCII symbols) or a run of other
# non-whitespace characters.
WORD_PATTERN = r"[\p{P}!-/:-@\[-`{-~]|[^\s\p{P}!-/:-@\[-`{-~]+"

_START, _CONTINUE, _NOWHERE = 0, 1, -1
_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class Vocabulary:
    """A WordPiece vocabulary, split into word-initial and continuation pieces."""

    beginnings: frozenset[str]
    continuations: frozenset[str]

    @classmethod
    def of_tokens(cls, tokens: Iterable[str], prefix: str = "##") -> "Vocabulary":
        """Build from the lines of a ``vocab.txt``, where continuations start with ``prefix``."""
        tokens = frozenset(tokens)
        prefixed = {token for token in tokens if token.startswith(prefix)}
        return cls(
            tokens - prefixed,
            frozenset(token.removeprefix(prefix) for token in prefixed),
        )

    @classmethod
    def of_tokenizer_json(cls, content: bytes) -> "Vocabulary":
        """Build from the ``tokenizer.json`` of a WordPiece tokenizer."""
        model = json.loads(content)["model"]
        if model.get("type", "WordPiece") != "WordPiece":
            raise ValueError(
                f"A {model['type']} tokenizer has no word-piece vocabulary."
            )
        return cls.of_tokens(model["vocab"], model["continuing_subword_prefix"])

    @classmethod
    def of_piece_model(cls, model: PieceModel) -> "Vocabulary":
        """Build from a SentencePiece model.

        Single characters and pieces with a leading space marker can start a word.
        """
        pieces = {model.pieces[piece_id] for piece_id in model.ids_of(NORMAL)}
        initial_pieces = {
            p.lstrip(SPACE_MARKER)
            for p in pieces
            if p.startswith(SPACE_MARKER) or len(p) == 1
        }
        return cls(
            frozenset(initial_pieces),
            frozenset(p for p in pieces if SPACE_MARKER not in p),
        )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, lower_case: bool = False
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full ``text``.

    Words are tokenised left to right by greedy longest match, with no length limit. If no piece
    matches at some position, the whole word counts as one unknown token. A null text has null
    counts, and an empty or blank text has zero counts. Rows are processed independently, so
    duplicates are preserved and document ids are not read.
    """
    automaton = WordPieceTrie(vocabulary)

    def init_task():
        cache = WordCache(automaton.count_runs)

        def count_chunk(texts: Texts) -> pa.Array:
            normalised = [
                text and (text.lower() if lower_case else text) for text in texts
            ]
            runs = pc.ascii_split_whitespace(pa.array(normalised, pa.string()))
            counts = cache(runs.values)
            offsets = runs.offsets.to_numpy()
            totals = [
                np.diff(sizes_to_offsets(counts.field(name).to_numpy())[offsets])
                for name in COUNT_COLUMNS
            ]
            return pa.StructArray.from_arrays(
                totals, COUNT_COLUMNS, mask=runs.is_null()
            )

        return count_chunk

    result_schema = ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
    return with_struct_fields(docs, map_texts(init_task, result_schema, _CHUNK_BYTES))


class WordPieceTrie:
    """Tries of word-initial and continuation pieces, connected by failure links.

    When no edge matches, greedy matching would emit ``popped[node]`` pieces from the characters
    read so far, and the remaining suffix leads to ``failure[node]``. No character is read twice.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_START, piece) for piece in vocabulary.beginnings
        }
        terminal_nodes |= {
            self._insert(_CONTINUE, piece) for piece in vocabulary.continuations
        }
        self.failure, self.popped = [_NOWHERE] * len(self.edges), [0] * len(self.edges)
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for char, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _CONTINUE, 1
                    continue
                fallback = self.failure[parent]
                popped = self.popped[parent]
                while fallback != _NOWHERE and char not in self.edges[fallback]:
                    fallback, popped = (
                        self.failure[fallback],
                        popped + self.popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self.failure[node], self.popped[node] = (
                        self.edges[fallback][char],
                        popped,
                    )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenise it."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, n_pieces = _START, 0
        for char in word:
            while char not in edges[node]:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][char]
        while node > _CONTINUE:
            node, n_pieces = failure[node], n_pieces + popped[node]
        return n_pieces if node == _CONTINUE else 0

    def count_runs(self, runs: list[str]) -> pa.Array:
        """Compute the ``COUNT_COLUMNS`` for each whitespace-delimited run of characters."""
        words = list(map(regex.compile(WORD_PATTERN).findall, runs))
        offsets = sizes_to_offsets(list(map(len, words)))
        piece_counts = np.array(
            [self.count(word) for run in words for word in run], np.int64
        )
        per_word = (
            np.ones_like(piece_counts),
            np.maximum(piece_counts, 1),
            piece_counts == 0,
        )
        totals = [np.diff(sizes_to_offsets(values)[offsets]) for values in per_word]
        return pa.StructArray.from_arrays(totals, COUNT_COLUMNS)

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self.edges[node]:
                self.edges[node][char] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][char]
        return node
