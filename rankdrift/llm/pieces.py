"""SentencePiece encoding, using shared-prefix Viterbi, and decoding.

Texts are pre-tokenised into words at space markers; no piece crosses a word boundary. Each task
sorts its uncached words, which is equivalent to a depth-first traversal of their trie: a word
reuses the previous word's Viterbi columns for their common prefix and computes only the rest.

For a unigram model, the best path has the highest sum of piece scores. A BPE model's scores are
merge priorities, so the *transitions* are scored instead: a piece may follow another only if
applying BPE to their concatenation yields exactly those two pieces. Exactly one path to each node
has no invalid transition, and it is the BPE segmentation (Berglund and van der Merwe, 2023). Both
model types therefore produce the same ids as the SentencePiece library, which is used only to
normalise text.
"""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from rankdrift.llm.frames import Texts, map_texts, with_struct_fields
from rankdrift.llm.words import WordCache, sizes_to_offsets

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "
UNKNOWN_PENALTY = 10.0

# Enum values for piece types and model types in the SentencePiece model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

_CHUNK_TOKENS = 2**20


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model: the text, score and type of each piece, indexed by id."""

    content: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE ``.model`` file, rejecting other types and user-defined pieces."""
        fields = list(_iter_proto_fields(content))
        entries = [
            dict(_iter_proto_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        model_type = dict(_iter_proto_fields(dict(fields).get(2, b""))).get(3, UNIGRAM)
        pieces = [entry[1].decode() for entry in entries]
        kinds = [entry.get(3, NORMAL) for entry in entries]
        if model_type not in (UNIGRAM, BPE) or set(kinds) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined pieces will do."
            )
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError("The model has pieces that reach across words.")
        scores = [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        return cls(content, pieces, scores, kinds, merges=model_type == BPE)

    def ids_of(self, kind: int) -> list[int]:
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, the piece ids of each full ``text``, without BOS or EOS tokens.

    A null text returns null and an empty text an empty array. Out-of-vocabulary characters fall
    back to byte pieces, or to the unknown piece if the model has none. Ties between paths are
    broken by the longer final piece. Rows are encoded independently, so duplicates are preserved
    and document ids are not read.
    """
    ids = map_texts(lambda: Encoder(model).encode, "ARRAY<INT>")
    return docs.withColumn("token_ids", ids)


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` as in :func:`encode`, ``n_tokens`` and a ``round_trip`` success flag.

    Encoding and decoding run in the same UDF, so the ids cross the JVM/Python boundary only once.
    A null text has null ids and a null count, and counts as a successful round trip.
    """

    def init_task():
        encoder, decoder = Encoder(model), Decoder(model)

        def encode_and_verify_chunk(texts: Texts) -> pa.Array:
            ids = encoder.encode(texts)
            round_trip = [
                a == b for a, b in zip(texts, decoder.decode(ids).to_pylist())
            ]
            columns = [ids, ids.value_lengths().cast("int64"), round_trip]
            return pa.StructArray.from_arrays(
                columns, ["token_ids", "n_tokens", "round_trip"]
            )

        return encode_and_verify_chunk

    result_schema = "token_ids ARRAY<INT>, n_tokens BIGINT, round_trip BOOLEAN"
    return with_struct_fields(docs, map_texts(init_task, result_schema))


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text decoded from each row's ``token_ids``.

    A null array returns null. Control pieces are dropped, null and out-of-range ids decode as the
    unknown piece, and invalid UTF-8 sequences become replacement characters. For a model with byte
    fallback and no normalisation, this is the inverse of :func:`encode`, except that a literal
    space marker (U+2581) in the original text decodes to a space.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for batch in batches:
            chunk_rows = max(len(batch) * _CHUNK_TOKENS // max(len(batch.values), 1), 1)
            for start in range(0, len(batch), chunk_rows):
                yield decoder.decode(batch.slice(start, chunk_rows))

    return df.withColumn("decoded", decode_batches(col("token_ids").cast("array<int>")))


class Encoder:
    """Encodes chunks of texts within one task, caching encoded words across chunks."""

    def __init__(self, model: PieceModel):
        self._normalise = SentencePieceProcessor(model_proto=model.content).normalize
        self._ids = {
            model.pieces[piece_id]: piece_id for piece_id in model.ids_of(NORMAL)
        }
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._prefixes = {
            piece[:end] for piece in self._ids for end in range(len(piece) + 1)
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._unknown = model.ids_of(UNKNOWN)[0]
        self._bytes = model.ids_of(BYTE)
        self._column = self._merge_column if model.merges else self._unigram_column
        self._last_length = lru_cache(maxsize=2**17)(self._merged_last_length)
        self._memo = WordCache(self.walk_trie)

    def encode(self, texts: Texts) -> pa.Array:
        words, word_offsets = _pretokenize(
            [self._normalise(text or "") for text in texts]
        )
        ids = self._memo(words)
        null_mask = pa.array([text is None for text in texts])
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_offsets), ids.values, mask=null_mask
        )

    def walk_trie(self, words: list[str]) -> pa.Array:
        """Return the piece ids of each word. Sorted input maximises prefix reuse.

        ``path`` holds one Viterbi column per trie node, starting at the root: the forward score,
        the last piece on the best path, and the earliest start offset of a piece that could
        still match.
        """
        ids, sizes, prev_word = [], [], ""
        path = [(0.0, "", 0)]
        prefixes = self._prefixes
        compute_column = self._column
        for word in words:
            depth = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                depth += 1
            del path[depth + 1 :]
            min_start = path[-1][2]
            for end in range(depth + 1, len(word) + 1):
                while word[min_start:end] not in prefixes:
                    min_start += 1
                path.append(compute_column(word, min_start, end, path))
            piece_ids = self._trace_back(path)
            ids += piece_ids
            sizes.append(len(piece_ids))
            prev_word = word
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), pa.array(ids, pa.int32())
        )

    def _unigram_column(self, word: str, min_start: int, end: int, path: list) -> tuple:
        best_score, best_piece = -math.inf, ""
        for start in range(min(min_start, end - 1), end):
            piece = word[start:end]
            default_score = self._unknown_score if len(piece) == 1 else -math.inf
            if (
                score := path[start][0] + self._scores.get(piece, default_score)
            ) > best_score:
                best_score, best_piece = score, piece
        return best_score, best_piece, min_start

    def _merge_column(self, word: str, min_start: int, end: int, path: list) -> tuple:
        # Exactly one path is valid, so if no longer piece matches, it ends in a single character.
        for start in range(min_start, end - 1):
            piece = word[start:end]
            if (
                piece in self._ids
                and self._last_length(path[start][1] + piece) == end - start
            ):
                return 0.0, piece, min_start
        return 0.0, word[end - 1], min_start

    def _merged_last_length(self, pair: str) -> int:
        """Apply BPE to two concatenated pieces and return the length of the last resulting piece."""
        symbols = list(pair)
        get_score = self._scores.get
        no_merge = -math.inf
        scores = [get_score(a + b, no_merge) for a, b in zip(symbols, symbols[1:])]
        while scores and (best_score := max(scores)) > no_merge:
            pos = scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
            del scores[pos]
            if pos:
                scores[pos - 1] = get_score(symbols[pos - 1] + symbols[pos], no_merge)
            if pos < len(scores):
                scores[pos] = get_score(symbols[pos] + symbols[pos + 1], no_merge)
        return len(symbols[-1])

    def _trace_back(self, path: list) -> list[int]:
        ids, end = [], len(path) - 1
        while end:
            piece = path[end][1]
            end -= len(piece)
            if (piece_id := self._ids.get(piece)) is not None:
                ids.append(piece_id)
            elif self._bytes:
                ids += [self._bytes[byte] for byte in reversed(piece.encode())]
            elif ids[-1:] != [self._unknown]:
                ids.append(self._unknown)
        return ids[::-1]


class Decoder:
    """Decodes lists of piece ids into texts."""

    def __init__(self, model: PieceModel):
        surfaces = [
            _decode_piece(piece, kind) for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces)
        self._unknown = model.ids_of(UNKNOWN)[0]
        normalised = SentencePieceProcessor(model_proto=model.content).normalize("a")
        self._added_prefix = b" " if normalised.startswith(SPACE_MARKER) else b""

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        parts = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=id_lists.is_null()
        )
        texts = [
            (
                None
                if text is None
                else text.removeprefix(self._added_prefix).decode(errors="replace")
            )
            for text in pc.binary_join(parts, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())


def _decode_piece(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}
        .get(kind, piece.replace(SPACE_MARKER, " "))
        .encode()
    )


def _pretokenize(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split normalised texts before each run of space markers; return words and per-text offsets."""
    encoded = [text.encode() for text in texts]
    text_offsets = sizes_to_offsets([len(text) for text in encoded])
    joined = b"".join(encoded)
    data, (first, second, third) = (
        np.frombuffer(joined, np.uint8),
        SPACE_MARKER.encode(),
    )
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + 3] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
    )
    return words, np.searchsorted(boundaries, text_offsets)


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a Protocol Buffers message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
