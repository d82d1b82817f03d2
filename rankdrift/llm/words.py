"""A chunk of texts as arrays of words, for the operators that compute with NumPy inside tasks."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Thai and Lao, kana, and Han: scripts that are written without spaces between words.
UNSPACED_RANGES = (
    (0x0E00, 0x0EFF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x323AF),
)

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SEPARATOR = np.uint32(0xFFFFFFFF)
# Where the characters of ever longer n-grams lie, seen from the letter that they are listed under.
_NGRAM_OFFSETS = (0, -1, 1, 2, 3)


def letters(char: str) -> str | None:
    """Words are runs of letters and their marks, in lower case."""
    return char.lower()[0] if unicodedata.category(char)[0] in "LM" else None


def letters_and_digits(char: str) -> str | None:
    """Words are runs of letters, marks and digits, in lower case."""
    return char.lower()[0] if unicodedata.category(char)[0] in "LMN" else None


def between_blanks(char: str) -> str | None:
    """Words are whatever lies between ASCII white space, with A to Z in lower case."""
    if char in " \t\n\v\f\r":
        return None
    return char.lower() if char.isascii() else char


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and at last where they end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive values."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for place in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[place : place + count]
    return mix64(combined)


@dataclass(frozen=True)
class Lexicon:
    """Distinct words. Word ``i`` has the code points ``chars[offsets[i]:offsets[i + 1]]``."""

    chars: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, per_char: np.ndarray) -> np.ndarray:
        """Sum values that are given per character over each word."""
        return np.add.reduceat(per_char, self.offsets[:-1])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every lexicon."""
        places = self._places().astype(np.uint64) + np.uint64(1)
        return mix64(self.total(mix64(self.chars + places * GOLDEN_GAMMA)))

    def ngram_slots(self, bits: int) -> Iterator[np.ndarray]:
        """For n from 1 to 5, the n-gram at each character, hashed to ``bits`` bits.

        Places beyond the ends of a word count as a character of their own.
        """
        places = self._places()
        lengths = np.repeat(self.lengths, self.lengths)
        gram = np.ones(len(self.chars), np.uint64)
        for reach in _NGRAM_OFFSETS:
            inside = (places >= -reach) & (places + reach < lengths)
            gram = (gram ^ (np.roll(self.chars, -reach) * inside)) * GOLDEN_GAMMA
            yield top_bits(gram, bits)

    def _places(self) -> np.ndarray:
        return np.arange(len(self.chars)) - np.repeat(self.offsets[:-1], self.lengths)


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes as indexes into a table of ``2 ** bits`` slots."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts in order; those of text ``i`` are ``offsets[i]:offsets[i + 1]``.

    A word is an ``entry`` of the ``lexicon``, and fills the characters from ``start`` up to
    ``end`` of its text.
    """

    lexicon: Lexicon
    entry: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.lexicon.hashes()[self.entry]


def split_words(
    texts: Sequence[str | None],
    fold: Callable[[str], str | None],
    split_unspaced: bool = True,
) -> TokenizedTexts:
    """Cut texts into words. ``fold`` gives a character's normal form, or None if it parts words.

    With ``split_unspaced``, each character of a script without spaces is a word.
    """
    texts = [text or "" for text in texts]
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    joined = "\n".join(["", *texts, ""])
    chars = _normalize_chars(np.frombuffer(joined.encode("utf-32-le"), np.uint32), fold)
    inside = chars != _SEPARATOR
    kept = chars[inside]
    joinable = inside
    if split_unspaced and kept.max(initial=0) >= UNSPACED_RANGES[0][0]:
        for low, high in UNSPACED_RANGES:
            joinable = joinable & ((chars < low) | (chars > high))
    parted = ~(joinable[:-1] & joinable[1:])
    start = np.flatnonzero(parted & inside[1:]) + 1
    end = np.flatnonzero(parted & inside[:-1]) + 1
    offsets = np.searchsorted(start, text_starts)
    base = np.repeat(text_starts[:-1], np.diff(offsets))
    return TokenizedTexts(
        *_dictionary_encode(kept, sizes_to_offsets(end - start)),
        start - base,
        end - base,
        offsets,
    )


def _normalize_chars(
    chars: np.ndarray, fold: Callable[[str], str | None]
) -> np.ndarray:
    present = [*range(128), *np.flatnonzero(np.bincount(chars[chars > 127])).tolist()]
    table = np.full(present[-1] + 1, _SEPARATOR)
    for code in present:
        if (folded := fold(chr(code))) is not None:
            table[code] = ord(folded)
    return table.take(chars)


def _dictionary_encode(
    chars: np.ndarray, offsets: np.ndarray
) -> tuple[Lexicon, np.ndarray]:
    if not len(chars):
        return Lexicon(chars, offsets), np.zeros(0, np.int32)
    buffers = [None, pa.py_buffer(offsets * chars.itemsize), pa.py_buffer(chars)]
    coded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    _, bounds, data = coded.dictionary.buffers()
    bounds = (
        np.frombuffer(bounds, np.int64, len(coded.dictionary) + 1) // chars.itemsize
    )
    return (
        Lexicon(np.frombuffer(data, np.uint32, bounds[-1]), bounds),
        coded.indices.to_numpy(),
    )


class WordCache:
    """Calls ``compute`` only on words that it has not seen lately.

    Beyond ``capacity`` bytes it forgets all but the words of the latest call.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array], capacity: int = 2**24):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        """The value of each word. ``compute`` gets the new ones, distinct and sorted."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        found = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        place = np.full(len(distinct), -1)
        place[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = np.flatnonzero(place < 0)
        new = new[pc.sort_indices(distinct.take(new)).to_numpy()]
        place[new] = len(self._words) + np.arange(len(new))
        new_words = distinct.take(new)
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays(
            [self._values, self._compute(new_words.to_pylist())]
        )
        values = self._values.take(place)
        if self._words.nbytes + self._values.nbytes > self._capacity:
            self._words, self._values = distinct, values
        return values.take(coded.indices)
