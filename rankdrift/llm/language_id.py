"""Labels language spans in mixed-language text and predicts each text's primary language.

A word's script rules out the languages that are not written in it. The remaining languages are
scored by naive Bayes over the word's character n-grams. Viterbi decoding then finds the
highest-scoring label sequence, with a penalty for each language switch.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rankdrift.llm.frames import Texts, map_texts, with_struct_fields
from rankdrift.llm.sampling import SampleSize, sample_labelled_texts
from rankdrift.llm.words import (
    Lexicon,
    letters,
    sizes_to_offsets,
    concat_ranges,
    split_words,
)

UNDETERMINED = "und"

# Maps the first code point of each Unicode range to its script; a range ends where the next starts.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0750: "Arabic",
    0x0780: "Other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "Other",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB13: "Other",
    0xFB50: "Arabic",
    0xFF00: "Other",
    0x20000: "Han",
}

HASH_BITS = 17
NGRAM_ORDERS = 4
# A script is assigned to a language if it covers more than this share of the language's words.
MIN_SCRIPT_SHARE = 0.01
# Caps the log-likelihood penalty that a single word, such as a name, can impose on a language.
MAX_WORD_EVIDENCE = 8.0

_SMOOTHING = 0.01
# Bytes of text per chunk times the number of languages. Bounds the size of the word score matrix.
_CHUNK_CELLS = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by n-gram hash slot and a mask by script ID, one column per language."""

    languages: list[str]
    log_probabilities: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of_texts(cls, texts: dict[str, list[str]]) -> "LanguageModel":
        """Fit a model by counting the n-grams and scripts in each language's texts."""
        num_slots = 2**HASH_BITS
        num_scripts = len(set(SCRIPT_RANGES.values()))
        log_probs = np.zeros((num_slots, len(texts)), np.float32)
        scripts = np.zeros((num_scripts, len(texts)), bool)
        for lang_id, lang_texts in enumerate(texts.values()):
            words = split_words(lang_texts, letters)
            word_counts = np.bincount(words.entry)
            weights = np.repeat(word_counts, words.lexicon.lengths)
            counts = sum(
                np.bincount(slots, weights, num_slots)
                for slots in _hash_ngrams(words.lexicon)
            )
            log_probs[:, lang_id] = np.log(
                counts / max(counts.sum(), 1) + _SMOOTHING / num_slots
            )
            script_counts = np.bincount(
                _get_script_ids(words.lexicon), word_counts, num_scripts
            )
            scripts[:, lang_id] = script_counts > MIN_SCRIPT_SHARE * word_counts.sum()
        return cls(list(texts), log_probs, scripts)

    def word_scores(self, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's score per language (0 is best) and whether its script is known."""
        candidates = self.scripts[_get_script_ids(lexicon)]
        is_known = candidates.any(axis=1, keepdims=True)
        char_scores = sum(
            self.log_probabilities.take(slots, axis=0)
            for slots in _hash_ngrams(lexicon)
        )
        scores = np.where(
            candidates, lexicon.total(char_scores) / NGRAM_ORDERS, -np.inf
        )
        scores = np.where(is_known, scores, 0)
        scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True), -MAX_WORD_EVIDENCE
        )
        return np.where(candidates | ~is_known, scores, -np.inf), is_known[:, 0]


def fit_language_model(
    docs: DataFrame,
    sample_size: SampleSize = SampleSize(documents=2_000, chars=1_000_000),
) -> LanguageModel:
    """Fit a model on a sample of each non-null ``lang``, bounded by ``sample_size``."""
    labels = docs.select("doc_id", col("lang").alias("label"))
    return LanguageModel.of_texts(sample_labelled_texts(docs, labels, sample_size))


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, computed only from each row's full ``text``.

    A span is a run of words in one ``lang``, from character ``start`` up to ``end``.
    ``lang_pred`` is the language whose spans contain the most letters, and ``score`` is the
    expected share of all letters in that language. Ties keep the current language, or resolve to
    the first by name. Letters in a script unseen in training count toward no language, so a text
    of only those scores 0. Null texts, texts without letters, and all texts under an empty model
    are labelled ``und``, with score 0 and no spans. Every input row is returned.
    """
    result = map_texts(
        lambda: partial(label_texts, model, switch_penalty),
        """lang_pred STRING, score DOUBLE,
        spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>""",
        _CHUNK_CELLS // max(len(model.languages), 4),
    )
    return with_struct_fields(docs, result)


def label_texts(model: LanguageModel, switch_penalty: float, texts: Texts) -> pa.Array:
    """Compute the output columns of :func:`identify_languages` for a chunk of texts."""
    if not model.languages:
        model, texts = LanguageModel.of_texts({UNDETERMINED: []}), [None] * len(texts)
    words = split_words(
        [t if any(map(str.isalpha, t or "")) else None for t in texts], letters
    )
    scores, is_known = (
        values.take(words.entry, 0) for values in model.word_scores(words.lexicon)
    )
    starts, span_langs = viterbi_decode_spans(scores, words.offsets, switch_penalty)
    ends = np.append(starts, len(scores))[1:]
    span_offsets = np.searchsorted(starts, words.offsets)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(span_offsets))

    lengths = words.end - words.start
    known_letters = np.add.reduceat(lengths * is_known, starts)
    letters_per_lang = np.zeros((len(texts), len(model.languages)))
    np.add.at(letters_per_lang, (text_ids, span_langs), known_letters)
    primary_langs = letters_per_lang.argmax(axis=1)
    span_scores = np.add.reduceat(scores, starts).astype(np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    probs = likelihoods[
        np.arange(len(starts)), primary_langs[text_ids]
    ] / likelihoods.sum(axis=1)
    total_letters = np.diff(sizes_to_offsets(lengths)[words.offsets])
    score = np.bincount(text_ids, probs * known_letters, len(texts)) / np.maximum(
        total_letters, 1
    )

    names = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [words.start[starts], words.end[ends - 1], names.take(span_langs)],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            names.take(
                np.where(total_letters > 0, primary_langs, len(model.languages))
            ),
            np.minimum(score, 1.0),
            pa.ListArray.from_arrays(span_offsets, spans),
        ],
        ["lang_pred", "score", "spans"],
    )


def viterbi_decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode a batch of texts into each span's first word index and language, in order."""
    forward = _forward_scores(scores, offsets, penalty)
    # A best path switches into a language right after a word where that language trailed by more
    # than the penalty. Flattened in language-major order, these switch points form a sorted array.
    switches = np.append(-1, np.flatnonzero(forward < -penalty) + 1)
    first, end = offsets[:-1], offsets[1:]
    lang_at_start = np.full(len(scores), -1)
    while (is_active := end > first).any():
        first, last = first[is_active], end[is_active] - 1
        lang_ids = forward[:, last].argmax(axis=0)
        lang_offset = lang_ids * len(scores)
        last_switch = (
            switches[np.searchsorted(switches, lang_offset + last, "right") - 1]
            - lang_offset
        )
        end = np.maximum(last_switch, first)
        lang_at_start[end] = lang_ids
    starts = np.flatnonzero(lang_at_start >= 0)
    return starts, lang_at_start[starts]


def _forward_scores(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best path score per (language, word), relative to the best score at that word.

    Words are ordered by position within their text, longest text first, so each step processes
    one contiguous slice containing the next word of every unfinished text.
    """
    counts = np.diff(offsets)
    batch_sizes = len(counts) - np.cumsum(np.bincount(counts))[:-1]
    ranks = np.argsort(np.argsort(-counts))
    columns = sizes_to_offsets(batch_sizes)[
        concat_ranges(np.zeros_like(counts), counts)
    ] + np.repeat(ranks, counts)
    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, columns] = scores.T
    prev_scores = np.zeros((len(trellis), len(counts)), scores.dtype)
    start = 0
    for size in batch_sizes.tolist():
        step_scores = trellis[:, start : start + size]
        step_scores += np.maximum(prev_scores[:, :size], -penalty)
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores, start = step_scores, start + size
    return trellis.take(columns, axis=1)


def _hash_ngrams(lexicon: Lexicon):
    return islice(lexicon.ngram_slots(HASH_BITS), NGRAM_ORDERS)


def _get_script_ids(lexicon: Lexicon) -> np.ndarray:
    """Return the script ID of each word's first letter."""
    script_ids = np.unique(list(SCRIPT_RANGES.values()), return_inverse=True)[1]
    first_letters = lexicon.chars[lexicon.offsets[:-1]]
    return script_ids[np.searchsorted(list(SCRIPT_RANGES), first_letters, "right") - 1]
