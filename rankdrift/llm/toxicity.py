"""Toxicity scoring with a bidirectional GRU over overlapping sliding windows of a text.

Each word is represented by its own embedding concatenated with the sum of its character n-gram
embeddings, so unseen inflections of a slur are still detected. A text's score starts as its
maximum window score. Additional weights for the toxic and total window counts are learned from
the labels.

Labels are document-level, so training uses multiple-instance learning: each pass scores all
windows and trains on each text's highest-scoring one. Embeddings are initialized with naive Bayes
log-count ratios (Wang and Manning, 2012), which help the first pass select the right windows even
with few labels.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rankdrift.llm import gru
from rankdrift.llm.frames import Texts, map_texts, with_struct_fields
from rankdrift.llm.sampling import SampleSize, sample_labelled_texts
from rankdrift.llm.words import (
    letters_and_digits,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    top_bits,
    window_hashes,
)

WINDOW_WORDS, STRIDE_WORDS = 32, 24
EMBEDDING_SIZE, HIDDEN_SIZE = 4, 8
HASH_BITS = 19

# Minimum log-likelihood ratio against chance for a feature to get a nonzero initial weight.
MIN_SIGNIFICANCE = 7.0

_SCORING_BATCH, _EMBEDDING_BATCH = 1_024, 16_384
_MAX_POOLING_WEIGHTS = (1.0, 0.0, 0.0, 0.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters."""

    sample: SampleSize = SampleSize(documents=3_000, chars=6_000_000)
    passes: int = 4
    steps_per_pass: int = 60
    batch: int = 64
    rate: float = 0.02
    embedding_rate: float = 0.1
    word_dropout: float = 0.2
    seed: int = 0


class TextWindows:
    """Sliding windows over a batch of texts, with embedding indices for their distinct words."""

    def __init__(self, texts: Texts):
        self.words = words = split_words(texts, letters_and_digits)
        # Whole words use the upper half of the embedding table, and 3- to 5-grams the lower.
        self.word_rows = top_bits(words.lexicon.hashes(), HASH_BITS) + 2**HASH_BITS
        ngram_slots = islice(words.lexicon.ngram_slots(HASH_BITS), 2, None)
        self.gram_rows = np.stack([slots.astype(np.int32) for slots in ngram_slots])
        extra_windows = -(-np.maximum(words.counts - WINDOW_WORDS, 0) // STRIDE_WORDS)
        counts = np.where(words.counts > 0, extra_windows + 1, 0)
        self.offsets = sizes_to_offsets(counts)
        self.text = np.repeat(np.arange(len(texts)), counts)
        text_start = words.offsets[self.text]
        text_end = words.offsets[self.text + 1]
        # Align the last window with the end of its text, shifting it back to keep the full width.
        nominal_start = text_start + STRIDE_WORDS * concat_ranges(
            np.zeros_like(counts), counts
        )
        self.end = np.minimum(nominal_start + WINDOW_WORDS, text_end)
        self.start = np.maximum(self.end - WINDOW_WORDS, text_start)

    def entries(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return lexicon indices and a mask of non-padding positions, shaped (step, window)."""
        positions = self.start[window_ids] + np.arange(WINDOW_WORDS)[:, None]
        return (
            self.words.entry.take(positions, mode="clip"),
            positions < self.end[window_ids],
        )

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax window of each text that has windows, taking the first on ties."""
        return np.lexsort((-values, self.text))[
            self.offsets[:-1][self.words.counts > 0]
        ]

    def summary(self, logits: np.ndarray) -> np.ndarray:
        """Return the pooling features of each text that has windows.

        These are the maximum logit, log1p of the expected toxic and total window counts, and a
        bias term.
        """
        top_windows = self.highest(logits)
        counts = (
            np.bincount(self.text, weights) for weights in (gru.sigmoid(logits), None)
        )
        log_counts = (np.log1p(count[self.text[top_windows]]) for count in counts)
        return np.column_stack(
            [logits[top_windows], *log_counts, np.ones(len(top_windows))]
        )

    def rows(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each lexicon entry's word embedding row, per-character n-gram rows and length."""
        offsets = self.words.lexicon.offsets
        lengths = offsets[entries + 1] - offsets[entries]
        ngram_rows = self.gram_rows.take(
            concat_ranges(offsets[entries], lengths), axis=1
        )
        return self.word_rows[entries], ngram_rows, lengths


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed word and n-gram embeddings, GRU weights and window pooling weights."""

    embeddings: np.ndarray
    network: gru.Weights
    pooling: np.ndarray

    def embed(
        self, word_rows: np.ndarray, ngram_rows: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build the network's input vectors from the output of :meth:`TextWindows.rows`."""
        per_char = self.embeddings.take(ngram_rows, axis=0).mean(axis=0)
        subword_vectors = np.add.reduceat(per_char, sizes_to_offsets(lengths)[:-1])
        return np.hstack([self.embeddings.take(word_rows, axis=0), subword_vectors])

    def lexicon_inputs(self, windows: TextWindows) -> np.ndarray:
        vocab_size = len(windows.word_rows)
        batches = np.array_split(
            np.arange(vocab_size), vocab_size // _EMBEDDING_BATCH + 1
        )
        return np.vstack([self.embed(*windows.rows(entries)) for entries in batches])

    def window_logits(self, windows: TextWindows) -> np.ndarray:
        vectors = self.lexicon_inputs(windows)
        logits = np.empty(len(windows.text))
        for start in range(0, len(logits), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            entries, mask = windows.entries(batch)
            inputs = vectors.take(entries, axis=0).swapaxes(1, 2)
            logits[batch] = gru.compute_logits(self.network, inputs, mask)
        return logits

    def score(self, texts: Texts) -> pa.Array:
        """Compute the output columns of :func:`score_toxicity` for a batch of texts."""
        windows = TextWindows(texts)
        logits = self.window_logits(windows)
        is_empty = windows.words.counts == 0
        top_windows = windows.highest(logits)
        score, (start, end) = np.zeros(len(texts)), np.zeros((2, len(texts)), np.int64)
        score[~is_empty] = gru.sigmoid(windows.summary(logits) @ self.pooling)
        start[~is_empty] = windows.words.start[windows.start[top_windows]]
        end[~is_empty] = windows.words.end[windows.end[top_windows] - 1]
        span = pa.StructArray.from_arrays(
            [start, end], ["start", "end"], mask=pa.array(is_empty)
        )
        columns = [score, np.diff(windows.offsets), span]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_windows", "worst_window"]
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the texts whose ``toxic`` value in ``labels`` is 0 or 1.

    Other labels, including null, are ignored. A model trained on a single class predicts that
    class for every text with words. Without training data, it scores every text as non-toxic.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    texts = sample_labelled_texts(
        docs, doc_labels.filter(col("label").isin(0, 1)), config.sample
    )
    return train(texts.get(0, []), texts.get(1, []), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``n_windows`` and ``worst_window``, scoring each full ``text`` independently.

    ``score`` is the toxicity probability, from 0 to 1, based on the highest-scoring window.
    ``worst_window`` is that window's character span ``[start, end)``; ties go to the first window.
    Null texts and texts without words have score 0 and no window. All input rows are preserved.
    """
    result_schema = "score DOUBLE, n_windows BIGINT, worst_window STRUCT<start: BIGINT, end: BIGINT>"
    return with_struct_fields(docs, map_texts(lambda: model.score, result_schema))


def train(
    clean: list[str], toxic: list[str], config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on clean and toxic texts."""
    rng = np.random.default_rng(config.seed)
    model = ToxicityModel(
        np.zeros((2 * 2**HASH_BITS, EMBEDDING_SIZE), np.float32),
        gru.Weights.random(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng),
        np.array(_MAX_POOLING_WEIGHTS),
    )
    clean = _deduplicate_texts(clean)
    toxic = _deduplicate_texts(toxic)
    if not clean or not toxic:
        model.pooling[-1] = np.inf if toxic else -np.inf
        return model
    windows = TextWindows(clean + toxic)
    targets = np.repeat(np.float32([0, 1]), [len(clean), len(toxic)])
    model.embeddings[:, 0] = _log_count_ratios(windows, targets)
    word_scores = model.lexicon_inputs(windows).sum(axis=1) ** 2
    prefix_sums = np.append(
        0, word_scores[windows.words.entry].cumsum(dtype=np.float64)
    )
    logits = prefix_sums[windows.end] - prefix_sums[windows.start]
    optimizer = gru.Adam(model.network)
    for pass_index in range(config.passes):
        top_windows = windows.highest(logits)
        for _ in range(config.steps_per_pass):
            batch = rng.integers(len(targets), size=config.batch)
            grads = _train_step(
                model, windows, top_windows[batch], targets[batch], config, rng
            )
            optimizer.step(grads, config.rate * (1 - pass_index / config.passes))
        logits = model.window_logits(windows)
    model.pooling[:] = _fit_pooling(windows.summary(logits), targets)
    return model


def _train_step(
    model: ToxicityModel,
    windows: TextWindows,
    window_ids: np.ndarray,
    targets: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> gru.Weights:
    """Apply one SGD step to the embeddings in place and return the network's gradients."""
    entries, mask = windows.entries(window_ids)
    word_rows, ngram_rows, lengths = windows.rows(entries.ravel())
    # Word dropout forces the network to learn from character n-grams too.
    keep_mask = rng.random((len(word_rows), 1)) >= config.word_dropout
    vectors = model.embed(word_rows, ngram_rows, lengths)
    vectors[:, :EMBEDDING_SIZE] *= keep_mask
    inputs = vectors.reshape(*entries.shape, -1).swapaxes(1, 2)
    network_grads, input_grads = gru.compute_gradients(
        model.network, inputs, mask, targets
    )
    delta = config.embedding_rate * input_grads.swapaxes(1, 2).reshape(vectors.shape)
    word_delta, subword_delta = np.hsplit(delta, 2)
    ngram_delta = np.repeat(subword_delta / len(ngram_rows), lengths, axis=0)
    for rows, updates in (
        (word_rows, word_delta * keep_mask),
        *((row, ngram_delta) for row in ngram_rows),
    ):
        for column, column_updates in zip(model.embeddings.T, updates.T):
            np.subtract.at(column, rows, column_updates)
    return network_grads


def _fit_pooling(
    features: np.ndarray, targets: np.ndarray, steps: int = 300
) -> np.ndarray:
    """Fit a logistic regression with a unit-variance Gaussian prior centered on max pooling."""
    prior = weights = np.array(_MAX_POOLING_WEIGHTS)
    # Unlike Newton steps, steps based on this upper bound on the Hessian never overshoot.
    preconditioner = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    for _ in range(steps):
        gradient = (
            features.T @ (gru.sigmoid(features @ weights) - targets) + weights - prior
        )
        weights = weights - preconditioner @ gradient
    return weights


def _deduplicate_texts(texts: list[str]) -> list[str]:
    """Drop texts that have no words or share a min or max shingle hash with an earlier text.

    Many near-duplicates of one toxic text would make all its words look toxic.
    """
    words = split_words(texts, letters_and_digits)
    unique_texts, seen = [], set()
    for text, hashes in zip(texts, np.split(words.hashes(), words.offsets[1:-1])):
        if len(hashes):
            shingles = window_hashes(hashes, min(len(hashes), 8))
            signature = {shingles.min(), shingles.max()}
            if seen.isdisjoint(signature):
                unique_texts.append(text)
            seen |= signature
    return unique_texts


def _log_count_ratios(windows: TextWindows, targets: np.ndarray) -> np.ndarray:
    """Return the scaled toxic-to-clean log-count ratio of each embedding row.

    Negative or insignificant ratios are set to 0.
    """
    doc_freq = np.zeros((2, 2 * 2**HASH_BITS))
    for target, entries in zip(
        targets, np.split(windows.words.entry, windows.words.offsets[1:-1])
    ):
        word_rows, ngram_rows, _ = windows.rows(entries)
        doc_freq[int(target), np.append(word_rows, ngram_rows)] += 1
    expected = (
        doc_freq.sum(axis=1, keepdims=True) / doc_freq.sum() * doc_freq.sum(axis=0)
    )
    lift = np.divide(doc_freq, expected, out=np.ones_like(expected), where=doc_freq > 0)
    significance = (doc_freq * np.log(lift)).sum(axis=0)
    clean, toxic = np.log((doc_freq + 1) / (expected + 1))
    return np.where(
        significance >= MIN_SIGNIFICANCE, np.maximum(toxic - clean, 0) / 3, 0
    )
