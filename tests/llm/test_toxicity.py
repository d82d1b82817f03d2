"""Tests for GRU gradients and for toxicity scoring on held-out and synthetic texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from rankdrift.llm import gru, queries, toxicity
from tests.feeds import make_df
from tests.llm import corpus

# Synthetic insults. The last one is excluded from the training data.
INSULTS = ["zqwyxa", "zqwyxer", "zqwyxing", "zqwyxo", "zqwyxest"]


def generate_nontoxic_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        rng.choices(corpus.generate_random_words(random.Random(0), 300), k=num_words)
    )


@pytest.fixture(scope="module")
def model() -> toxicity.ToxicityModel:
    rng = random.Random(1)
    clean = [generate_nontoxic_text(rng, rng.randint(1, 90)) for _ in range(400)]
    toxic = [
        f"{a} {rng.choice(INSULTS[:-1])} {b}"
        for a, b in zip(clean[200::2], clean[201::2])
    ]
    return toxicity.train(clean[:200], toxic)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [array.shape for array in gru.Weights.random(3, 2, rng)]
    weights = gru.Weights(*(rng.normal(size=shape) for shape in shapes))
    inputs = rng.normal(size=(5, 3, 4))
    targets = np.array([0, 1, 1, 0])
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]

    def compute_loss() -> float:
        logits = gru.compute_logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    weight_grads, input_grads = gru.compute_gradients(weights, inputs, mask, targets)
    for array, grads in zip([*weights, inputs], [*weight_grads, input_grads]):
        for index in np.ndindex(array.shape):
            base_loss = compute_loss()
            array[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], abs=1e-5
            )
            array[index] -= 1e-7


def test_windows_overlap_and_cover_every_word():
    windows = toxicity.TextWindows(["w " * count for count in (0, 1, 32, 33, 81)])
    text_offsets = windows.words.offsets[windows.text]
    assert list(
        zip(windows.text, windows.start - text_offsets, windows.end - text_offsets)
    ) == [
        (1, 0, 1),
        (2, 0, 32),
        *[(3, 0, 32), (3, 1, 33)],
        *[(4, 0, 32), (4, 24, 56), (4, 48, 80), (4, 49, 81)],
    ]


def test_scores_held_out_documents_without_label_leakage(spark, samples, tmp_path):
    labels = queries.read_table(spark, str(samples / "sf0.1"), "labels")
    corrupted_label = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", corrupted_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(samples / "sf0.1" / "documents.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels, "doc_id")
        .filter("held_out")
    )
    predicted, toxic = (
        np.array(column)
        for column in held_out_df.select("predicted", "toxic").toArrow()
    )
    # Some clean samples contain an insult by chance, and in some toxic ones noise has replaced it.
    assert toxic[predicted == 1].mean() > 0.9 and predicted[toxic == 1].mean() > 0.9


def test_detects_unseen_insult_at_end_of_long_text(spark, model):
    long_text = generate_nontoxic_text(random.Random(2), 200_000)
    texts = [f"{long_text} {INSULTS[-1].upper()}!", long_text, *corpus.EDGE_CASE_TEXTS]
    docs = corpus.with_colliding_columns(corpus.documents(spark, texts), "score")
    rows = corpus.collect_sorted_dicts(toxicity.score_toxicity(docs.union(docs), model))
    toxic_row, *clean_rows = rows[::2]
    assert (
        toxic_row["score"] > 0.5
        and toxic_row["worst_window"]["end"] == len(texts[0]) - 1
    )
    assert (
        all(0 <= row["score"] < 0.3 for row in clean_rows) and rows[::2] == rows[1::2]
    )
    assert {
        (r["score"], r["n_windows"], r["worst_window"]) for r in clean_rows[1:4]
    } == {(0, 0, None)}
    corpus.assert_colliding_columns_preserved(rows)
    assert toxicity.score_toxicity(corpus.documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(0, None), (None, 1), (0, 7), (1, 1)], 0), ([(0, 1)] * 2, 1)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = corpus.documents(spark, ["some text", None])
    model = toxicity.fit_toxicity_model(
        docs, make_df(spark, labels, "doc_id BIGINT, toxic INT")
    )
    rows = corpus.collect_sorted_dicts(toxicity.score_toxicity(docs, model))
    assert [row["score"] for row in rows] == [score, 0]
