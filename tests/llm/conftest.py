"""Fixtures for the corpus operator tests. TOKENIZER_DIR points to the vocabulary directory."""

import pyarrow.parquet as pq
import pytest

from rankdrift.llm import queries


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(corpus_dir) -> list[str]:
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def piece_model():
    return queries.read_piece_model()
