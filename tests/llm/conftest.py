"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tenantlens.llm.vocabulary import DEFAULT_FILE, load_tokenizer


@pytest.fixture(scope="session")
def corpus_dir(sample_data) -> str:
    """Return the directory of a sample corpus of 1,000 documents."""
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    """Return the documents in the sample corpus."""
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def ratings(corpus_dir) -> dict[int, int]:
    """Map each labeled sample document's ID to its quality label (0 or 1)."""
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    return {label["doc_id"]: label["quality"] for label in labels}


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the default tokenizer the same way the operators do."""
    return load_tokenizer()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference function that encodes a full text using only the tokenizers library."""
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
