"""Shared fixtures for the corpus tests: tokenizer paths and sample rows."""

import pyarrow.parquet as pq
import pytest

from airshed.llm import queries


@pytest.fixture(scope="session")
def bpe_path():
    return queries.get_tokenizer_path(queries.BYTE_BPE)


@pytest.fixture(scope="session")
def piece_model_path():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
