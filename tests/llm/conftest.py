"""Shared fixtures for the tokenizer and edge-case documents."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tillwatch.llm.queries import TOKENIZER_FILE
from tillwatch.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])
