"""Edge-case and empty corpus fixtures, both with extra columns that conflict with the operators' column names."""

import pytest

from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tillcast.llm.tokenizing import BYTE_BPE, WORD_BPE, get_tokenizer_path


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()).coalesce(3))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(documents(spark, []))


@pytest.fixture(scope="session")
def byte_bpe():
    return get_tokenizer_path(BYTE_BPE)


@pytest.fixture(scope="session")
def word_bpe():
    return get_tokenizer_path(WORD_BPE)


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session with AQE partition coalescing and auto broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
