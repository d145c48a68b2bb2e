"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from loadloom.storage import materialize
from tests.helpers import write_table
from tests.llm.corpus import (
    SCHEMA,
    make_edge_case_corpus,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus():
    return make_edge_case_corpus()


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return materialize(
        with_conflicting_columns(table(spark, corpus)).repartition(3), "documents"
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    write_table(folder, "documents", corpus, SCHEMA)
    return str(folder)
