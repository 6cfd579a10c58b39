"""Fixtures for data directories containing corpus tables."""

import pytest

from quarterlight.llm.blocks import BLOCK_BYTES_SETTING, FAN_OUT_SETTING
from quarterlight.llm.columns import BROADCAST_BYTES_SETTING
from quarterlight.session import session_settings
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, write_corpus


@pytest.fixture
def corpus_of(tmp_path_factory):
    """Return a factory that writes the given corpus tables to a new data directory."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(params=["sample", "odd", "empty"])
def any_corpus(request, small_data, corpus_of):
    if request.param == "sample":
        return small_data
    if request.param == "empty":
        return corpus_of()
    return corpus_of(
        documents=EDGE_CASE_DOCUMENTS,
        labels=[
            (1, 1, 0),
            (4, None, None),
            (5, 1, 1),
            (5, 1, 0),
            (None, 0, 1),
            (99, 1, 1),
        ],
        benchmark=[
            (1, prose(25, "twice")),
            (None, prose(12, "no id")),
            (2, None),
            (3, ""),
        ],
    )


@pytest.fixture
def without_broadcasts(spark, as_if_large):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        yield


@pytest.fixture
def tiny_blocks(spark):
    """Split a small corpus into many blocks so their hashes are aggregated in multiple stages."""
    with session_settings(spark, {BLOCK_BYTES_SETTING: "4000", FAN_OUT_SETTING: "4"}):
        yield
