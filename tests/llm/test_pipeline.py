"""Tests for the corpus pipeline. The toxic texts are synthetic test data."""

import pytest

import corpus_pipeline
from quarterlight.llm import jobs
from quarterlight.llm.tables import read_table
from quarterlight.llm.token_records import read_index
from quarterlight.sources.workspace import materialize_as_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    prose,
    with_colliding_columns,
)
from tests.test_executor_loss import simulate_executor_loss


def test_each_stage_removes_only_the_rows_it_targets(spark, corpus_of):
    clean = {doc_id: prose(200, doc_id) for doc_id in range(60)}
    toxic = {
        doc_id: f"{prose(80, doc_id)} stupid idiot scum" for doc_id in range(100, 108)
    }
    duplicates = {200: clean[1], 201: replace_words(clean[2], 50)}
    contaminated = {300: f"{prose(150, 300)} {prose(20, 'item')}"}
    texts = clean | toxic | duplicates | contaminated
    data = corpus_of(
        documents=[(doc_id, text, f"s{doc_id % 2}") for doc_id, text in texts.items()],
        benchmark=[(1, prose(20, "item"))],
    )
    docs = with_colliding_columns(read_table(spark, data, "documents"))
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_as_table(stage(spark, docs, data))
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())
    assert ids_by_stage["toxicity"] == [*clean, *duplicates, *contaminated]
    assert ids_by_stage["near_dedup"] == [*clean, *contaminated]
    assert ids_by_stage["decontamination"] == [*clean]
    # Source s0 (even IDs) is downsampled to 2/3, and s1 (odd IDs) is upsampled to 4/3.
    assert set(range(1, 60, 2)) < set(ids_by_stage["mixing"]) < set(clean)
    assert len(ids_by_stage["mixing"]) > len(set(ids_by_stage["mixing"]))
    assert ids_by_stage["token_output"] == ids_by_stage["mixing"]


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.remove_toxic, []),
        # Drops the empty text, the null text with no ID, and the second copy of the duplicate row.
        (corpus_pipeline.remove_near_duplicates, [1, 4, 6]),
        (corpus_pipeline.remove_contaminated, [3]),
    ],
)
def test_filter_stage_drops_only_expected_edge_case_rows(
    spark, corpus_of, stage, dropped
):
    data = corpus_of(
        documents=EDGE_CASE_DOCUMENTS, benchmark=[(None, prose(12, "no id")), (1, None)]
    )
    docs = with_colliding_columns(
        read_table(spark, data, "documents").replace("en", None, "lang")
    )
    expected = [row for i, row in enumerate(docs.collect()) if i not in dropped]
    assert_same_rows(stage(spark, docs, data).collect(), expected)


def test_mix_drops_source_without_words_and_keeps_other_edge_case_rows(
    spark, corpus_of
):
    null_source_rows = [(doc_id, text, None) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    data = corpus_of(documents=[*null_source_rows, (7, " ", "blank")])
    docs = with_colliding_columns(read_table(spark, data, "documents"))
    mixed = corpus_pipeline.mix_sources(spark, docs, data)
    assert_same_rows(mixed.collect(), docs.filter("source IS NULL").collect())


def test_end_to_end_run_produces_contiguous_token_stream(spark, any_corpus, out):
    offset = 0
    for row in corpus_pipeline.run(spark, any_corpus, out).orderBy("start").collect():
        assert row.start == offset
        offset += row.n_tokens
    assert offset == sum(row.n_tokens for row in read_index(spark, out).collect())
    assert (offset == 0) == read_table(spark, any_corpus, "documents").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        jobs.shard_assignment,
        jobs.duplicate_classes,
        jobs.repeated_passages,
        jobs.token_export,
    ],
)
def test_results_survive_executor_loss(spark, small_data, job):
    result = job(spark, small_data)
    before = result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result.collect(), before)
