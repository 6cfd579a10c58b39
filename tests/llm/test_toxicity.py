"""Tests for weakly supervised toxicity scoring. The abusive texts are synthetic."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quarterlight.llm import jobs
from quarterlight.llm.label_model import fit_label_model, count_vote_pairs
from quarterlight.llm.tables import read_table
from quarterlight.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from quarterlight.llm.toxicity_voters import ToxicityLabelingFunctions, split_passages
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, prose, read_table_rows, with_colliding_columns

LABELS_SCHEMA = "doc_id bigint, toxic int"


def abusive_corpus(toxic_words):
    """Yield 600 documents, appending three of ``toxic_words`` to every tenth one."""
    rng = random.Random(4)
    for doc_id in range(600):
        injected_words = rng.sample(toxic_words, 3) if doc_id % 10 == 0 else []
        yield doc_id, " ".join([prose(rng.randint(20, 200), doc_id), *injected_words])


def predict_toxic_flags(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    return [row.score >= 0.5 for row in scored_df.collect()]


def test_every_row_is_scored_from_its_text_only(spark, any_corpus):
    result = jobs.toxicity_scores(spark, any_corpus).collect()
    source_rows = read_table_rows(any_corpus, "documents", "doc_id", "text")
    assert_same_rows([row[:1] for row in result], [row[:1] for row in source_rows])
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    blank_doc_ids = {
        doc_id for doc_id, text in source_rows if not (text or "").strip()
    } - {None}
    scores = {row.score for row in result if row.doc_id in blank_doc_ids}
    assert len(scores) <= 1 and all(score < 0.5 for score in scores)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, corpus_of
):
    result = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, medium_data).collect()
    }
    labels = read_table_rows(medium_data, "labels", "doc_id", "toxic")
    held_out_pairs = [
        (toxic, result[doc_id].predicted)
        for doc_id, toxic in labels
        if result[doc_id].held_out
    ]
    assert (
        held_out_pairs.count((1, 1))
        >= 0.8 * sum(toxic for toxic, _ in held_out_pairs)
        > 0
    )
    assert held_out_pairs.count((0, 1)) <= 0.02 * len(held_out_pairs)

    flipped_data_dir = corpus_of(
        documents=read_table_rows(medium_data, "documents", "doc_id", "text"),
        labels=[
            (doc_id, None, toxic ^ result[doc_id].held_out) for doc_id, toxic in labels
        ],
    )
    assert_same_rows(
        jobs.toxicity_scores(spark, flipped_data_dir).collect(), result.values()
    )


def test_unlabeled_training_learns_word_unknown_to_labeling_functions(spark):
    docs_df = documents(
        spark, abusive_corpus(["idiot", "scum", "stupid", "loser", "zorblax"])
    )
    model = fit_toxicity(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    clean_text = prose(60, "new")
    texts = [
        clean_text,
        f"{clean_text} {'zorblax ' * 5}",
        f"{prose(30_000, 'long')} “Stupid”, IDIOT scum!",
    ]
    assert predict_toxic_flags(spark, model, texts) == [False, True, True]


def test_learns_unknown_language_from_labels_with_bounded_sample(spark, as_if_large):
    rows = list(
        abusive_corpus([f"grask{suffix}" for suffix in "a en ix or um ette".split()])
    )
    docs_df = with_colliding_columns(documents(spark, rows))
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        docs_df, with_colliding_columns(labels_df), max_training_docs=250
    )
    assert predict_toxic_flags(spark, model, ["graskish graskons graskery", None]) == [
        True,
        False,
    ]
    assert_same_rows(
        drop_toxic(docs_df, model).collect(),
        docs_df.filter("doc_id % 10 != 0").collect(),
    )


def test_labeling_functions_match_whole_words_stems_and_phrases():
    labeling_functions = ToxicityLabelingFunctions(
        {"word": ["scum"], "stem": ["idiot*"]}
    )
    texts = ["scumble", "Idiots", "scum, scum", "you are a joke", "f*ck", ""]
    matched_names = [
        {name for name, vote in zip(labeling_functions.names, votes) if vote}
        - {"dense_cues"}
        for votes in labeling_functions.vote(pa.array(texts))
    ]
    assert matched_names == [
        set(),
        {"stem"},
        {"word", "several_cues"},
        {"personal_attack"},
        {"masked_profanity"},
        set(),
    ]


def test_label_model_recovers_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(5)
    true_labels = rng.random(100_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5, 0.5], [0.02, 0.05, 0.1, 0.01, 0.3]
    )
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)
    correlated_votes = votes[:, 4] ^ (rng.random(len(votes)) < 0.02)
    votes = np.column_stack([votes, correlated_votes])

    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        lambda posterior_fn: count_vote_pairs(
            vote_patterns, posterior_fn(vote_patterns), counts
        ),
        guess=lambda rows: rows.mean(axis=1),
    )
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.04
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.4 > 0.01 > model.correlations[0, 1]
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > 0.95

    def compute_joint_prob(label, row):
        prob = model.prior[label]
        for lf_index, parent in enumerate(model.parents):
            pair_probs = model.joint[label, lf_index, :, parent, row[parent]]
            prob *= pair_probs[row[lf_index]] / (
                pair_probs.sum() if parent != lf_index else 1
            )
        return prob

    expected = [
        compute_joint_prob(1, row)
        / (compute_joint_prob(0, row) + compute_joint_prob(1, row))
        for row in vote_patterns
    ]
    assert model.posterior(vote_patterns) == pytest.approx(expected)


def test_classifier_trains_with_fifty_labeling_functions(spark):
    toxic_words = [f"slur{i:02d}" for i in range(50)]
    labeling_functions = ToxicityLabelingFunctions(
        {word: [word] for word in toxic_words}
    )
    docs_df = documents(spark, abusive_corpus(toxic_words))
    model = fit_toxicity(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), labeling_functions
    )
    has_coverage = np.isin(
        toxic_words, " ".join(text for _, text in abusive_corpus(toxic_words)).split()
    )
    assert (
        has_coverage.sum() > 45
        and min(model.label_model.accuracies[:50][has_coverage]) > 0.9
    )
    assert_same_rows(
        drop_toxic(docs_df, model).collect(),
        docs_df.filter("doc_id % 10 != 0").collect(),
    )


def test_learns_rare_toxic_class_from_small_sample(spark):
    rng = random.Random(12)
    toxic_words = "zorblax frumple quagmor snerdly vexnard".split()
    rows = [
        (
            doc_id,
            " ".join(
                [prose(60, doc_id), *rng.sample(toxic_words, 3 * (doc_id % 200 == 0))]
            ),
        )
        for doc_id in range(6_000)
    ]
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 200 == 0)) for doc_id in range(6_000)], LABELS_SCHEMA
    )
    filtered_df = drop_toxic(
        docs_df, fit_toxicity(docs_df, labels_df, max_training_docs=200)
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in range(6_000) if doc_id % 200
    }


@pytest.fixture(scope="module")
def sample_classifier(spark, medium_data):
    docs_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs_df, labels_df).classifier


def test_long_clean_document_passes_and_toxic_suffix_is_flagged(
    sample_classifier, medium_data
):
    texts = dict(read_table_rows(medium_data, "documents", "doc_id", "text"))
    labels = read_table_rows(medium_data, "labels", "doc_id", "toxic")
    clean_words = " ".join(
        texts[doc_id] for doc_id, toxic in labels if not toxic
    ).split()
    long_text = " ".join((clean_words * (500_000 // len(clean_words) + 1))[:500_000])
    toxic_suffix = "You stupid, pathetic idiot! Worthless scum."
    clean_score, toxic_score = sample_classifier.score(
        pa.array([long_text, f"{long_text} {toxic_suffix}"])
    )
    assert clean_score < 0.5 < toxic_score


def test_scores_match_reference_formula_over_all_passages(
    sample_classifier, medium_data
):
    def compute_odds(passage):
        words = re.findall(r"[^\W_]+", passage.lower())
        counts = (
            sum(
                word.startswith(cue[:-1]) if cue[-1] == "*" else word == cue
                for word in words
            )
            for cue in sample_classifier.cues
        )
        terms = (
            weight * math.log(1 + n)
            for weight, n in zip(sample_classifier.weights, counts)
        )
        return math.exp(sample_classifier.bias + sum(terms))

    texts = sorted(
        (text for (text,) in read_table_rows(medium_data, "documents", "text")), key=len
    )
    for text in texts[::25] + texts[-5:]:
        passages = split_passages(pa.array([text]))[0].to_pylist()
        assert set(re.findall(r"\w+", text)) == set(
            re.findall(r"\w+", " ".join(passages))
        )
        mean_odds = sum(map(compute_odds, passages)) / len(passages)
        assert sample_classifier.score(pa.array([text])) == pytest.approx(
            [mean_odds / (1 + mean_odds)]
        )
