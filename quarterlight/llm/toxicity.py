"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

1. The labeling functions (voters) are the built-in lexicons and patterns, plus cues (words and
   stems) mined from any available labeled documents.
2. They are applied to every passage of every document. ``label_model`` estimates their accuracies
   and correlations from the votes on each document's worst passage (the one with the most votes).
3. A linear classifier over words and stems is trained on the label model's posteriors. Only this
   classifier is used for scoring, and it also learns cues that no labeling function covers.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.llm.blocks import lean_scratch
from quarterlight.llm.columns import wrap_row, readable, unwrap_row
from quarterlight.llm.label_model import (
    PosteriorFn,
    LabelModel,
    fit_label_model,
    count_vote_pairs,
)
from quarterlight.llm.text_arrays import binary_slices, iter_chunks, flat_bytes
from quarterlight.llm.toxicity_learning import (
    CHUNK_BYTES,
    LinearClassifier,
    featurize_sample,
    fit_classifier,
    mine_cues,
)
from quarterlight.llm.toxicity_voters import ToxicityLabelingFunctions
from quarterlight.operators.frames import union_all
from quarterlight.sources.workspace import Scratch

_MINED_VOTERS_PER_KIND = 3
# Weight of the prior that a text is toxic if and only if a lexicon matches.
_LEXICON_PRIOR_WEIGHT = 0.25
# Fraction of a sample reserved for toxic texts, however rare they are.
_TOXIC_FRACTION = 0.25
# Maximum number of vote-counting tasks. Each returns one table of pair counts.
_VOTE_COUNT_TASKS = 64


class ToxicityModel(NamedTuple):
    """The scoring classifier, with the labeling functions and label model used to train it."""

    voters: ToxicityLabelingFunctions
    label_model: LabelModel
    classifier: LinearClassifier


def _sample_stratified(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of a materialized DataFrame by key hash, stratified by toxicity.

    Adds a ``weight`` column that restores the original class proportions.
    """
    is_toxic = F.col("label") >= 0.5
    n_toxic, n_clean = df.agg(F.count_if(is_toxic), F.count_if(~is_toxic)).first()
    toxic_fraction = max(_TOXIC_FRACTION, n_toxic / max(n_toxic + n_clean, 1))
    toxic_quota = min(n_toxic, max(round(limit * toxic_fraction), limit - n_clean))
    strata = [
        (is_toxic, n_toxic, toxic_quota),
        (~is_toxic, n_clean, min(n_clean, limit - toxic_quota)),
    ]
    min_weight = min((size / quota for _, size, quota in strata if quota), default=1)
    return union_all(
        df.filter(in_stratum)
        .orderBy(F.xxhash64(key), key)
        .limit(quota)
        .withColumn("weight", F.lit(size / max(quota, 1) / min_weight))
        for in_stratum, size, quota in strata
    )


def _sample_texts(
    corpus: DataFrame, labels: DataFrame, key: str, limit: int
) -> DataFrame:
    """Sample materialized ``labels``; return distinct texts with mean ``label`` and ``weight``."""
    means = (F.avg(name).alias(name) for name in ("label", "weight"))
    sampled = corpus.join(F.broadcast(_sample_stratified(labels, key, limit)), key)
    return sampled.groupBy("text_hash").agg(F.min("text").alias("text"), *means)


def _prepare_known_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg((F.col("toxic").cast("int") > 0).cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )


def _add_mined_voters(
    voters: ToxicityLabelingFunctions, cues: list[str]
) -> ToxicityLabelingFunctions:
    """Assign mined cues round-robin to several voters so the label model can measure agreement."""
    cues_by_kind = {
        "words": [cue for cue in cues if not cue.endswith("*")],
        "stems": [cue for cue in cues if cue.endswith("*")],
    }
    mined_lexicons = {
        f"mined_{kind}_{i + 1}": kind_cues[i::_MINED_VOTERS_PER_KIND]
        for kind, kind_cues in cues_by_kind.items()
        for i in range(min(_MINED_VOTERS_PER_KIND, len(kind_cues)))
    }
    return replace(voters, lexicons={**voters.lexicons, **mined_lexicons})


def _apply_voters(
    voters: ToxicityLabelingFunctions, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``text`` with the bit-packed ``votes`` on its worst passage."""
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        bits = np.packbits(voters.worst_passages(chunk["text"])[1], axis=1)
        votes = binary_slices(bits.ravel(), np.arange(len(chunk) + 1) * bits.shape[1])
        yield chunk.drop_columns("text").append_column("votes", votes)


def _compute_votes(texts: DataFrame, voters: ToxicityLabelingFunctions) -> DataFrame:
    schema = texts.drop("text").withColumn("votes", F.lit(None).cast("binary")).schema
    return texts.mapInArrow(partial(_apply_voters, voters), schema)


def _unpack_votes(
    batch: pa.RecordBatch | pa.Table, voters: ToxicityLabelingFunctions
) -> np.ndarray:
    n_voters = len(voters.names)
    bits = flat_bytes(batch["votes"])[0].reshape(len(batch), -(-n_voters // 8))
    return np.unpackbits(bits, axis=1, count=n_voters).astype(int)


def _fit_voter_label_model(
    voters: ToxicityLabelingFunctions, vote_counts: DataFrame, labeled: DataFrame
) -> LabelModel:
    """Fit the label model to the materialized ``vote_counts``, which stay on the executors."""
    n_states = 2 * len(voters.names)

    def lexicon_prior(votes: np.ndarray) -> np.ndarray:
        return np.where(votes[:, : len(voters.lexicons)].any(axis=1), 0.999, 0.0)

    def count_corpus_pairs(posterior_fn: PosteriorFn) -> np.ndarray:
        def count_partition_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, n_states, n_states))
            for batch in batches:
                votes = _unpack_votes(batch, voters)
                counts += count_vote_pairs(
                    votes, posterior_fn(votes), batch["count"].to_numpy()
                )
            yield pa.record_batch({"counts": [counts.tobytes()]})

        partition_rows = (
            vote_counts.coalesce(_VOTE_COUNT_TASKS)
            .mapInArrow(count_partition_pairs, "counts binary")
            .collect()
        )
        flat_counts = np.frombuffer(b"".join(row.counts for row in partition_rows))
        return flat_counts.reshape(-1, 2, n_states, n_states).sum(axis=0)

    labeled_votes = _compute_votes(labeled, voters).toArrow().sort_by("text_hash")
    labels, weights = (labeled_votes[name].to_numpy() for name in ("label", "weight"))
    labeled_counts = count_vote_pairs(
        _unpack_votes(labeled_votes, voters), labels, weights
    )
    return fit_label_model(
        count_corpus_pairs, lexicon_prior, labeled_counts, _LEXICON_PRIOR_WEIGHT
    )


def _pseudo_label_passages(
    corpus: DataFrame,
    corpus_votes: DataFrame,
    voters: ToxicityLabelingFunctions,
    model: LabelModel,
    limit: int,
    scratch: Scratch,
) -> DataFrame:
    """Sample texts and return their worst passages, labeled with the model's posteriors."""

    def predict_posteriors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posterior = model.posterior(_unpack_votes(batch, voters)).round(9)
            yield pa.record_batch({"text_hash": batch["text_hash"], "label": posterior})

    def extract_worst_passages(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
            passages, _ = voters.worst_passages(chunk["text"])
            yield chunk.set_column(chunk.column_names.index("text"), "text", passages)

    posteriors = scratch.keep(
        corpus_votes.distinct().mapInArrow(
            predict_posteriors, "text_hash long, label double"
        )
    )
    sample = _sample_texts(corpus, posteriors, "text_hash", limit)
    return scratch.keep(sample.mapInArrow(extract_worst_passages, sample.schema))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: ToxicityLabelingFunctions = ToxicityLabelingFunctions(),
    max_training_docs: int = 20_000,
) -> ToxicityModel:
    """Train a model on ``docs`` and on ``labels`` (``doc_id``, ``toxic``), which may be empty.

    The label model uses votes from all documents and supports any number of voters. Cues are mined
    from at most ``max_training_docs`` labeled texts, and the classifier is fitted on at most that
    many pseudo-labeled passages. Both samples are deduplicated by text and reserve a quota for
    toxic texts, however rare. Null labels and ids are ignored, and conflicting labels are averaged.
    """
    text = readable("text")
    corpus = docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text")
    )
    with lean_scratch(docs.sparkSession) as scratch:
        known_labels = scratch.keep(_prepare_known_labels(docs, labels))
        labeled = scratch.keep(
            _sample_texts(corpus, known_labels, "doc_id", max_training_docs)
        )
        voters = _add_mined_voters(voters, mine_cues(featurize_sample(labeled)))

        corpus_votes = scratch.keep(_compute_votes(corpus.drop("doc_id"), voters))
        model = _fit_voter_label_model(
            voters, scratch.keep(corpus_votes.groupBy("votes").count()), labeled
        )
        pseudo_labeled = _pseudo_label_passages(
            corpus, corpus_votes, voters, model, max_training_docs, scratch
        )
        return ToxicityModel(
            voters, model, fit_classifier(featurize_sample(pseudo_labeled))
        )


def _toxicity_score(classifier: LinearClassifier) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            pa.table({"text": texts}).to_batches(), "text", CHUNK_BYTES
        )
        return pa.array(
            np.concatenate([[], *(classifier.score(chunk["text"]) for chunk in chunks)])
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on the score.
    return toxicity.asNondeterministic()(readable("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, replacing any input column of that name.

    The score depends only on the full text, so duplicates get the same score. Long texts are scored
    per passage, so length alone never makes a text toxic. Null or empty text scores the same as
    text with no cues. Empty input returns an empty DataFrame.
    """
    return unwrap_row(wrap_row(docs, score=_toxicity_score(model.classifier)), "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = wrap_row(docs, score=_toxicity_score(model.classifier))
    return scored.filter(F.col("score") < threshold).select("row.*")
