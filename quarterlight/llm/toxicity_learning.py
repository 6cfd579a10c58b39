"""Cue mining and classifier training on a bounded sample of texts with soft labels."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import coalesce_zero, safe_divide
from quarterlight.llm.label_model import sigmoid
from quarterlight.llm.text_arrays import iter_chunks
from quarterlight.llm.toxicity_voters import CueCounts, count_cues, split_passages
from quarterlight.operators.frames import sum_by_key

CHUNK_BYTES = 2 << 20

# Labels are summed as integer thousandths so that sums do not depend on row order.
_LABEL_SCALE = 1_000
# Minimum precision, log-likelihood ratio and number of supporting texts for a mined cue.
_MIN_PRECISION = 0.7
_MIN_SURPRISE = 12.0
_MIN_TEXTS = 3
# Minimum log-likelihood ratio for a cue to be a candidate for mining and training.
_MIN_CANDIDATE_SURPRISE = 4.0
# Factor applied to a text's weight each time a newly mined cue matches it.
_EXPLAINED_WEIGHT = 0.3
_SWEEPS, _L1_PENALTY, _L2_PENALTY = 150, 0.1, 0.1


class TrainingSample(NamedTuple):
    """Candidate cue counts, soft labels and sampling weights for a sample of texts.

    ``base_rate`` is the toxic fraction of all sampled text.
    """

    found: CueCounts
    labels: np.ndarray
    weights: np.ndarray
    base_rate: float


class LinearClassifier(NamedTuple):
    """A linear model of a passage's log odds of toxicity over log-scaled cue counts."""

    cues: list[str]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, from the mean odds of its passages.

        The mean gives the odds that one passage, at an unknown position, is abusive. Longer texts
        have more opportunities for false positives, so they need proportionally more evidence.
        """
        passages, first_indices = split_passages(texts)
        cue_counts = count_cues(passages, self.cues)
        contributions = self.weights[cue_counts.cue] * np.log1p(cue_counts.count)
        log_odds = self.bias + np.bincount(
            cue_counts.text, contributions, len(passages)
        )
        n_passages = np.diff(first_indices, append=len(passages))
        return sigmoid(
            np.logaddexp.reduceat(log_odds, first_indices) - np.log(n_passages)
        )


def _dampen_counts(counts: np.ndarray) -> np.ndarray:
    """Scale cue counts sublinearly to limit the influence of a single repetitive text."""
    return 2 * np.sqrt(counts) - 1


def _compute_cue_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", 2 * CHUNK_BYTES):
        cue_counts = count_cues(chunk["text"])
        labels, weights = (
            chunk[name].to_numpy()[cue_counts.text] for name in ("label", "weight")
        )
        scaled_counts = _dampen_counts(cue_counts.count) * _LABEL_SCALE
        factors = {"toxic": labels, "every": 1, "lead": (2 * labels - 1) * weights}
        sums = {
            name: np.bincount(cue_counts.cue, np.rint(scaled_counts * factor)).astype(
                np.int64
            )
            for name, factor in factors.items()
        }
        yield pa.record_batch({"cue": cue_counts.vocabulary, **sums})


def _extract_cue_features(
    cues: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        cue_counts = count_cues(chunk["text"], cues)
        offsets = np.searchsorted(cue_counts.text, np.arange(len(chunk) + 1)).astype(
            np.int32
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (cue_counts.cue, cue_counts.count)
        ]
        passthrough = chunk.select(["text_hash", "label", "weight"])
        columns = [*passthrough.columns, pa.array(cue_counts.n_words), *list_arrays]
        yield pa.record_batch(
            columns, [*passthrough.column_names, "n_words", "cues", "counts"]
        )


def featurize_sample(texts: DataFrame) -> TrainingSample:
    """Count mostly toxic cues in rows of ``text_hash``, ``text``, ``label`` and ``weight``."""
    length = F.octet_length("text")
    (toxic_fraction,) = texts.agg(
        coalesce_zero(safe_divide(F.sum(F.col("label") * length), F.sum(length)))
    ).first()
    base_rate = min(max(round(toxic_fraction, 4), 0.001), 0.5)
    toxic_count = F.col("toxic") / _LABEL_SCALE
    llr = toxic_count * F.log(F.col("toxic") / F.col("every") / base_rate)
    cue_stats = texts.mapInArrow(
        _compute_cue_stats, "cue string, toxic long, every long, lead long"
    )
    candidates = sum_by_key(cue_stats, ["cue"]).filter(
        (F.col("lead") > 0) & (toxic_count > 2) & (llr >= _MIN_CANDIDATE_SURPRISE)
    )
    candidate_rows = candidates.select(-llr, -F.length("cue"), "cue").collect()
    cues = [row.cue for row in sorted(candidate_rows)]
    schema = """text_hash long, label double, weight double, n_words long,
        cues array<long>, counts array<long>"""
    features = (
        texts.mapInArrow(partial(_extract_cue_features, cues), schema)
        .toArrow()
        .sort_by("text_hash")
    )
    cue_lists, count_lists = (
        features[name].combine_chunks() for name in ("cues", "counts")
    )
    cue_counts = CueCounts(
        cue_lists.value_parent_indices().to_numpy(),
        cue_lists.flatten().to_numpy(),
        count_lists.flatten().to_numpy(),
        features["n_words"].to_numpy(),
        pa.array(cues, pa.string()),
    )
    return TrainingSample(
        cue_counts,
        features["label"].to_numpy(),
        features["weight"].to_numpy(),
        base_rate,
    )


def _cues_overlap(left: str, right: str) -> bool:
    """Return whether one cue is a prefix of the other, so that both may match the same words."""
    shorter, longer = sorted((left.rstrip("*"), right.rstrip("*")), key=len)
    return longer.startswith(shorter)


def mine_cues(sample: TrainingSample) -> list[str]:
    """Greedily select cues by log-likelihood ratio (LLR), down-weighting already matched texts.

    Down-weighting excludes harmless words that only co-occur with abusive ones.
    """
    cue_counts = sample.found
    cues = sample.found.vocabulary.to_pylist()
    n_cues, damped_counts = len(cues), _dampen_counts(cue_counts.count)

    def sum_by_cue(text_weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                cue_counts.cue, damped_counts * text_weights[cue_counts.text], n_cues
            )
            + 1e-9
        )

    clean = sum_by_cue(1 - sample.labels)
    weighted_clean = sum_by_cue((1 - sample.labels) * sample.weights)
    residual_labels = sample.labels.copy()
    selected = []
    while n_cues:
        toxic = sum_by_cue(residual_labels)
        weighted_toxic = sum_by_cue(residual_labels * sample.weights)
        llr = toxic * np.log(toxic / (toxic + clean) / sample.base_rate)
        llr += clean * np.log(clean / (toxic + clean) / (1 - sample.base_rate))
        n_texts = np.bincount(cue_counts.cue, residual_labels[cue_counts.text], n_cues)
        precision = weighted_toxic / (weighted_toxic + weighted_clean)
        llr *= (precision >= _MIN_PRECISION) & (n_texts >= _MIN_TEXTS)
        if llr.max() < _MIN_SURPRISE:
            break
        selected.append(cues[llr.argmax()])
        residual_labels[
            cue_counts.text[cue_counts.cue == llr.argmax()]
        ] *= _EXPLAINED_WEIGHT
        is_disjoint = np.array([not _cues_overlap(cue, selected[-1]) for cue in cues])
        damped_counts = damped_counts * is_disjoint[cue_counts.cue]
    return selected


def fit_classifier(sample: TrainingSample) -> LinearClassifier:
    """Fit a weighted elastic-net logistic regression to soft labels by coordinate descent.

    Feature selection relies on the penalty alone. Coefficients are constrained to be non-negative,
    so padding a passage with harmless words cannot lower its score.
    """
    cue_counts = sample.found
    n_cues = len(sample.found.vocabulary)
    cue_order = np.argsort(cue_counts.cue, kind="stable")
    offsets = np.searchsorted(cue_counts.cue[cue_order], np.arange(n_cues + 1))
    cue_ids = cue_counts.cue[cue_order]
    text_ids = cue_counts.text[cue_order]
    log_counts = np.log1p(cue_counts.count[cue_order])

    # One clean pseudo-observation keeps the bias finite, and negative for an empty sample.
    labels = np.append(sample.labels, 0.01)
    sample_weights = np.append(sample.weights, 1)
    coefs = np.zeros(n_cues)
    scores = np.zeros(len(labels))
    bias = np.log(labels @ sample_weights / ((1 - labels) @ sample_weights))
    for sweep in range(_SWEEPS):
        is_active = coefs > 0
        if sweep % 10 == 0:
            residuals = (labels - sigmoid(bias + scores)) * sample_weights
            is_active |= (
                np.bincount(cue_ids, residuals[text_ids] * log_counts, n_cues)
                > _L1_PENALTY
            )
        for index in np.flatnonzero(is_active):
            cue_slice = slice(*offsets[index : index + 2])
            rows = text_ids[cue_slice]
            values = log_counts[cue_slice]
            probs = sigmoid(bias + scores[rows])
            weighted_values = values * sample_weights[rows]
            gradient = (
                (probs - labels[rows]) @ weighted_values
                + _L1_PENALTY
                + _L2_PENALTY * coefs[index]
            )
            hessian = (probs * (1 - probs)) @ (weighted_values * values) + _L2_PENALTY
            step = max(min(-gradient / hessian, 1), -1, -coefs[index])
            coefs[index] += step
            scores[rows] += step * values
        probs = sigmoid(bias + scores)
        gradient = (probs - labels) @ sample_weights
        hessian = (probs * (1 - probs)) @ sample_weights
        bias += np.clip(-gradient / (hessian + _L2_PENALTY), -1, 1)
    selected = np.flatnonzero(coefs)
    return LinearClassifier(
        cue_counts.vocabulary.take(selected).to_pylist(), coefs[selected], bias
    )
