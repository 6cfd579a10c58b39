"""Mix sources to target weights by upsampling or downsampling their documents.

Words are counted per source, and the word budget is allocated by weight. A source's sampling rate
is its target divided by its size. Each document is emitted ``floor(rate)`` times, plus once more
if a uniform value derived from its hash is below the fractional part of the rate, so the mix is
deterministic across reruns and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import coalesce_zero, safe_divide
from quarterlight.llm.columns import (
    SPACED_WORD,
    left_join_lookup,
    wrap_row,
    coalesce_empty,
    uniform,
    unwrap_row,
)
from quarterlight.operators.ordering import running_sums
from quarterlight.sources.workspace import Scratch, materialize_as_table


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence of weights is assigned
    cyclically to the sources in code point order, with the null source last. ``budget`` is the size
    of the mix relative to the corpus. ``max_repeats`` caps each source's sampling rate.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A mix needs weights, and none of its figures may be negative."
            )


def _word_count() -> Column:
    return F.regexp_count(coalesce_empty("text"), F.lit(SPACED_WORD)).cast("long")


def _with_weights(sizes: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in config.weights.items()
        )
        return sizes.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_cycle = F.lit([float(weight) for weight in config.weights])
    ranked = running_sums(sizes, [], [F.isnull("source"), "source"], rank=F.lit(1))
    weight_idx = ((F.col("rank") - 1) % len(config.weights)).cast("int")
    return ranked.select(
        "source", "source_size", weight_cycle[weight_idx].alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in order of cap divided by weight. Assuming that all sources before a
    given one are capped yields a lower bound on the words per unit of weight for the rest. The
    largest of these bounds is the exact value, so no iteration is needed.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = F.col("source_size") * float(config.max_repeats)
    weight = F.col("weight")
    cumulative = running_sums(
        sources.filter(weight > 0), [], [cap / weight, "source"], full=cap, spent=weight
    )
    remaining_words = (total_words or 0) * float(config.budget) - (F.col("full") - cap)
    remaining_weight = (total_weight or 0.0) - (F.col("spent") - weight)
    (words_per_weight,) = cumulative.agg(
        F.max(safe_divide(remaining_words, remaining_weight))
    ).first()
    return sources.withColumn(
        "target", F.least(cap, weight * (words_per_weight or 0.0))
    )


def compute_sampling_rates(
    docs: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``source_size`` (in words), ``weight``, ``target`` and ``rate`` for each ``source``.

    Null is treated as a regular source. A source with no words has a rate of 0.
    """
    with Scratch(docs.sparkSession) as scratch:
        sizes = scratch.keep(
            docs.groupBy("source").agg(F.sum(_word_count()).alias("source_size"))
        )
        targets = _with_targets(scratch.keep(_with_weights(sizes, config)), config)
        return materialize_as_table(
            targets.withColumn(
                "rate", coalesce_zero(safe_divide("target", "source_size"))
            )
        )


def _with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source")
    rates = compute_sampling_rates(docs, config).withColumn("source", join_key)
    draw = uniform(F.lit(config.seed), "doc_id", "text")
    docs_with_rates = left_join_lookup(
        wrap_row(docs, source=join_key, size=_word_count(), draw=draw), rates, "source"
    )
    base_copies = F.floor("rate")
    has_extra_copy = F.col("draw") < F.col("rate") - base_copies
    return docs_with_rates.withColumn(
        "copies", base_copies.cast("int") + has_extra_copy.cast("int")
    )


def plan_copies(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` to each document.

    These replace input columns of the same name. Null or empty text has size 0. Rows with the same
    ``doc_id`` (including null) and text are counted separately but share one random draw.
    """
    return unwrap_row(
        _with_copy_counts(docs, config),
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Emit each row, unchanged, as many times as ``plan_copies`` specifies.

    Empty input produces empty output.
    """
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return _with_copy_counts(docs, config).select("row", copies).select("row.*")
