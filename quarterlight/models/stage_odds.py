"""Estimate the probability of reaching commit, modelling each region's stages as a Markov chain.

Stage names are free text, so the number of states is unbounded. The chain is solved exactly by
state reduction on its sparse transition table (Grassmann, Taksar and Heyman, 1985): a transition
into a stage is replaced by that stage's outgoing transitions, until all end in commit or a loss.
Each iteration eliminates many stages at once, lowest in-degree first, to keep the table sparse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import (
    coalesce_false,
    coalesce_zero,
    safe_divide,
    total,
)
from quarterlight.operators.opportunities import FINAL_STAGE
from quarterlight.sources.workspace import Scratch, materialize

_STAGE = ["region_code", "stage_name"]
_TARGET = ["region_code", "to_stage"]


def _mark_dead_ends_lost(edges: DataFrame) -> DataFrame:
    """Set ``to_stage`` to null (lost) unless it is commit or has outgoing transitions."""
    sources = edges.select(*_STAGE, F.lit(True)).distinct().toDF(*_TARGET, "goes_on")
    target = F.when(
        F.col("goes_on") | (F.col("to_stage") == FINAL_STAGE), F.col("to_stage")
    )
    return edges.join(sources, _TARGET, "left").select(
        *_STAGE, target.alias("to_stage"), "rate"
    )


def _compose_transitions(edges: DataFrame, next_edges: DataFrame) -> DataFrame:
    """Extend ``edges`` by one hop through ``next_edges``, keeping transitions with no match."""
    next_hops = next_edges.toDF(*_TARGET, "beyond", "onward_rate")
    has_next_hop = F.col("onward_rate").isNotNull()
    return (
        edges.join(next_hops, _TARGET, "left")
        .groupBy(
            *_STAGE, F.when(has_next_hop, F.col("beyond")).otherwise(F.col("to_stage"))
        )
        .agg(F.sum(F.col("rate") * F.coalesce("onward_rate", F.lit(1.0))))
        .toDF(*edges.columns)
    )


def _pivot_stage_transitions(edges: DataFrame) -> DataFrame:
    """Return outgoing transitions of stages that rank below all their successors by in-degree."""
    is_self_loop = coalesce_false(F.col("to_stage") == F.col("stage_name"))
    sort_key = F.struct(F.count("*"), F.xxhash64("to_stage"), "to_stage").alias(
        "rarity"
    )
    in_degrees = (
        edges.filter(F.col("to_stage") != FINAL_STAGE).groupBy(*_TARGET).agg(sort_key)
    )
    pivots = (
        edges.join(in_degrees, _TARGET, "left")
        .groupBy(*_STAGE)
        .agg(
            F.min("rarity").alias("rarest_next"),
            total("rate", where=~is_self_loop).alias("leaving"),
        )
        .join(in_degrees.toDF(*_STAGE, "rarity"), _STAGE)
        .filter(~coalesce_false(F.col("rarest_next") < F.col("rarity")))
    )
    # Drop self-loops and renormalize. A stage with only a self-loop is a loss (null target).
    is_absorbing = F.col("leaving") == 0
    return (
        edges.join(pivots, _STAGE)
        .filter(~is_self_loop | is_absorbing)
        .select(
            *_STAGE,
            F.when(~is_self_loop, F.col("to_stage")),
            F.coalesce(safe_divide("rate", "leaving"), F.lit(1.0))
        )
    )


def _select_commit_rates(edges: DataFrame, name: str) -> DataFrame:
    return edges.filter(F.col("to_stage") == FINAL_STAGE).select(
        *_STAGE, F.col("rate").alias(name)
    )


def stage_commit_odds(transitions: DataFrame) -> DataFrame:
    """Compute each stage's probability of reaching commit within three steps, and eventually.

    ``transitions`` is the output of ``stage_transitions``.
    """
    is_final_stage = F.col("stage_name") == FINAL_STAGE
    prob_within_3 = F.when(is_final_stage, 1.0).otherwise(
        F.least(coalesce_zero("soon"), F.lit(1.0))
    )
    prob_ever = F.least(F.greatest(prob_within_3, "ever"), F.lit(1.0))
    with Scratch(transitions.sparkSession) as scratch:
        observed = scratch.keep(
            transitions.withColumnsRenamed(
                {"from_stage": "stage_name", "transition_rate": "rate"}
            )
        )
        one_step = observed.filter(~is_final_stage).select(*_STAGE, "to_stage", "rate")
        reduced = scratch.keep(_mark_dead_ends_lost(one_step))
        while not reduced.filter(F.col("to_stage") != FINAL_STAGE).isEmpty():
            reduced = scratch.keep(
                _compose_transitions(reduced, _pivot_stage_transitions(reduced)),
                instead_of=reduced,
            )

        n_step = one_step
        for _ in range(2):
            n_step = _compose_transitions(
                one_step, n_step.filter(F.col("to_stage") == FINAL_STAGE)
            )
        return materialize(
            observed.groupBy(*_STAGE)
            .agg(F.sum("moves").alias("moves"))
            .join(_select_commit_rates(n_step, "soon"), _STAGE, "left")
            .join(_select_commit_rates(reduced, "ever"), _STAGE, "left")
            .select(
                *_STAGE,
                "moves",
                prob_within_3.alias("commit_within_3"),
                prob_ever.alias("commit_ever")
            )
        )
