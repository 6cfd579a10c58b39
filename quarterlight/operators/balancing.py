"""Allocate the quarter's targets across accounts and product families.

Uses iterative proportional fitting (Deming and Stephan, 1940): starting from historical bookings,
each iteration scales the cells to their product family's goal, then to their account's goal.

An account's scaling depends only on its own cells and the family factors. Each account's cells are
therefore stored once as an array, and the only state between iterations is one factor per family.
"""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import as_double
from quarterlight.operators.ordering import running_sums
from quarterlight.operators.periods import latest_quarter_start
from quarterlight.operators.skew import salted_left_join
from quarterlight.sources.workspace import materialize


def _apply_scaling_factors(accounts: DataFrame, factors: np.ndarray) -> DataFrame:
    """Return one row per cell, with ``target`` scaled by family factor, then to account goal."""
    factor_array = F.from_json(F.lit(json.dumps(factors.tolist())), "array<double>")
    weighted_cells = F.transform(
        "cells",
        lambda cell: cell.withField(
            "weight", cell["history_usd"] * factor_array[cell["family"]]
        ),
    )
    total_weight = F.aggregate(
        "cells.weight", F.lit(0.0), lambda acc, weight: acc + weight
    )
    return (
        accounts.withColumn("cells", weighted_cells)
        .withColumn("to_goal", F.col("goal") / total_weight)
        .select("account_id", "to_goal", F.inline("cells"))
        .withColumn("target", F.col("weight") * F.col("to_goal"))
    )


def _sum_by_family(cells: DataFrame, value_col: str) -> np.ndarray:
    sums = cells.groupBy("family").agg(F.sum(value_col)).collect()
    return np.array([value for _, value in sorted(sums)])


def balance_quarter_targets(bookings: DataFrame, iterations: int = 20) -> DataFrame:
    """Allocate a target per account and product family, scaling past bookings to meet both goals.

    The goal of an account or product family is its total target in the latest quarter.
    """
    if iterations < 1:
        raise ValueError("Balancing needs at least one pass.")
    valid_bookings = bookings.filter(
        (F.col("booking_amount_usd") > 0) & (F.col("target_amount_usd") > 0)
    )
    is_current = F.col("booking_date") >= latest_quarter_start(
        valid_bookings, "booking_date"
    )
    cells = materialize(
        valid_bookings.withColumn(
            "goal", F.when(is_current, F.col("target_amount_usd"))
        )
        .groupBy("account_id", "product_family")
        .agg(
            as_double(F.sum("booking_amount_usd")).alias("history_usd"),
            F.sum("goal").alias("goal"),
        )
    )
    total_goal = as_double(F.sum("goal")).alias("goal")
    has_goal = F.col("goal").isNotNull()
    family_totals = cells.groupBy("product_family").agg(total_goal).filter(has_goal)
    ranked_families = running_sums(family_totals, [], ["product_family"], rank=F.lit(1))
    families = materialize(
        ranked_families.withColumn("family", (F.col("rank") - 1).cast("int"))
    )
    cell_array = F.sort_array(
        F.collect_list(F.struct("family", "product_family", "history_usd"))
    )
    accounts = materialize(
        salted_left_join(
            cells, families.select("product_family", "family"), "product_family"
        )
        .filter(F.col("family").isNotNull())
        .groupBy("account_id")
        .agg(total_goal, cell_array.alias("cells"))
        .filter(has_goal)
    )

    family_goals = _sum_by_family(families, "goal")
    factors = family_goals / _sum_by_family(
        accounts.select(F.inline("cells")), "history_usd"
    )
    for _ in range(iterations - 1):
        factors *= family_goals / _sum_by_family(
            _apply_scaling_factors(accounts, factors), "target"
        )
    return _apply_scaling_factors(accounts, factors).select(
        "account_id",
        "product_family",
        "history_usd",
        F.col("target").alias("balanced_target_usd"),
    )
