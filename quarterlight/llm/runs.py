"""Interval merging for arrays of runs: structs with inclusive ``first`` and ``last`` bounds."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import coalesce_false
from quarterlight.llm.columns import let

RUN_BOUND_COLUMNS = ("first", "last")

RunPredicate = Callable[[Column, Column], Column]


def adjoin(run: Column, following: Column) -> Column:
    """Return whether ``following`` overlaps or is adjacent to ``run``."""
    return following["first"] <= run["last"] + 1


def _merge_sorted_runs(runs: Column, can_merge: RunPredicate) -> Column:
    """Merge consecutive sorted runs for which ``can_merge`` is true."""
    heads = F.filter(
        runs, lambda run, i: ~coalesce_false(can_merge(F.get(runs, i - 1), run))
    )
    tails = F.filter(
        runs, lambda run, i: ~coalesce_false(can_merge(run, F.get(runs, i + 1)))
    )
    return F.zip_with(
        heads, tails, lambda head, tail: head.withField("last", tail["last"])
    )


def merge_runs(
    df: DataFrame,
    keys: Sequence[str],
    can_merge: RunPredicate = adjoin,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Group by ``keys`` and collect each group's runs into a sorted, merged ``runs`` array."""
    sorted_runs = F.sort_array(
        F.collect_set(F.struct(*RUN_BOUND_COLUMNS, *extra_cols))
    ).alias("runs")
    # Sorting the ends independently preserves coverage and eliminates nested runs.
    non_nested = F.zip_with(
        "runs", F.sort_array("runs.last"), lambda run, last: run.withField("last", last)
    )
    merged = let(non_nested, lambda runs: _merge_sorted_runs(runs, can_merge))
    return df.groupBy(*keys).agg(sorted_runs).withColumn("runs", merged)


def covered_spans(runs: Column, window: int) -> Column:
    """Return the maximal ``[start, end)`` spans covered by merged runs of window starts."""
    return F.transform(
        _merge_sorted_runs(
            runs, lambda run, following: following["first"] <= run["last"] + window
        ),
        lambda run: F.struct(
            run["first"].alias("start"), (run["last"] + window).alias("end")
        ),
    )
