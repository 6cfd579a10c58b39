"""Running sums, lag and lead over groups too large for one task.

A window function shuffles each group to a single task. This module range-partitions large groups
into consecutive slices instead. Windows run within each slice, and one summary row per slice
carries values across slice boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.numbers import ColumnOrName, coalesce_zero
from quarterlight.operators.skew import apply_by_group_size
from quarterlight.sources.workspace import materialize

_SLICE = "order_slice"


class GroupOrder:
    """Ordered window operations for groups that each fit in one task.

    ``order_cols`` sort ascending and must have no ties within a group; ``keys`` must be non-null.
    """

    def __init__(self, keys: Sequence[str], order_cols: Sequence[ColumnOrName]):
        self._window = Window.partitionBy(*keys).orderBy(*order_cols)

    def running_sums(self, df: DataFrame, **terms: Column) -> DataFrame:
        """Add each term's running sum within the group, including the current row."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {name: F.sum(term).over(running_window) for name, term in terms.items()}
        )

    def previous(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the lag of ``input_col``, which must be non-null. A group's first row gets null."""
        return df.withColumn(output_col, F.lag(input_col).over(self._window))

    def following(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the lead of ``input_col``, which must be non-null. A group's last row gets null."""
        return df.withColumn(output_col, F.lead(input_col).over(self._window))


class _SlicedOrder(GroupOrder):
    """Ordered window operations for groups that are range-partitioned into numbered slices."""

    def __init__(self, keys: Sequence[str], order_cols: Sequence[ColumnOrName]):
        super().__init__([*keys, _SLICE], order_cols)
        self._slice = [*keys, _SLICE]
        self._position = F.struct(*order_cols)
        # This window has one row per slice, so the shuffle partition count bounds its size.
        self._across = Window.partitionBy(*keys).orderBy(_SLICE)

    def _with_carry(self, df: DataFrame, summary: Column, carry: Column) -> DataFrame:
        summaries = df.groupBy(*self._slice).agg(summary.alias("summary"))
        return df.join(
            summaries.select(*self._slice, carry.alias("carry")), self._slice
        )

    def running_sums(self, df: DataFrame, **terms: Column) -> DataFrame:
        preceding_slices = self._across.rowsBetween(Window.unboundedPreceding, -1)
        with_carry = self._with_carry(
            df,
            F.struct(*(F.sum(term).alias(name) for name, term in terms.items())),
            F.struct(
                *(
                    F.sum(f"summary.{name}").over(preceding_slices).alias(name)
                    for name in terms
                )
            ),
        )
        totals = {name: F.col(name) + coalesce_zero(f"carry.{name}") for name in terms}
        return (
            super().running_sums(with_carry, **terms).withColumns(totals).drop("carry")
        )

    def previous(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        last_value = F.max_by(input_col, self._position)
        with_carry = self._with_carry(
            df, last_value, F.lag("summary").over(self._across)
        )
        with_lag = super().previous(with_carry, input_col, output_col)
        return with_lag.withColumn(output_col, F.coalesce(output_col, "carry")).drop(
            "carry"
        )

    def following(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        first_value = F.min_by(input_col, self._position)
        with_carry = self._with_carry(
            df, first_value, F.lead("summary").over(self._across)
        )
        with_lead = super().following(with_carry, input_col, output_col)
        return with_lead.withColumn(output_col, F.coalesce(output_col, "carry")).drop(
            "carry"
        )


OrderedStep = Callable[[DataFrame, GroupOrder], DataFrame]


def apply_ordered_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    step: OrderedStep,
) -> DataFrame:
    """Apply ``step`` to range-partitioned groups. Empty ``keys`` treat all rows as one group."""
    # Range boundaries vary between evaluations, so the slices must be materialized.
    slices = df.repartitionByRange(*keys, *order_cols).withColumn(
        _SLICE, F.spark_partition_id()
    )
    return step(materialize(slices), _SlicedOrder(keys, order_cols)).drop(_SLICE)


def apply_ordered_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    step: OrderedStep,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``step`` to many groups, range-partitioning only those with hot keys."""
    return apply_by_group_size(
        df,
        keys,
        in_one_task=lambda regular_df: step(regular_df, GroupOrder(keys, order_cols)),
        across_tasks=lambda skewed_df: apply_ordered_in_slices(
            skewed_df, keys, order_cols, step
        ),
        sized_by=sized_by,
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    **terms: Column,
) -> DataFrame:
    """Add running sums over a few very large groups. Sum a literal 1 to get row numbers."""
    return apply_ordered_in_slices(
        df,
        keys,
        order_cols,
        lambda slices, ordering: ordering.running_sums(slices, **terms),
    )
