"""Skew-resistant window calculations over ordered sequences of any length.

A window partitioned by key sends all of a key's rows to one task. These operators use *slices*
instead: contiguous ranges of a sequence, numbered in sort order by the ``slice`` column.
One window runs within each slice, and a second runs over one summary row per slice.
Time series can be sliced by time bucket; use ``assign_balanced_slices`` for any other sequence.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.sources.scratch import checkpoint_eagerly

SLICE_COLUMN = "slice"


class RunningAggregate(NamedTuple):
    """An aggregate of one column over the preceding rows, or the following rows if ``ahead`` is set."""

    column: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False


def sum_before(column: Column | str) -> RunningAggregate:
    """Define a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        column,
        F.sum,
        lambda local_sum, offset: F.zeroifnull(local_sum) + F.zeroifnull(offset),
    )


def count_before() -> RunningAggregate:
    return sum_before(F.lit(1))


def min_before(column: Column | str) -> RunningAggregate:
    return RunningAggregate(column, F.min, F.least)


def max_before(column: Column | str) -> RunningAggregate:
    return RunningAggregate(column, F.max, F.greatest)


def min_after(column: Column | str) -> RunningAggregate:
    return RunningAggregate(column, F.min, F.least, ahead=True)


def assign_balanced_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order_by`` into slices of roughly equal size, regardless of skew.

    Tied rows are split by their input partition ID. Spark resamples the range boundaries each time
    it evaluates a plan, so the result is checkpointed to keep the slices stable.
    """
    partitioned_df = df.withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    ).repartitionByRange(*order_by, SLICE_COLUMN)
    return checkpoint_eagerly(
        partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def with_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates for each non-null key, in ascending ``order_by`` order."""

    def build_window(
        partition_cols: Sequence[str], sort_cols: Sequence[str], ahead: bool
    ) -> WindowSpec:
        sort_exprs = [
            F.desc(column) if ahead else F.asc(column) for column in sort_cols
        ]
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_exprs)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    slice_totals = []
    cross_slice_aggs = []
    within_slice_aggs = {}
    combined_aggs = {}
    for name, (column, aggregate, combine, ahead) in aggregates.items():
        slice_totals.append(aggregate(column).alias(name))
        cross_slice_aggs.append(
            aggregate(name)
            .over(build_window(keys, [SLICE_COLUMN], ahead))
            .alias(f"far_{name}")
        )
        within_slice_aggs[name] = aggregate(column).over(
            build_window([*keys, SLICE_COLUMN], order_by, ahead)
        )
        combined_aggs[name] = combine(F.col(name), F.col(f"far_{name}"))

    sliced_df = sliced_df.repartition(*keys, SLICE_COLUMN)
    cross_slice_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(*slice_totals)
        .select(*keys, SLICE_COLUMN, *cross_slice_aggs)
    )
    joined_df = lookup_join(
        sliced_df.withColumns(within_slice_aggs), cross_slice_df, [*keys, SLICE_COLUMN]
    )
    return joined_df.withColumns(combined_aggs).select(*sliced_df.columns, *aggregates)


def steps(
    sliced_df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Pair each ``current`` value with the ``previous`` value for its key (null for the key's first row).

    Values must not be null. Ties in ``order_by`` are broken by value.
    """
    sort_cols = [*(column for column in order_by if column != value_col), value_col]
    sliced_df = sliced_df.repartition(key, SLICE_COLUMN)
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*sort_cols)
    within_slice_df = sliced_df.select(
        F.lag(value_col).over(slice_window).alias("previous"),
        F.col(value_col).alias("current"),
    )

    boundaries_df = sliced_df.groupBy(key, SLICE_COLUMN).agg(
        F.min(F.struct(*sort_cols))[value_col].alias("current"),
        F.max(F.struct(*sort_cols))[value_col].alias("last"),
    )
    cross_slice_df = boundaries_df.select(
        F.lag("last")
        .over(Window.partitionBy(key).orderBy(SLICE_COLUMN))
        .alias("previous"),
        "current",
    )
    return within_slice_df.filter(F.col("previous").isNotNull()).unionByName(
        cross_slice_df
    )
