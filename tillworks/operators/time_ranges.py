"""Range joins, interval merging and daily aggregation over time ranges."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import HOUR_SECONDS, add_duration, time_bucket
from tillworks.functions.ordering import descending_time_key
from tillworks.operators.joins import lookup_join, prefilter_by_keys
from tillworks.operators.rows import union_all
from tillworks.operators.sequences import (
    SLICE_COLUMN,
    min_after,
    min_before,
    sum_before,
    with_running_aggregates,
)
from tillworks.sources.scratch import checkpoint_eagerly

# Keys with more ranges than this use a sweep line instead of a range join. Affects performance only.
MAX_JOINED_RANGES = 32
# Sort order at equal timestamps: range start, events, range end. This makes both bounds inclusive.
OPENS, HAPPENS, CLOSES = -1, 0, 1


def aggregate_events_in_ranges(
    ranges_df: DataFrame,
    events_df: DataFrame,
    key: str,
    max_joined: int = MAX_JOINED_RANGES,
) -> DataFrame:
    """Add the ``event_count``, ``first_value`` and ``last_value`` of each range's events, matched on an integer key.

    Ranges run from ``range_start`` to ``range_end`` inclusive. Events have a timestamp ``at`` and a
    ``value``; when timestamps tie, the smallest value is used for both first and last.

    A range join costs O(ranges * events) per key, which is cheapest for the many keys with few
    ranges. Hot keys use a sweep line over their timeline instead, which costs O(ranges + events).
    """
    range_cols = [key, "range_start", "range_end"]
    ranges_df = checkpoint_eagerly(ranges_df)
    events_df = events_df.select(key, "at", "value").dropna(subset=[key, "at"])
    valid_df = (
        ranges_df.select(range_cols)
        .filter(F.isnotnull(key) & (F.col("range_start") <= F.col("range_end")))
        .distinct()
    )
    hot_keys_df = checkpoint_eagerly(
        valid_df.groupBy(key).count().filter(F.col("count") > max_joined).select(key)
    )
    join_agg_df = _aggregate_by_join(
        lookup_join(valid_df, hot_keys_df, key, "left_anti"), events_df, key
    )
    timeline_agg_df = _aggregate_by_timeline(
        lookup_join(valid_df, hot_keys_df, key, "left_semi"),
        prefilter_by_keys(events_df, hot_keys_df, key),
        key,
    )
    return lookup_join(
        ranges_df, join_agg_df.unionByName(timeline_agg_df), range_cols
    ).fillna({"event_count": 0})


def _earliest_sort_key() -> Column:
    return F.struct("at", "value")


def _latest_sort_key() -> Column:
    return F.struct(descending_time_key("at"), "value")


def _aggregate_by_join(
    ranges_df: DataFrame, events_df: DataFrame, key: str
) -> DataFrame:
    matched_df = lookup_join(events_df, ranges_df, key, "inner").filter(
        F.col("at").between(F.col("range_start"), F.col("range_end"))
    )
    return matched_df.groupBy(ranges_df.columns).agg(
        F.count("*").alias("event_count"),
        F.min(_earliest_sort_key())["value"].alias("first_value"),
        F.min(_latest_sort_key())["value"].alias("last_value"),
    )


def _aggregate_by_timeline(
    ranges_df: DataFrame, events_df: DataFrame, key: str
) -> DataFrame:
    """Union range boundaries with their key's events and take running aggregates at each one, using hourly slices."""
    role = F.col("role")
    boundaries_df = ranges_df.withColumn(
        "role", F.explode(F.lit([OPENS, CLOSES]))
    ).withColumn(
        "at", F.when(role == OPENS, F.col("range_start")).otherwise(F.col("range_end"))
    )
    event_counts_df = (
        events_df.groupBy(key, "at", "value").count().withColumn("role", F.lit(HAPPENS))
    )
    timeline_df = union_all([boundaries_df, event_counts_df]).withColumn(
        SLICE_COLUMN, time_bucket("at", HOUR_SECONDS)
    )
    aggregates = {
        "seen": sum_before("count"),
        "last": min_before(F.when(role == HAPPENS, _latest_sort_key())),
        "next": min_after(F.when(role == HAPPENS, _earliest_sort_key())),
    }
    boundary_agg_df = with_running_aggregates(
        timeline_df, [key], ["at", "role"], aggregates
    ).filter(role != HAPPENS)
    range_agg_df = boundary_agg_df.groupBy(ranges_df.columns).agg(
        F.sum(role * F.col("seen")).alias("event_count"),
        F.min_by("next.value", role).alias("first_value"),
        F.max_by("last.value", role).alias("last_value"),
    )
    return range_agg_df.filter(F.col("event_count") > 0)


def merge_intervals(
    intervals_df: DataFrame, key: str, max_gap: timedelta, count_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (``started_at`` to ``ended_at``) that are at most ``max_gap`` apart.

    Intervals that start in the same time bucket of width ``max_gap`` always merge, so they are
    pre-aggregated before the shuffle. The window then sees at most one row per bucket, even for
    hot keys. ``count_cols`` are summed.
    """
    merge_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
    buckets_df = intervals_df.groupBy(
        key, time_bucket("started_at", int(max_gap.total_seconds())).alias("slot")
    ).agg(*merge_aggs)
    window = Window.partitionBy(key).orderBy("slot")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn(
            "breaks", F.col("started_at") > add_duration(previous_max_end, max_gap)
        )
        .withColumn("stretch", F.count_if("breaks").over(window))
        .groupBy(key, "stretch")
        .agg(*merge_aggs)
        .drop("stretch")
    )


def sum_spans_by_day(
    spans_df: DataFrame,
    group_cols: Sequence[str],
    amount_cols: Sequence[str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Sum ``amount_cols`` for each group and ``day`` over the spans active on that day.

    A span runs from ``from_day`` (inclusive) to ``until_day`` (exclusive, null while open). Instead of
    being exploded by day, each span emits a positive delta at its start and a negative one at its end,
    so a group's window holds at most one row per day. Days with no active span are omitted.
    """
    exclusive_end = F.lit(last_day + timedelta(days=1))
    start = F.greatest("from_day", F.lit(first_day))
    end = F.least("until_day", exclusive_end)
    deltas_df = (
        spans_df.filter(F.col("from_day").isNotNull() & (start < end))
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy(
            *group_cols,
            F.when(F.col("sign") > 0, start).otherwise(end).alias("changed_on"),
        )
        .agg(
            F.sum("sign").alias("open_spans"),
            *(
                F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c)
                for c in amount_cols
            ),
        )
    )
    window = Window.partitionBy(*group_cols).orderBy("changed_on")
    running_totals_df = deltas_df.select(
        *group_cols,
        "changed_on",
        F.date_sub(F.lead("changed_on").over(window), 1).alias("lasts_through"),
        *(
            F.sum(name).over(window).alias(name)
            for name in ["open_spans", *amount_cols]
        ),
    )
    day = F.explode(F.sequence("changed_on", "lasts_through")).alias("day")
    return running_totals_df.filter(F.col("open_spans") > 0).select(
        *group_cols, day, *amount_cols
    )
