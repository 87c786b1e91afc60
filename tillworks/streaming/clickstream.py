"""Streaming jobs that incrementally update tables from clickstream events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import hour_start, add_duration, utc_date, utc_month
from tillworks.operators.joins import (
    estimate_size_bytes,
    find_hot_keys,
    prefilter_by_keys,
)
from tillworks.operators.time_ranges import merge_intervals
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.session import get_target_partition_bytes
from tillworks.sources.increments import AppendedTable, MergedTable, id_bucket
from tillworks.sources.scratch import checkpoint_eagerly, checkpointed_with
from tillworks.sources.warehouse import (
    DAY_COLUMN,
    NO_CHECKSUM_FILES,
    TableLayout,
    Warehouse,
)
from tillworks.streaming.runner import StreamRunner, read_staged_stream

VISIT_INACTIVITY_GAP = timedelta(minutes=30)
CUSTOMER_BUCKETS = 16
# Rough estimate: rows are several times larger in memory than in Parquet, and deduplication holds them twice.
DECOMPRESSION_FACTOR = 8


def stream_stage_events(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Stage incoming events without IP addresses, writing each row exactly once, partitioned by UTC day."""
    warehouse = Warehouse(spark, target)
    name = "live_events"
    staged = read_staged_stream(spark, source, "events", period)
    # Streaming has no AQE to split a skewed day, so range-partition by input split as well.
    dated = (
        TableLayout(dated_by="event_at")
        .with_folder(staged)
        .withColumn("split", F.spark_partition_id())
    )
    events = dated.repartitionByRange(
        spark.sparkContext.defaultParallelism, DAY_COLUMN, "split"
    ).drop("split")
    writer = events.writeStream.format("parquet").partitionBy(DAY_COLUMN)
    StreamRunner(warehouse, name, period).catch_up(
        writer.options(path=warehouse.path(name), **NO_CHECKSUM_FILES)
    )
    return (
        spark.read.schema(events.schema).parquet(warehouse.path(name)).drop(DAY_COLUMN)
    )


def stream_hourly_traffic(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Maintain hourly event, cart and purchase counts per traffic source, ignoring redelivered events.

    Counted events are stored by day, so duplicates are detected however late they arrive. Only events
    at or before the latest counted timestamp can be duplicates, so only their partitions are read.
    """
    warehouse = Warehouse(spark, target)
    table = MergedTable(warehouse, "hourly_traffic", partition="month")
    processed = AppendedTable(warehouse, "_arrived/events", partition="day")
    key_cols = ["month", "hour_start", "traffic_source"]
    count_exprs = {
        "event_count": F.count("*"),
        "cart_events": F.count_if(F.col("event_type") == "cart"),
        "purchase_events": F.count_if(F.col("event_type") == "purchase"),
    }

    def process_batch(batch: DataFrame, run: int) -> None:
        # The first batch is a backfill: even a small one has enough daily partitions to write on every core.
        min_partitions = 1 if run else spark.sparkContext.defaultParallelism
        new_events = _deduplicate_events(batch, min_partitions)
        max_ts = processed.labels(run - 1).get("newest")
        if max_ts is not None:
            late = checkpoint_eagerly(batch.filter(F.col("microsecond") <= max_ts))
            seen = prefilter_by_keys(
                processed.read(range(run), processed.partitions_of(late)),
                late,
                "microsecond",
            )
            new_events = new_events.filter(F.col("microsecond") > max_ts).union(
                late.subtract(seen).hint("rebalance", "day")
            )
        new_events, metrics = checkpointed_with(
            new_events, newest=F.greatest(F.max("microsecond"), F.lit(max_ts))
        )
        processed.append(run, new_events, arranged=True, **metrics)
        event_time = F.timestamp_micros("microsecond")
        windowed = new_events.withColumns(
            {"month": utc_month(event_time), "hour_start": hour_start(event_time)}
        )
        changes = windowed.groupBy(key_cols).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        table.upsert(
            run, changes, key_cols, {name: F.sum(name) for name in count_exprs}
        )

    # These columns form the deduplication key.
    events = read_staged_stream(spark, source, "events", period).select(
        "event_id",
        F.unix_micros("event_at").alias("microsecond"),
        "event_type",
        "traffic_source",
        utc_date("event_at").alias("day"),
    )
    StreamRunner(warehouse, table.name, period).for_each_batch(events, process_batch)
    return table.read().drop("month")


def _deduplicate_events(events: DataFrame, least_tasks: int) -> DataFrame:
    """Deduplicate events and range-partition them by event time.

    A single shuffle co-locates duplicates and events from the same hour or day. The ranges have
    similar row counts, so a skewed day, hour or timestamp is split. Duplicates of a single event
    cannot be split, so hot keys that could overload a task are deduplicated first.
    """
    num_partitions = max(
        least_tasks,
        estimate_size_bytes(events)
        * DECOMPRESSION_FACTOR
        // get_target_partition_bytes(events.sparkSession)
        + 1,
    )
    if hot_keys := find_hot_keys(events, "microsecond"):
        is_hot_key = F.col("microsecond").isin(hot_keys)
        events = events.filter(~is_hot_key).union(events.filter(is_hot_key).distinct())
    return events.repartitionByRange(
        num_partitions, "microsecond", "event_id"
    ).distinct()


def _build_visits(intervals: DataFrame) -> DataFrame:
    visits = merge_intervals(
        intervals,
        "customer_id",
        VISIT_INACTIVITY_GAP,
        ["event_count", "purchase_events"],
    )
    return checkpoint_eagerly(
        visits.withColumn("part", _visit_partition_key(utc_date("started_at")))
    )


def _visit_partition_key(day: Column) -> Column:
    """Build a visit's partition key from its start day and customer bucket."""
    return F.concat_ws(
        "_", F.unix_date(day), id_bucket("customer_id", CUSTOMER_BUCKETS)
    )


def merge_visits(table: MergedTable, events: DataFrame, run: int) -> None:
    """Merge a batch of staged events into the visits table, extending or combining existing visits as needed.

    Visits are partitioned by start day, so a batch reads its own days and those immediately before.
    The few partitions containing longer visits are tracked in the table's labels with their latest end day.
    """
    table.finish_saved_run()
    if run < table.next_run:
        return
    visits = _build_visits(
        events.select(
            "customer_id",
            F.col("event_at").alias("started_at"),
            F.col("event_at").alias("ended_at"),
            F.lit(1).alias("event_count"),
            F.col("event_type")
            .eqNullSafe("purchase")
            .cast("int")
            .alias("purchase_events"),
        )
    )
    last_days, output_df, partitions = table.labels().get("last_days", {}), visits, []
    if run:
        bounds = visits.groupBy(F.col("customer_id").alias("visitor")).agg(
            add_duration(F.min("started_at"), -VISIT_INACTIVITY_GAP).alias("earliest"),
            add_duration(F.max("ended_at"), VISIT_INACTIVITY_GAP).alias("latest"),
        )
        overlaps_bounds = F.expr(
            "customer_id = visitor AND ended_at >= earliest AND started_at <= latest"
        )
        candidates = table.read(_find_candidate_partitions(table, visits, last_days))
        affected = checkpoint_eagerly(
            visits.unionByName(candidates.join(bounds, overlaps_bounds, "left_semi"))
        )
        visits, partitions = _build_visits(affected), table.partitions_of(affected)
        output_df = visits.unionByName(
            table.read(partitions).join(bounds, overlaps_bounds, "left_anti")
        )

    long_visits = visits.filter(
        F.datediff(utc_date("ended_at"), utc_date("started_at")) > 1
    )
    for partition, last_day in (
        long_visits.groupBy("part")
        .agg(F.max(F.unix_date(utc_date("ended_at"))))
        .collect()
    ):
        last_days[partition] = max(last_day, last_days.get(partition, last_day))
    table.rewrite(run, visits, lambda: (output_df, partitions), last_days=last_days)


def _find_candidate_partitions(
    table: MergedTable, visits: DataFrame, last_days: dict[str, int]
) -> set[str]:
    """Return the partitions that may contain a stored visit within the inactivity gap of any of ``visits``."""
    first_day = utc_date(add_duration("started_at", -VISIT_INACTIVITY_GAP))
    last_day = utc_date(add_duration("ended_at", VISIT_INACTIVITY_GAP))
    partition_keys = F.transform(
        F.sequence(F.date_sub(first_day, 1), last_day), _visit_partition_key
    )
    candidates = set(
        table.partitions_of(visits.select(F.explode(partition_keys).alias("part")))
    )

    def overlaps_candidates(partition: str) -> bool:
        start_day, bucket = partition.split("_")
        return any(
            f"{day}_{bucket}" in candidates
            for day in range(int(start_day), last_days[partition] + 1)
        )

    return candidates | set(filter(overlaps_candidates, last_days))


def stream_customer_visits(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Sessionize each signed-in customer's events into visits, split by more than 30 minutes of inactivity.

    The output table is the job's only state. Visits are never finalized, so late events can still be merged.
    """
    warehouse = Warehouse(spark, target)
    table = MergedTable(warehouse, "customer_visits", partition="part")
    events = read_staged_stream(spark, source, "events", period).filter(
        F.isnotnull("customer_id")
    )
    StreamRunner(warehouse, table.name, period).for_each_batch(
        events.select("customer_id", "event_at", "event_type"),
        lambda batch, run: merge_visits(table, batch, run),
    )
    return table.read().drop("part")
