"""Test that streaming jobs match their batch results regardless of arrival order or restarts."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.sample_shops import SMALL_PERIOD, messy_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    append_source_file,
    run_reference_sql,
    physical_plan,
    collect_rows,
    write_source,
)
from tillworks.period import utc_instant
from tillworks.sources.folders import Folder
from tillworks.sources.increments import AppendedTable, IncrementalTable, MergedTable
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming import clickstream, orders

# (job, reference SQL name, last table written in each micro-batch, streaming source tables)
STREAMS = [
    (clickstream.stream_stage_events, "stg_events", None, ["events"]),
    (clickstream.stream_hourly_traffic, "hourly_traffic", "hourly_traffic", ["events"]),
    (
        clickstream.stream_customer_visits,
        "customer_visits",
        "customer_visits",
        ["events"],
    ),
    (
        orders.stream_fct_order_items,
        "fct_order_items",
        "live_order_items",
        ["orders", "order_items"],
    ),
    (orders.stream_daily_revenue, "daily_revenue", "daily_revenue", ["order_items"]),
    (
        orders.stream_item_checks,
        "quarantined_order_items",
        "quarantined_order_items",
        ["order_items"],
    ),
]


@pytest.mark.parametrize(
    ("job", "statement", "last_written", "streamed"),
    STREAMS,
    ids=[s[1] for s in STREAMS],
)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, tmp_path, target, monkeypatch, job, statement, last_written, streamed
):
    source = str(tmp_path)
    tables = messy_tables()
    original_write_note = Folder.write_note

    def crash_before_commit(folder, name, note):
        if folder.path.endswith(f"/{last_written}/_runs"):
            raise InterruptedError("simulated crash")
        original_write_note(folder, name, note)

    for table in tables.keys() - streamed:
        append_source_file(source, table, tables[table])
    for batch_index in range(3):
        for table in streamed:
            append_source_file(source, table, tables[table][batch_index::3])
        if batch_index == 1 and last_written:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="simulated crash"
            ):
                patched.setattr(Folder, "write_note", crash_before_commit)
                job(spark, source, target=target)
        else:
            assert_same_rows(
                job(spark, source, target=target), run_reference_sql(statement, source)
            )

    assert_same_rows(
        job(spark, source, target=target), run_reference_sql(statement, source)
    )


def test_replaying_uncommitted_batch_does_not_duplicate_staged_events(
    spark, tmp_path, target
):
    source = str(tmp_path)
    events = messy_tables()["events"]
    for batch_index in range(2):
        append_source_file(source, "events", events[batch_index::2])
        clickstream.stream_stage_events(spark, source, target=target)
    # Simulate a crash: keep the batch's data files but remove its commit from the sink and checkpoint logs.
    for log_dir in (
        "live_events/_spark_metadata",
        "_streams/live_events/checkpoint/commits",
    ):
        for name in ("1", ".1.crc"):
            Path(target, log_dir, name).unlink(missing_ok=name != "1")

    assert_same_rows(
        clickstream.stream_stage_events(spark, source, target=target),
        run_reference_sql("stg_events", source),
    )


@pytest.mark.parametrize(
    ("job", "statement", "history"),
    [
        (clickstream.stream_hourly_traffic, "hourly_traffic", "_arrived/events"),
        (clickstream.stream_customer_visits, "customer_visits", "customer_visits"),
        (orders.stream_fct_order_items, "fct_order_items", "_arrived/orders"),
    ],
)
def test_late_batch_reads_and_writes_only_affected_partition(
    spark, tmp_path, target, monkeypatch, job, statement, history
):
    source = write_source(tmp_path, {})
    original_scan = IncrementalTable._scan
    scanned_partitions = set()

    def append_monthly_rows(*months):
        rows = [
            {
                "user_id": 1,
                "order_id": m << 20,
                "created_at": utc_instant(f"2024-{m:02}-15"),
            }
            for m in months
        ]
        for table in ("events", "orders", "order_items"):
            append_source_file(
                source, table, [row | {"id": len(months)} for row in rows]
            )

    def scan_spy(table, schema, partitions):
        df = original_scan(table, schema, partitions)
        if table.name == history and partitions is not None:
            scanned_partitions.update(
                file.split(f"/{history}/")[1].split("/")[0] for file in df.inputFiles()
            )
        return df

    append_monthly_rows(*range(1, 11))
    job(spark, source, target=target)
    files_before = set(Path(target, history).rglob("*.parquet"))
    append_monthly_rows(3)
    monkeypatch.setattr(IncrementalTable, "_scan", scan_spy)

    assert_same_rows(
        job(spark, source, target=target), run_reference_sql(statement, source)
    )
    changed_files = files_before ^ set(Path(target, history).rglob("*.parquet"))
    assert len(scanned_partitions) == 1
    assert {
        file.relative_to(Path(target, history)).parts[0] for file in changed_files
    } == scanned_partitions


def test_appending_new_events_to_history_shuffles_once(
    spark, tmp_path, target, monkeypatch
):
    original_checkpoint = clickstream.checkpointed_with
    original_write = DataFrameWriter.parquet
    plans = []

    def checkpoint_spy(df, **aggregates):
        plans.append(physical_plan(df))
        return original_checkpoint(df, **aggregates)

    def write_spy(writer, path, **options):
        if path.endswith("/_arrived/events"):
            plans.append(physical_plan(writer._df))
        original_write(writer, path, **options)

    append_source_file(
        tmp_path,
        "events",
        [
            {"id": event_id, "created_at": utc_instant("2024-03-01")}
            for event_id in (1, 1, 2)
        ],
    )
    monkeypatch.setattr(clickstream, "checkpointed_with", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)

    assert (
        clickstream.stream_hourly_traffic(spark, str(tmp_path), target=target)
        .first()
        .event_count
        == 2
    )
    assert [plan.count("Exchange") for plan in plans] == [1, 0]


def test_deduplicates_events_with_nulls_across_tasks_and_batches(
    spark, tmp_path, target, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"})
    source = str(tmp_path)
    start = utc_instant("2024-03-01")
    for hours in ([], [-1, 0], [-30, 0, 1, 30]):
        events = [
            {
                "id": event_id,
                "created_at": start + timedelta(hours=hour),
                "event_type": event_type,
                "traffic_source": channel,
            }
            for hour in hours
            for event_id in (None, 1, 2)
            for event_type in (None, "", "cart", "purchase")
            for channel in (None, "", "Email")
        ]
        for _ in range(2):
            append_source_file(source, "events", [*events, {}])

        result_df = clickstream.stream_hourly_traffic(spark, source, target=target)
        assert_same_rows(result_df, run_reference_sql("hourly_traffic", source))


@pytest.mark.parametrize(
    "event_id", ["id", "greatest(id, 20000)"], ids=["one instant", "one event"]
)
def test_deduplication_balances_skew_and_scales_partitions_with_batch_size(
    spark, settings, monkeypatch, event_id
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k"})
    monkeypatch.setattr("tillworks.operators.joins.ONE_TASK_BYTES", 1000)
    monkeypatch.setattr("tillworks.operators.joins.ONE_TASK_ROWS", 1000)
    events_df = spark.range(40_000).selectExpr(
        f"{event_id} AS event_id", "greatest(id, 20000) AS microsecond"
    )

    deduplicated_df = clickstream._deduplicate_events(events_df, least_tasks=1)

    partition_sizes = [
        size
        for _, size in deduplicated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == events_df.distinct().count()
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 3 * min(partition_sizes)


def test_late_event_merges_into_visit_started_days_earlier(spark, tmp_path, target):
    start = utc_instant("2024-03-01")
    for minutes in (range(0, 6000, 30), [5000, 6000]):
        append_source_file(
            tmp_path,
            "events",
            [
                {"user_id": 1, "created_at": start + timedelta(minutes=m)}
                for m in minutes
            ],
        )
        [visit] = collect_rows(
            clickstream.stream_customer_visits(spark, str(tmp_path), target=target)
        )

    assert (visit["event_count"], visit["ended_at"] - start) == (
        202,
        timedelta(minutes=6000),
    )


def test_late_event_merges_two_visits_across_month_boundary(spark, tmp_path, target):
    def ingest_and_collect_visits(*minutes):
        timestamps = [midnight + timedelta(minutes=minute) for minute in minutes]
        append_source_file(
            tmp_path, "events", [{"user_id": 1, "created_at": ts} for ts in timestamps]
        )
        return collect_rows(
            clickstream.stream_customer_visits(spark, str(tmp_path), target=target)
        )

    midnight = utc_instant("2024-03-01")

    assert len(ingest_and_collect_visits(-30, 30)) == 2
    assert len(ingest_and_collect_visits()) == 2
    [visit] = ingest_and_collect_visits(0)
    assert (visit["event_count"], visit["ended_at"] - visit["started_at"]) == (
        3,
        timedelta(hours=1),
    )


def test_backlog_is_split_into_batches_and_old_files_are_not_skipped(
    spark, tmp_path, target, monkeypatch
):
    def append_event(event_id):
        return append_source_file(
            tmp_path,
            "events",
            [{"id": event_id, "created_at": utc_instant("2024-03-01")}],
        )

    monkeypatch.setattr("tillworks.sources.tables.BATCH_BYTES_PER_CORE", 1)
    for event_id in (1, 1, 2):
        append_event(event_id)
    assert (
        clickstream.stream_hourly_traffic(spark, str(tmp_path), target=target)
        .first()
        .event_count
        == 2
    )
    assert (
        MergedTable(Warehouse(spark, target), "hourly_traffic", "month").next_run == 3
    )

    os.utime(append_event(3), (1, 1))
    assert (
        clickstream.stream_hourly_traffic(spark, str(tmp_path), target=target)
        .first()
        .event_count
        == 3
    )


def test_order_item_is_buffered_until_its_order_arrives(spark, tmp_path, target):
    placed_at = utc_instant("2024-03-01")
    append_source_file(tmp_path, "inventory_items", [])
    append_source_file(tmp_path, "orders", [])
    append_source_file(
        tmp_path,
        "order_items",
        [{"id": 1, "order_id": 9, "created_at": placed_at + timedelta(days=400)}],
    )
    assert (
        orders.stream_fct_order_items(spark, str(tmp_path), target=target).count() == 0
    )

    append_source_file(tmp_path, "orders", [{"order_id": 9, "created_at": placed_at}])
    [order_item] = orders.stream_fct_order_items(
        spark, str(tmp_path), target=target
    ).collect()
    assert (
        order_item.order_item_id,
        order_item.order_date,
        order_item.product_cost,
    ) == (1, placed_at.date(), None)


def test_every_order_item_is_accepted_or_quarantined(spark, messy, target):
    orders.stream_item_checks(spark, messy, target)
    accepted_df, quarantined_df = (
        AppendedTable(Warehouse(spark, target), f"{status}_order_items").read()
        for status in ("accepted", "quarantined")
    )
    source_items = arrow_table("order_items", messy_tables()["order_items"])

    assert_same_rows(
        accepted_df.union(quarantined_df.drop("reason")),
        source_items.rename_columns(accepted_df.columns),
    )


def test_rejects_restart_with_different_period(spark, small, target):
    clickstream.stream_stage_events(spark, small, SMALL_PERIOD, target)

    with pytest.raises(ValueError, match="another period"):
        clickstream.stream_stage_events(spark, small, target=target)


def test_rejects_existing_table_without_checkpoint(spark, small, target):
    AppendedTable(Warehouse(spark, target), "live_order_items").append(
        0, spark.range(1)
    )

    with pytest.raises(ValueError, match="without the checkpoint"):
        orders.stream_fct_order_items(spark, small, target=target)


def test_missing_source_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="src_events"):
        clickstream.stream_stage_events(spark, str(tmp_path))
