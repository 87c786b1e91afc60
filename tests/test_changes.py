"""Tests for applying CDC logs and erasure requests to stored tables. All personal data is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    append_source_file,
    run_reference_sql,
    physical_plan,
    collect_rows,
    write_source,
)
from tillworks.models.changes import CdcShop, filter_to_orders
from tillworks.operators.rows import create_literal_df
from tillworks.period import utc_instant
from tillworks.plans.changes import (
    REFRESH_PERIODS,
    refresh_fact_changed_rows,
    snapshot_order_items,
)
from tillworks.plans.erasure import erase_customer, erase_customers
from tillworks.plans.load import ingest_events
from tillworks.reports.sales import revenue_bridge_by_month
from tillworks.sources.folders import Folder
from tillworks.sources.warehouse import Warehouse


def july_timestamp(day):
    return utc_instant(f"2025-07-{day:02}")


def test_interrupted_refresh_matches_full_build_after_each_step(
    spark, messy, target, stopped_before_note
):
    stopped_before_note(
        "1.json", lambda: refresh_fact_changed_rows(spark, messy, target=target)
    )

    intermediate_df = refresh_fact_changed_rows(
        spark, messy, REFRESH_PERIODS[:2], target
    )
    assert_same_rows(intermediate_df, CdcShop(spark, messy, REFRESH_PERIODS[1]).fact)
    final_df = refresh_fact_changed_rows(spark, messy, target=target)
    assert_same_rows(final_df, run_reference_sql("refresh_fact_changed_rows", messy))


def test_filter_to_orders_keeps_only_changes_for_lines_ever_in_those_orders(spark):
    deleted = [(1, None)]
    moved_out = [(2, 20)]
    moved_in_and_out = [(3, 10), (3, 30)]
    unrelated = [(4, 20), (0, 30)]
    lines_df = create_literal_df(
        spark,
        [(1, 10), (2, 10), (None, 10), (3, 20), (4, 20)],
        "id long, order_id long",
    )
    change_log_df = create_literal_df(
        spark,
        deleted + moved_out + moved_in_and_out + unrelated,
        "id long, order_id long",
    )

    filtered_df, changes_df = filter_to_orders(
        create_literal_df(spark, [(10,)], "order_id long"),
        lines_df,
        change_log_df,
        "id",
    )

    assert set(filtered_df.collect()) == {(1, 10), (2, 10), (None, 10)}
    assert sorted(changes_df.collect()) == deleted + moved_out + moved_in_and_out


def test_interrupted_snapshot_orders_late_arriving_changes_by_event_time(
    spark, tmp_path, target, stopped_before_note
):
    entries = [
        (5, 5, "Complete"),
        (7, 7, None),
        (9, 9, "Returned"),
        (3, 20, "Shipped"),
        (4, 21, "Complete"),
    ]
    changes = [
        {
            "change_id": change_id,
            "id": 1,
            "changed_at": july_timestamp(change_day),
            "arrived_at": july_timestamp(arrival_day),
            "status": status,
        }
        | {"operation": "upsert" if status else "delete"}
        for change_id, (change_day, arrival_day, status) in enumerate(entries)
    ]
    source = write_source(
        tmp_path,
        {
            "order_items": [{"id": 1, "status": "Processing"}],
            "order_item_changes": changes,
        },
    )
    stopped_before_note(
        "2.json", lambda: snapshot_order_items(spark, source, target=target)
    )

    versions = collect_rows(
        snapshot_order_items(spark, source, target=target).orderBy("version_number")
    )

    assert [
        (row["status"], row["valid_from"], row["valid_to"]) for row in versions
    ] == [
        ("Processing", None, july_timestamp(3)),
        ("Shipped", july_timestamp(3), july_timestamp(4)),
        ("Complete", july_timestamp(4), july_timestamp(7)),
        ("Returned", july_timestamp(9), None),
    ]


def test_erasure_rewrites_only_affected_files_in_all_versions_and_is_resumable(
    spark, tmp_path, target, monkeypatch
):
    def make_event(day, user_id, session_id):
        base_event = {
            "user_id": user_id,
            "session_id": session_id,
            "created_at": utc_instant(f"2024-03-0{day}"),
        }
        return base_event | {"ip_address": "192.0.2.1", "uri": "/cart#a?b"}

    def get_file_inodes():
        return {file: file.stat().st_ino for file in Path(target).rglob("*.parquet")}

    def interrupt_after_first_move(folder, name, path):
        original_move_over(folder, name, path)
        raise InterruptedError

    events = [
        make_event(1, 7, "a"),
        make_event(1, 8, "a"),
        make_event(2, None, "a"),
        make_event(2, 7, ""),
        make_event(3, None, ""),
    ]
    source = write_source(tmp_path, {"events": events})
    original_move_over = Folder.move_over
    erase_customer(spark, source, target=target)
    monkeypatch.setattr("tillworks.sources.warehouse._own_versions", set())
    ingest_events(spark, source, target=target)
    inodes_before = get_file_inodes()
    append_source_file(source, "erasure_requests", [{"user_id": 7}])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "move_over", interrupt_after_first_move)
        erase_customer(spark, source, target=target)

    assert_same_rows(
        erase_customer(spark, source, target=target),
        run_reference_sql("erase_customer", source),
    )
    inodes_after = get_file_inodes()
    assert inodes_after.keys() == inodes_before.keys()
    assert sorted(
        file.parent.name[-1]
        for file in inodes_after
        if inodes_after[file] != inodes_before[file]
    ) == ["1", "1", "2", "2"]
    [old_version] = Warehouse(spark, target).leftovers()
    assert (
        pq.read_table(old_version.path.removeprefix("file:"))["ip_address"].null_count
        == 3
    )
    erase_customer(spark, source, target=target)
    assert get_file_inodes() == inodes_after


def test_erasure_scans_events_once_to_find_files_and_once_to_rewrite(
    spark, tmp_path, target, monkeypatch
):
    def record_plans(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(physical_plan(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    base_event = {"session_id": "a", "ip_address": "192.0.2.1"}
    events = [
        base_event | {"user_id": user_id, "created_at": july_timestamp(day)}
        for day, user_id in [(1, None), (2, 7), (3, 8)]
    ]
    events_df = ingest_events(
        spark, write_source(tmp_path, {"events": events}), target=target
    )
    warehouse, plans = Warehouse(spark, target), []
    record_plans(type(events_df), "checkpoint", lambda df: df)
    record_plans(type(events_df), "collect", lambda df: df)
    record_plans(DataFrameWriter, "parquet", lambda writer: writer._df)

    erase_customers(warehouse, create_literal_df(spark, [(7,)], "user_id long"))

    assert sum(plan.count("FileScan") for plan in plans) == 2
    assert [
        row.user_id
        for row in warehouse.read("raw_events").dropna(subset="ip_address").collect()
    ] == [8]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_erasure_handles_null_keys_duplicates_and_already_redacted_rows(
    spark, tmp_path, target, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    to_erase = [
        (None, "a", "/?x"),
        (None, "a", "#"),
        (None, "b", "/#x"),
        (7, None, "/?x"),
        (9, "", "?"),
    ]
    already_redacted = [(7, "a", "/"), (9, "a", None), (9, "b", ""), (None, "b", "/")]
    unrelated = [
        (8, "a", "/?x"),
        (None, "A", "/?x"),
        (None, "", "/?x"),
        (None, None, "/?x"),
    ]
    events = [
        {
            "id": 1,
            "user_id": user_id,
            "session_id": session_id,
            "uri": uri,
            "created_at": july_timestamp(day),
        }
        for day, (user_id, session_id, uri) in enumerate(
            to_erase + already_redacted + unrelated, 1
        )
    ]
    requests = [{"user_id": user_id} for user_id in (7, 7, 9, 99, None)]
    source = write_source(
        tmp_path, {"events": events * 2, "erasure_requests": requests}
    )
    ingest_events(spark, source, target=target)
    inodes_before = {
        file: file.stat().st_ino for file in Path(target).rglob("*.parquet")
    }

    assert_same_rows(
        erase_customer(spark, source, target=target),
        run_reference_sql("erase_customer", source),
    )
    assert {
        int(file.parent.name[-2:])
        for file in inodes_before
        if file.stat().st_ino != inodes_before[file]
    } == {1, 2, 3, 4, 5}


def test_revenue_bridge_matches_hand_computed_values(spark, tmp_path):
    sales = {
        1: [(1, 10.0), (2, 30.0), (3, 5.0)],
        2: [(1, 12.0), (2, 30.0), (2, 30.0), (4, 7.0), (4, None)],
    }
    orders = [
        {"order_id": month, "created_at": utc_instant(f"2024-0{month}-10")}
        for month in sales
    ]
    lines = [
        row | {"product_id": p, "sale_price": price}
        for row in orders
        for p, price in sales[row["order_id"]]
    ]
    source = write_source(tmp_path, {"orders": orders, "order_items": lines})

    months = sorted(revenue_bridge_by_month(spark, source).collect())

    assert len(months) == 17
    assert months[0] == (date(2024, 2, 1), 45.0, 79.0, 20.0, 10.0, 2.0, 7.0, -5.0)
    assert months[1] == (date(2024, 3, 1), 79.0, 0.0, 0.0, 0.0, 0.0, 0.0, -79.0)
