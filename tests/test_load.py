"""Tests for raw layer storage, table overwrites and staging views."""

import hashlib
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.sample_shops import SMALL_PERIOD, messy_tables, small_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    append_source_file,
    run_reference_sql,
    physical_plan,
    collect_rows,
    write_source,
)
from tillworks.models.raw import LAYOUTS
from tillworks.period import DEFAULT_PERIOD, Period, utc_instant
from tillworks.plans import extracts, load, marts, stage
from tillworks.sources.folders import Folder
from tillworks.sources.warehouse import Warehouse


def list_day_partitions(target, table):
    return sorted(
        folder.name.split("=")[1]
        for folder in Path(target, table).glob("partition_day=*")
    )


def test_order_items_are_partitioned_by_utc_day_including_null_dates(
    spark, tmp_path, target
):
    tables = small_tables()
    tables["order_items"].append({"id": 20, "order_id": 2})
    load.ingest_order_items(spark, write_source(tmp_path, tables), SMALL_PERIOD, target)

    expected_days = [
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2024-05-31",
        "2024-06-02",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assert list_day_partitions(target, "raw_order_items") == expected_days


def read_keys_by_file(target, table, key):
    return [
        pq.read_table(file)[key].to_pylist()
        for file in Path(target, table).rglob("*.parquet")
    ]


@pytest.fixture
def tiny_files(monkeypatch, many_partitions):
    monkeypatch.setattr("tillworks.sources.warehouse.BYTES_PER_BUCKET", 20)


@pytest.mark.parametrize(
    ("job", "table", "stored", "key"),
    [
        (load.ingest_events, "events", "raw_events", "user_id"),
        (load.ingest_orders, "orders", "raw_orders", "user_id"),
        (load.ingest_users, "users", "raw_users", "id"),
        (extracts.sink_clustered, "order_items", "extract_order_items", "order_id"),
    ],
)
def test_large_table_or_partition_is_split_into_sorted_files_with_disjoint_keys(
    spark, tmp_path, target, tiny_files, job, table, stored, key
):
    noon = utc_instant("2024-03-01 12:00")
    rows = [
        {key: n * 7919 % 500, "created_at": noon + timedelta(seconds=n)}
        for n in range(4000)
    ]
    job(spark, write_source(tmp_path, {table: rows}), target=target)

    keys_by_file = read_keys_by_file(target, stored, key)
    assert len(keys_by_file) > 1
    assert all(keys == sorted(keys) for keys in keys_by_file)
    assert sum(len(set(keys)) for keys in keys_by_file) == 500


def test_skewed_customer_day_is_split_across_tasks(spark, settings, tmp_path, target):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    for _ in range(8):
        events = [
            {"id": n, "user_id": 1, "created_at": utc_instant("2024-03-01")}
            for n in range(500)
        ]
        append_source_file(tmp_path, "events", events)
    load.ingest_events(spark, str(tmp_path), target=target)

    assert len(read_keys_by_file(target, "raw_events", "user_id")) > 1


def test_write_with_layout_scans_input_once(spark, target):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: read_count.add(1) or value, "long"
    ).asNondeterministic()
    df = spark.range(100).select(
        counting_udf("id").alias("user_id"),
        F.timestamp_seconds("id").alias("created_at"),
    )

    Warehouse(spark, target).replace("events", df, LAYOUTS["events"])

    assert read_count.value == 100


def test_sinks_write_and_overwrite_tables(spark, small, empty, target):
    extracts.sink_date_partitioned(spark, small, target=target)
    expected_days = {
        order["created_at"].date().isoformat() for order in small_tables()["orders"]
    }
    assert list_day_partitions(target, "extract_orders") == sorted(expected_days)

    extracts.sink_replace(spark, empty, target=target)
    assert list_day_partitions(target, "extract_orders") == []
    assert Warehouse(spark, target).read("extract_orders").count() == 0


@pytest.mark.parametrize(
    "name",
    ["dim_customers", "dim_products", "fct_orders", "fct_sessions", "kpi_summary"],
)
def test_marts_are_written_and_overwritten(spark, small, messy, target, name):
    for source in (messy, small):
        getattr(marts, name)(spark, source, target=target)

        assert_same_rows(
            Warehouse(spark, target).read(name), run_reference_sql(name, source)
        )


def test_fact_table_is_partitioned_by_month(spark, small, target):
    months = {
        row.order_date.replace(day=1)
        for row in marts.fct_order_items(spark, small, target=target).collect()
    }

    assert {path.name for path in Path(target).glob("fct_order_items/*=*")} == {
        f"partition_month={m}" for m in months
    }
    february_df = Warehouse(spark, target).read(
        "fct_order_items", date(2024, 2, 10), date(2024, 2, 29)
    )
    assert {row.order_date.month for row in february_df.collect()} == {2}


def test_failed_write_leaves_previous_table_readable(spark, small, target):
    warehouse = Warehouse(spark, target)
    fact_df = marts.publish_mart_table(spark, small, target=target)
    failing_df = spark.range(0, 4000, numPartitions=4).filter(
        F.isnull(F.assert_true(F.col("id") < 3999, "disk full"))
    )

    with pytest.raises(Exception, match="disk full"):
        warehouse.replace("fct_order_items", failing_df)

    for df in (
        fact_df,
        warehouse.read("fct_order_items"),
        spark.table("fct_order_items"),
    ):
        assert_same_rows(df, run_reference_sql("fct_order_items", small))
    assert warehouse.leftovers() == []


def test_table_swap_recovers_from_crash_between_renames(spark, target, monkeypatch):
    warehouse = Warehouse(spark, target)
    original_move_to = Folder.move_to
    warehouse.replace("numbers", spark.range(1))

    def crash_on_incoming_move(folder, destination):
        if "/_incoming/" in folder.path:
            raise InterruptedError
        original_move_to(folder, destination)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "move_to", crash_on_incoming_move)
        warehouse.replace("numbers", spark.range(2))

    assert warehouse.read("numbers").count() == 2
    assert warehouse.publish("numbers", spark.range(3)).count() == 3


def test_overwrite_retains_table_version_from_previous_run(spark, target, monkeypatch):
    warehouse = Warehouse(spark, target)
    warehouse.replace("numbers", spark.range(1))
    monkeypatch.setattr("tillworks.sources.warehouse._own_versions", set())

    for row_count in (2, 3):
        warehouse.replace("numbers", spark.range(row_count))

    assert [
        spark.read.parquet(folder.path).count() for folder in warehouse.leftovers()
    ] == [1]


def test_date_range_read_prunes_partitions(spark, small, target):
    load.ingest_orders(spark, small, SMALL_PERIOD, target)
    orders_df = Warehouse(spark, target).read(
        "raw_orders", date(2024, 2, 28), date(2024, 5, 31)
    )

    assert sorted(row.order_id for row in orders_df.collect()) == [3, 4]
    assert "PartitionFilters: [isnotnull(partition_day" in physical_plan(orders_df)


def test_reload_removes_stale_partitions_in_dynamic_overwrite_mode(
    spark, settings, small, target
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    from_may = Period.of("2024-05-01", SMALL_PERIOD.as_of)
    load.reload_raw_later_cutoff(
        spark, small, [SMALL_PERIOD, from_may, from_may], target
    )

    assert list_day_partitions(target, "raw_orders") == ["2024-05-31", "2024-06-01"]
    assert Warehouse(spark, target).read("raw_orders").count() == 2


def test_missing_source_fails_load_before_any_write(spark, tmp_path, target):
    for table, rows in small_tables().items():
        if table != "products":
            append_source_file(tmp_path, table, rows)

    with pytest.raises(AnalysisException, match="src_products"):
        load.ingest_raw_layer(spark, str(tmp_path), target=target)
    assert not list(Path(target).glob("raw_*"))


def test_rejects_target_with_unmanaged_files(spark, small, tmp_path):
    (tmp_path / "raw_orders").mkdir()

    with pytest.raises(FileExistsError, match="holds other files"):
        load.ingest_orders(spark, small, target=str(tmp_path))


def test_repair_overwrites_order_items_without_rewriting_orders(spark, small, target):
    warehouse = Warehouse(spark, target)
    load.ingest_orders(spark, small, SMALL_PERIOD, target)
    warehouse.replace(
        "raw_order_items",
        extracts.filter_since(spark, small, "order_items"),
        LAYOUTS["order_items"],
    )
    order_files = sorted(warehouse.read("raw_orders").inputFiles())

    report_df = load.repair_order_items(spark, small, target, SMALL_PERIOD)

    assert sorted(report_df.collect()) == [
        ("own_time", 8, 1, 0),
        ("parent_time", 8, 0, 1),
    ]
    assert sorted(warehouse.read("raw_orders").inputFiles()) == order_files


def test_views_match_staging_models_and_reflect_reload(spark, messy, target):
    stage.publish_staging_views(spark, messy, target=target)
    for view in ("stg_orders", "stg_users"):
        assert_same_rows(spark.table(view), run_reference_sql(view, messy))

    later_period = Period.of("2025-01-01", DEFAULT_PERIOD.as_of)
    load.ingest_orders(spark, messy, later_period, target)
    assert_same_rows(
        spark.table("stg_orders"), run_reference_sql("stg_orders", messy, later_period)
    )

    stage.create_staging_views(Warehouse(spark, target))
    assert_same_rows(
        spark.table("stg_orders"),
        run_reference_sql("stg_orders", messy, Period.of(later_period.cutoff)),
    )


def test_published_fact_table_reflects_rebuild(spark, small, target):
    marts.publish_mart_table(spark, small, SMALL_PERIOD, target)
    marts.fct_order_items(spark, small, DEFAULT_PERIOD, target)

    assert_same_rows(
        spark.table("fct_order_items"), run_reference_sql("fct_order_items", small)
    )


def test_new_source_column_is_loaded_to_raw_but_excluded_from_views(
    spark, tmp_path, target
):
    tables = small_tables()
    tables["users"] = arrow_table("users", tables["users"]).append_column(
        "nickname", pa.array(["x", "y", "z"])
    )
    view_columns_df = stage.publish_staging_views(
        spark, write_source(tmp_path, tables), target=target
    )

    assert "nickname" in Warehouse(spark, target).read("raw_users").columns
    excluded_columns = {
        "nickname",
        "first_name",
        "last_name",
        "email",
        "street_address",
        "ip_address",
    }
    assert not excluded_columns & {row.column_name for row in view_columns_df.collect()}


def test_missing_source_column_fails_view_creation(spark, tmp_path):
    tables = small_tables()
    tables["inventory_items"] = arrow_table(
        "inventory_items", tables["inventory_items"]
    ).drop_columns("cost")

    with pytest.raises(AnalysisException, match="cost"):
        stage.publish_staging_views(spark, write_source(tmp_path, tables))


@pytest.mark.parametrize(
    "copy",
    [
        extracts.source_scan,
        extracts.sink_replace,
        extracts.sink_date_partitioned,
        extracts.sink_clustered,
    ],
)
def test_copy_jobs_preserve_source_rows(spark, messy, copy):
    assert_same_rows(
        copy(spark, messy, "order_items"),
        arrow_table("order_items", messy_tables()["order_items"]),
    )


def test_extract_excludes_future_rows(spark, small):
    filtered_df = extracts.filter_not_future(spark, small, "orders", SMALL_PERIOD)

    assert sorted(row.order_id for row in filtered_df.collect()) == [1, 2, 3, 4]


def test_extract_hashes_pii_columns(spark, messy):
    def sha256_hex(text):
        return None if text is None else hashlib.sha256(text.encode()).hexdigest()

    expected = [
        {"id": user["id"], "city_hash": sha256_hex(user["city"])}
        for user in messy_tables()["users"]
    ]
    assert_same_rows(
        collect_rows(extracts.minimise_pii(spark, messy, keep=["id"], hashed=["city"])),
        expected,
    )


def test_rejects_unknown_source_table(spark, small):
    with pytest.raises(ValueError, match="unknown source table 'invoices'"):
        extracts.source_scan(spark, small, "invoices")
