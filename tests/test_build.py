"""End-to-end build tests: the quality gate, check results, resuming, and reports on the built warehouse."""

import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.sample_shops import SMALL_PERIOD
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    physical_plan,
    collect_rows,
)
from tillworks.models.facts import FACT
from tillworks.models.raw import raw_name
from tillworks.models.shop import open_shop_models
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.plans import marts
from tillworks.plans.build import (
    CHECK_RESULTS_TABLE,
    Build,
    build_in_catalog,
    build_warehouse,
    build_warehouse_gated,
)
from tillworks.plans.load import ingest_raw_layer
from tillworks.plans.stage import stg_events, stg_order_items
from tillworks.quality.source_audits import audit_row_counts
from tillworks.reports.sales import margin_eraser_share
from tillworks.reports.traffic import session_conversion_rate
from tillworks.sources.folders import Folder
from tillworks.sources.tables import TABLES, read_source

# Order item 19 falls after this period, so the small dataset has no data quality violations in it.
CLEAN_PERIOD = Period.of("2024-01-01", "2024-05-01")
STORED_TABLES = [*map(raw_name, TABLES), FACT]


def get_table_attempts(warehouse):
    return {name: warehouse.labels(name)["attempt"] for name in STORED_TABLES}


def test_blocked_builds_leave_published_data_unchanged(spark, small):
    build_log_df = build_warehouse_gated(
        spark, small, [SMALL_PERIOD, CLEAN_PERIOD, SMALL_PERIOD]
    )

    assert sorted(build_log_df.collect()) == [
        (1, 1, 1, False, None, None, None),
        (2, 0, 0, True, 0, 5, 220.0),
        (3, 1, 1, False, None, 5, 220.0),
    ]


def test_only_checks_on_fact_table_inputs_block_publishing(spark, typical):
    period = Period.of("2024-07-01", "2025-01-01")
    result = build_warehouse(spark, typical, None, period.cutoff, period.as_of)

    assert result.published
    assert "relationships(stg_order_items.product_id)" in map(str, result.failed())
    assert_same_rows(
        result.warehouse.read(CHECK_RESULTS_TABLE),
        run_reference_sql("check_results", typical, period),
    )


def test_ungated_build_records_all_checks_and_serves_reports(spark, messy, target):
    result = build_warehouse(
        spark, messy, target, DEFAULT_PERIOD.cutoff, DEFAULT_PERIOD.as_of, gated=False
    )

    assert len(result.failures) == 29
    assert_same_rows(
        result.warehouse.read(CHECK_RESULTS_TABLE),
        run_reference_sql("check_results", messy),
    )
    assert_same_rows(
        margin_eraser_share(spark, target),
        run_reference_sql("margin_eraser_share", messy),
    )
    assert_same_rows(
        audit_row_counts(spark, target), run_reference_sql("audit_row_counts", messy)
    )
    with pytest.raises(ValueError, match="fct_order_items was built for"):
        margin_eraser_share(spark, target, SMALL_PERIOD)


def test_shorter_period_prunes_raw_layer_partitions(spark, settings, messy, target):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    ingest_raw_layer(spark, messy, target=target)
    short_period = Period.of("2025-04-02 00:20", "2025-06-01")
    events_df = stg_events(spark, target, short_period)

    assert_same_rows(events_df, run_reference_sql("stg_events", messy, short_period))
    assert_same_rows(
        stg_order_items(spark, target, short_period),
        run_reference_sql("stg_order_items", messy, short_period),
    )
    assert re.search(
        r"PartitionFilters: [^]]*>= 2025-04-02[^]]*<= 2025-05-31",
        physical_plan(events_df),
    )
    with pytest.raises(ValueError, match="raw_events starts at 2024-01-01"):
        stg_events(spark, target, Period.of("2023-01-01", short_period.as_of))


def test_as_of_defaults_to_now(spark, small, target):
    started_at = datetime.now(UTC)
    result = build_warehouse(spark, small, target, "2024-01-01")

    assert started_at <= result.period.as_of <= datetime.now(UTC)
    assert result.warehouse.labels(FACT)["as_of"] == result.period.as_of.isoformat()
    assert result.warehouse.read(FACT).count() == 8


def test_views_use_current_time_unless_as_of_is_set(spark, small, target):
    def get_row_counts():
        return [session.table(name).count() for name in ("stg_orders", FACT)]

    session = spark.newSession()
    session.sql("DECLARE VARIABLE moment = TIMESTAMP_LTZ '2024-05-01 00:00:00Z'")
    result = build_warehouse(session, small, target, "2024-01-01", clock="moment")
    assert (result.period, get_row_counts()) == (CLEAN_PERIOD, [2, 5])

    session.sql("SET VARIABLE moment = TIMESTAMP_LTZ '2024-06-01 00:00:00Z'")
    assert get_row_counts() == [3, 5]

    build_warehouse(
        session, small, target, "2024-01-01", "2024-05-01", resume=True, clock="moment"
    )
    assert get_row_counts() == [2, 5]


def test_new_session_reads_last_published_fact_table_after_blocked_build(
    spark, small, target
):
    marts.fct_order_items(spark, small, CLEAN_PERIOD, target)
    session = spark.newSession()

    assert not build_warehouse(
        session, small, target, SMALL_PERIOD.cutoff, SMALL_PERIOD.as_of
    ).published
    assert session.table(FACT).count() == 5


def test_build_from_mixed_format_catalog_tables_matches_file_based_build(
    spark, messy, target
):
    spark.sql("CREATE SCHEMA shop_source")
    for table in TABLES:
        file_format = "orc" if table == "products" else "parquet"
        read_source(spark, messy, table).write.saveAsTable(
            f"shop_source.{table}", file_format
        )

    build_in_catalog(spark, "shop_source", "shop_built", SMALL_PERIOD, target)
    published = build_in_catalog(
        spark, "shop_source", "shop_built", target=target
    ).collect()

    assert len(published) == 15
    for name, layer, is_view, row_count, _ in published:
        assert_same_rows(
            spark.table(f"shop_built.{name}"),
            expected := run_reference_sql(name, messy),
        )
        assert (is_view, row_count) == (layer == "staging", len(expected))
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        build_in_catalog(spark, "shop_built", "default")


def test_catalog_timestamp_ntz_is_read_as_utc(spark):
    spark.sql("CREATE SCHEMA zoneless")
    spark.sql(
        "CREATE VIEW zoneless.orders AS SELECT TIMESTAMP_NTZ '2024-07-01 00:00:00.000001' AS created_at"
    )

    [order] = collect_rows(read_source(spark, "catalog:zoneless", "orders"))

    assert order["created_at"] == datetime(2024, 7, 1, microsecond=1, tzinfo=UTC)


def test_reports_read_materialized_marts_until_raw_tables_are_reloaded(
    spark, messy, target
):
    def get_input_tables():
        models = open_shop_models(spark, target, DEFAULT_PERIOD)
        dfs = session_conversion_rate(spark, target), models.customers, models.products
        return [
            {file.split("/warehouse/")[1].split("/")[0] for file in df.inputFiles()}
            for df in dfs
        ]

    ingest_raw_layer(spark, messy, target=target)
    for build_mart in (marts.fct_sessions, marts.dim_customers, marts.dim_products):
        build_mart(spark, target, target=target)

    assert get_input_tables() == [{"fct_sessions"}, {"dim_customers"}, {"dim_products"}]
    assert_same_rows(
        session_conversion_rate(spark, target),
        run_reference_sql("session_conversion_rate", messy),
    )
    for model in ("customers", "products"):
        assert_same_rows(
            *(
                getattr(open_shop_models(spark, path, DEFAULT_PERIOD), model)
                for path in (target, messy)
            )
        )

    ingest_raw_layer(spark, messy, target=target)
    assert get_input_tables() == [{"raw_events"}, {"raw_users"}, {"raw_products"}]


def test_resume_reuses_only_completed_tables(spark, messy, target, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    first_build = Build(spark, messy, target, DEFAULT_PERIOD)
    first_build.load(["orders", "order_items"])
    warehouse = first_build.warehouse
    order_files = sorted(warehouse.read("raw_orders").inputFiles())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_note", raise_interrupted)
        first_build.load(["inventory_items"])
    with pytest.raises(FileNotFoundError):
        warehouse.read("raw_inventory_items")

    Build(spark, messy, target, DEFAULT_PERIOD, resume=True).run(gated=False)

    assert get_table_attempts(warehouse) == dict.fromkeys(STORED_TABLES, 2) | {
        "raw_orders": 1,
        "raw_order_items": 1,
    }
    assert sorted(warehouse.read("raw_orders").inputFiles()) == order_files
    for name in STORED_TABLES:
        assert_same_rows(warehouse.read(name), run_reference_sql(name, messy))


def test_resume_does_not_reuse_tables_built_for_another_period(spark, small, target):
    Build(spark, small, target, CLEAN_PERIOD).load()

    assert Build(spark, small, target, CLEAN_PERIOD, resume=True).kept.keys() == set(
        map(raw_name, TABLES)
    )
    assert not Build(spark, small, target, SMALL_PERIOD, resume=True).kept


def test_resume_does_not_reuse_table_with_missing_file(spark, small, target):
    Build(spark, small, target, CLEAN_PERIOD).load(["orders", "users"])
    next(Path(target, "raw_orders").rglob("*.parquet")).unlink()

    assert list(Build(spark, small, target, CLEAN_PERIOD, resume=True).kept) == [
        "raw_users"
    ]


def test_resume_reuses_fact_table_until_inputs_are_reloaded(spark, small, target):
    first_build = Build(spark, small, target, CLEAN_PERIOD)
    first_build.load()
    first_build.store_fact()

    Build(spark, small, target, CLEAN_PERIOD, resume=True).store_fact()
    assert get_table_attempts(first_build.warehouse)[FACT] == 1

    first_build.load(["orders"])
    Build(spark, small, target, CLEAN_PERIOD, resume=True).store_fact()
    assert get_table_attempts(first_build.warehouse)[FACT] == 2
