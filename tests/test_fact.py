"""Tests for the revenue fact table, its metrics and its quality checks against hand-computed values."""

from datetime import date

import pytest

from tests.sample_shops import SMALL_PERIOD, small_tables
from tests.support import write_source
from tillworks.plans import marts, stage
from tillworks.quality import declared, fact_audits, source_audits
from tillworks.reports import metrics


def write_source_with_line_17_changes(tmp_path, **changes):
    tables = small_tables()
    next(line for line in tables["order_items"] if line["id"] == 17).update(changes)
    return write_source(tmp_path, tables)


def get_unexpected_failures(spark, source):
    """Return the failed checks, excluding the relationship check that the small dataset always fails."""
    report_df = declared.staging_quality_report(spark, source, SMALL_PERIOD).union(
        declared.mart_quality_report(spark, source, SMALL_PERIOD)
    )
    failed = {
        (row.model, row.column_name, row.check_name)
        for row in report_df.filter("NOT passed").collect()
    }
    failed.remove(("stg_order_items", "order_id", "relationships"))
    return failed


def test_fact_rows(spark, small):
    fact_df = marts.fct_order_items(spark, small, SMALL_PERIOD)
    actual_df = fact_df.drop(
        "order_id", "customer_id", "product_id", "status", "sale_price"
    ).orderBy("order_item_id")

    assert [tuple(row) for row in actual_df.collect()] == [
        (12, date(2024, 1, 1), None, None, None, False, False, 1, 4),
        (13, date(2024, 1, 1), 20, 30, 0.6, True, False, 3, 6),
        (14, date(2024, 2, 28), 5, -5, None, False, False, 1, None),
        (15, date(2024, 2, 28), 10, 30, 0.75, False, True, None, None),
        (16, date(2024, 2, 28), 12, 18, 0.6, False, False, 2, 5),
        (17, date(2024, 5, 31), 20, 60, 0.75, False, False, None, None),
    ]


def test_governed_metrics(spark, small):
    assert marts.kpi_summary(
        spark, small, SMALL_PERIOD
    ).first().asDict() == pytest.approx(
        {
            "gross_revenue": 300,
            "gross_profit": 133,
            "gross_margin_pct": 133 / 300,
            "return_rate_pct": 1 / 6,
            "cancellation_rate_pct": 1 / 6,
            "net_revenue": 210,
            "net_profit": 73,
            "return_cost": 30,
            "items_sold": 6,
            "order_count": 3,
            "avg_order_value": 100,
            "avg_days_to_ship": 1.75,
            "avg_days_to_deliver": 5,
        }
    )


def test_average_durations_with_kept_only_filter(spark, small):
    assert (
        metrics.avg_days_to_ship(
            spark, small, SMALL_PERIOD, by=(), kept_only=True
        ).first()[0]
        == 4 / 3
    )
    assert (
        metrics.avg_days_to_deliver(
            spark, small, SMALL_PERIOD, by=(), kept_only=True
        ).first()[0]
        == 4.5
    )


def test_rejects_unknown_metric(spark, small):
    with pytest.raises(ValueError, match="unknown metric 'turnover'"):
        metrics.metrics_by_grain(spark, small, metrics=["turnover"])


def test_audits_flag_rows_at_period_boundaries(spark, small):
    future_rows_df = source_audits.audit_future_rows(spark, small, SMALL_PERIOD).filter(
        "future_rows > 0"
    )

    assert {row.table_name: row.future_rows for row in future_rows_df.collect()} == {
        "raw_orders": 1,
        "raw_order_items": 1,
    }
    assert [
        row.row_key
        for row in declared.check_relationships(spark, small, SMALL_PERIOD).collect()
    ] == [19]
    assert [
        row[0]
        for row in source_audits.audit_boundary_orphans(
            spark, small, SMALL_PERIOD
        ).collect()
    ] == [11]


def test_detects_join_fanout_from_duplicate_inventory_item(spark, tmp_path):
    tables = small_tables()
    tables["inventory_items"] += [
        item for item in tables["inventory_items"] if item["id"] == 13
    ]
    source = write_source(tmp_path, tables)

    assert tuple(fact_audits.audit_grain(spark, source, SMALL_PERIOD).first()) == (
        "cost",
        7,
        8,
        0,
        1,
        False,
    )
    assert get_unexpected_failures(spark, source) == {
        ("stg_inventory_items", "inventory_item_id", "unique"),
        ("fct_order_items", "order_item_id", "unique"),
    }


@pytest.mark.parametrize(
    ("column", "value", "failed"),
    [
        (
            "status",
            "cancelled",
            {
                "stg_order_items": "accepted_values",
                "fct_order_items": "accepted_values",
            },
        ),
        ("status", None, {}),
        ("product_id", None, {"fct_order_items": "not_null"}),
        (
            "product_id",
            404,
            {"stg_order_items": "relationships", "fct_order_items": "relationships"},
        ),
    ],
)
def test_invalid_value_fails_only_expected_checks(
    spark, tmp_path, column, value, failed
):
    source = write_source_with_line_17_changes(tmp_path, **{column: value})

    assert get_unexpected_failures(spark, source) == {
        (model, column, check) for model, check in failed.items()
    }


def test_null_status_line_counts_toward_gross_but_not_net_revenue(spark, tmp_path):
    kpis = marts.kpi_summary(
        spark, write_source_with_line_17_changes(tmp_path, status=None), SMALL_PERIOD
    ).first()

    assert (kpis.gross_revenue, kpis.net_revenue) == (300, 130)


def test_customer_id_comes_from_order(spark, tmp_path):
    fact_df = marts.fct_order_items(
        spark, write_source_with_line_17_changes(tmp_path, user_id=3), SMALL_PERIOD
    )

    assert fact_df.filter("order_item_id = 17").first().customer_id == 2


def test_email_is_hashed_without_normalization(spark, small):
    hashes = dict(stage.email_hash(spark, small).collect())

    assert (
        hashes[1] == "08168cd80dfd534ab0f10af10f1303fe00af2d43ab5c1432360d137f8197e17a"
    )
    assert hashes[2] != hashes[1]
    assert hashes[3] is None
