"""Test data quality audits against hand-computed expected results."""

from tests.support import arrow_table, write_source
from tillworks.period import utc_instant
from tillworks.quality.fact_audits import (
    audit_declared_line_counts,
    audit_units_sold_twice,
)
from tillworks.quality.source_audits import audit_duplicate_keys


def make_dated_rows(columns, *rows):
    return [
        dict(
            zip(columns.split(), row, strict=True), created_at=utc_instant("2024-03-01")
        )
        for row in rows
    ]


def test_units_count_as_sold_twice_only_if_their_cost_is_charged_twice(spark, tmp_path):
    order_items = make_dated_rows(
        "inventory_item_id id order_id",
        *[(1, 10, 1), (1, 11, 2)],
        *[
            (2, 20, 1),
            (2, None, 2),
        ],  # An order item with a null id still counts as a sale.
        *[(3, 30, 1), (3, 30, 1)],  # Exact duplicates count as one order item.
        *[(4, 40, 1), (4, 41, 2)],  # This inventory item has a null cost.
        *[(5, 50, 1), (5, 51, 99)],  # The second order item has no matching order.
        *[(6, 60, 1), (6, 61, 2)],  # This inventory item does not exist.
    )
    inventory_items = make_dated_rows(
        "id cost", (1, 5.0), (1, 6.0), (2, 5.0), (3, 5.0), (4, None), (5, 5.0)
    )
    tables = {
        "orders": make_dated_rows("order_id", (1,), (2,)),
        "order_items": order_items,
        "inventory_items": inventory_items,
    }

    audit_df = audit_units_sold_twice(spark, write_source(tmp_path, tables))

    assert sorted(audit_df.collect()) == [(1, 2, 10, 11), (2, 2, 20, 20)]


def test_duplicate_rows_neither_cause_nor_hide_line_count_mismatches(spark, tmp_path):
    orders = make_dated_rows(
        "order_id num_of_item", (1, 1), (2, 2), (3, 1), (4, 1), (5, None)
    )
    order_items = make_dated_rows(
        "order_id id", (1, 10), (1, 10), (2, 20), (2, 20), (4, 40), (4, 41)
    )

    audit_df = audit_declared_line_counts(
        spark, write_source(tmp_path, {"orders": orders, "order_items": order_items})
    )

    assert sorted(audit_df.collect()) == [(2, 2, 2, 1), (3, 1, 0, 0), (4, 1, 2, 2)]


def test_duplicate_key_audit_is_independent_of_column_order(spark, tmp_path):
    orders = arrow_table(
        "orders",
        make_dated_rows(
            "order_id user_id", (1, 7), (2, 7), (3, 7), (3, 7), (4, 7), (4, 8)
        ),
    )
    reordered = orders.select(orders.column_names[1:] + ["order_id"])

    original_audit_df, reordered_audit_df = (
        audit_duplicate_keys(
            spark, write_source(tmp_path / name, {"orders": rows})
        ).filter("table_name = 'src_orders'")
        for name, rows in {"usual": orders, "moved": reordered}.items()
    )

    assert (
        original_audit_df.collect()
        == reordered_audit_df.collect()
        == [("src_orders", 2, 1, 1)]
    )
