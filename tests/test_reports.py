"""Tests for report edge cases that randomly generated data is unlikely to cover."""

from datetime import timedelta

import pyarrow as pa
import pytest

from tests.sample_shops import small_tables
from tests.support import arrow_table, assert_same_rows, run_reference_sql, write_source
from tillworks.jobs import all_jobs
from tillworks.period import Period, utc_instant
from tillworks.plans.stage import stg_orders
from tillworks.reports.marketing import order_attribution
from tillworks.reports.products import product_abc_classes
from tillworks.reports.traffic import abandoned_carts, purchase_funnel

# Daylight saving time ends in the test session's time zone during the week before this timestamp.
ORDER_PLACED_AT = utc_instant("2024-04-10 12:00")
ONE_MICROSECOND = timedelta(microseconds=1)


def test_attribution_lookback_is_720_hours_with_inclusive_bounds(spark, tmp_path):
    window_start = ORDER_PLACED_AT - timedelta(hours=720)
    touchpoints = {
        "too early": window_start - ONE_MICROSECOND,
        "first": window_start,
        "last": ORDER_PLACED_AT,
        "too late": ORDER_PLACED_AT + ONE_MICROSECOND,
    }
    events = [
        {"user_id": 1, "traffic_source": channel, "created_at": ts}
        for channel, ts in touchpoints.items()
    ]
    source = write_source(
        tmp_path,
        {"events": events, "orders": [{"user_id": 1, "created_at": ORDER_PLACED_AT}]},
    )

    assert order_attribution(spark, source).first()[-3:] == (2, "first", "last")


def test_cart_is_recovered_by_later_order_within_168_hours(spark, tmp_path):
    delays = [
        timedelta(0),
        ONE_MICROSECOND,
        timedelta(hours=168),
        timedelta(hours=168) + ONE_MICROSECOND,
    ]
    events = [
        {
            "user_id": n,
            "session_id": str(n),
            "event_type": "cart",
            "created_at": ORDER_PLACED_AT - delay,
        }
        for n, delay in enumerate(delays)
    ]
    orders = [
        {"order_id": n, "user_id": n, "created_at": ORDER_PLACED_AT}
        for n in range(len(delays))
    ]
    carts_df = abandoned_carts(
        spark, write_source(tmp_path, {"events": events, "orders": orders})
    )

    assert [
        cart.next_order_id for cart in carts_df.orderBy("customer_id").collect()
    ] == [None, 1, 2, None]


def test_funnel_matches_steps_in_order_with_repeated_cart_events(spark, tmp_path):
    paths = [
        "cart product cart purchase cart",
        "cart product purchase cart",
        "purchase cart product",
    ]
    events = [
        {
            "session_id": path,
            "sequence_number": index,
            "event_type": event_type,
            "created_at": ORDER_PLACED_AT,
        }
        for path in paths
        for index, event_type in enumerate(path.split())
    ]

    assert purchase_funnel(spark, write_source(tmp_path, {"events": events})).first()[
        1:
    ] == (3, 3, 2, 1)


def test_abc_classes_at_exact_cumulative_share_boundaries(spark, tmp_path):
    order_items = [
        {
            "order_id": 1,
            "product_id": product_id,
            "sale_price": 0.1,
            "created_at": ORDER_PLACED_AT,
        }
        for product_id, units_sold in enumerate([16, 3, 1])
        for _ in range(units_sold)
    ]
    source = write_source(
        tmp_path,
        {
            "order_items": order_items,
            "orders": [{"order_id": 1, "created_at": ORDER_PLACED_AT}],
        },
    )

    assert [
        row.abc_class for row in sorted(product_abc_classes(spark, source).collect())
    ] == ["A", "B", "C"]


@pytest.mark.parametrize("name", ["product_abc_classes", "customer_rfm_scores"])
def test_global_rankings_match_reference_across_slices(
    spark, many_partitions, typical, name
):
    assert_same_rows(all_jobs()[name](spark, typical), run_reference_sql(name, typical))


@pytest.mark.parametrize(
    "name",
    ["sales_to_date", "stock_on_hand_daily", "inventory_aging", "customer_rfm_scores"],
)
def test_date_dependent_reports_respect_custom_period(spark, messy, name):
    period = Period.of("2024-02-01", "2025-06-01")

    assert_same_rows(
        all_jobs()[name](spark, messy, period), run_reference_sql(name, messy, period)
    )


def test_naive_timestamps_are_read_as_utc(spark, small, tmp_path):
    orders = arrow_table("orders", small_tables()["orders"])
    naive_fields = [
        field.with_type(pa.timestamp("us")) if field.name.endswith("_at") else field
        for field in orders.schema
    ]
    source = write_source(tmp_path, {"orders": orders.cast(pa.schema(naive_fields))})

    assert_same_rows(stg_orders(spark, source), run_reference_sql("stg_orders", small))
