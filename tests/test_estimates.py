"""Tests that approximate reports match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.support import append_source_file, run_reference_sql, collect_rows
from tillworks.period import DEFAULT_PERIOD
from tillworks.reports.sales import approx_order_value_percentiles
from tillworks.reports.traffic import (
    MAX_TRACKED_PAGES,
    approx_active_customers,
    approx_top_pages,
)


@pytest.fixture(params=["messy", "large", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_active_customers_are_within_five_percent(spark, source):
    events_by_period = defaultdict(list)
    for event in collect_rows(
        run_reference_sql("stg_events", source).select(
            ["event_at", "customer_id", "session_id"]
        )
    ):
        day = event["event_at"].date()
        for period_key in (
            ("day", day),
            ("month", day.replace(day=1)),
            ("all", date(2024, 1, 1)),
        ):
            events_by_period[period_key].append(event)

    actual = approx_active_customers(spark, source).collect()

    assert sorted((row.grain, row.period_start) for row in actual) == sorted(
        events_by_period
    )
    for row in actual:
        events = events_by_period[row.grain, row.period_start]
        customer_count, session_count = (
            len({e[key] for e in events} - {None, ""})
            for key in ("customer_id", "session_id")
        )
        assert row.event_count == len(events)
        assert (row.approx_customers, row.approx_sessions) == pytest.approx(
            (customer_count, session_count), rel=0.05, abs=2
        )


def test_order_value_percentiles_are_within_one_percent_rank_error(spark, source):
    order_totals_by_month = defaultdict(Counter)
    for sale in collect_rows(run_reference_sql("fct_order_items", source)):
        if sale["sale_price"] is not None:
            order_totals_by_month[sale["order_date"].replace(day=1)][
                sale["order_id"]
            ] += sale["sale_price"]

    actual = approx_order_value_percentiles(spark, source).collect()

    assert sorted(row.month for row in actual) == sorted(order_totals_by_month)
    for month, order_count, *estimates in actual:
        values = sorted(order_totals_by_month[month].values())
        assert order_count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.95), estimates, strict=True):
            lower_bound = values[
                max(1, math.floor((quantile - 0.01) * order_count)) - 1
            ]
            upper_bound = values[
                min(order_count, math.ceil((quantile + 0.01) * order_count)) - 1
            ]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_top_pages_include_frequent_pages_and_exclude_rare_pages(spark, source):
    uris = run_reference_sql("stg_events", source)["uri"].drop_null().to_pylist()
    views, total = Counter(uri.split("?")[0].split("#")[0] for uri in uris), len(uris)

    actual = approx_top_pages(spark, source).collect()

    assert {path for path, count in views.items() if count >= 0.002 * total} <= {
        row.page_path for row in actual
    }
    for row in actual:
        assert row.total_views == total
        assert views[row.page_path] >= 0.001 * total
        assert row.approx_views == pytest.approx(
            views[row.page_path], abs=0.001 * total
        )


def test_top_pages_are_found_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    for part in range(3):
        uris = [
            f"/rare/{part}/{n}" if n % 400 else "/popular?page=2"
            for n in range(2 * MAX_TRACKED_PAGES)
        ]
        append_source_file(
            tmp_path,
            "events",
            [{"uri": uri, "created_at": DEFAULT_PERIOD.cutoff} for uri in uris],
        )

    [page] = approx_top_pages(spark, str(tmp_path)).collect()

    assert (page.page_path, page.total_views) == ("/popular", 6 * MAX_TRACKED_PAGES)
    assert page.approx_views == pytest.approx(
        page.total_views / 400, abs=0.00025 * page.total_views
    )


def test_rejects_min_share_below_sketch_error_bound(spark, small):
    with pytest.raises(ValueError, match="min_share"):
        approx_top_pages(spark, small, min_share=1e-6)
