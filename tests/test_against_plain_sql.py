"""Compare each job's output with its reference SQL on typical, messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_reference_sql, physical_plan
from tillworks.jobs import all_jobs
from tillworks.models.metrics import METRICS
from tillworks.plain_sql import statements

JOBS = all_jobs()

STATEMENT_BY_JOB = {name: name for name in JOBS if name in statements()} | {
    "ingest_orders": "raw_orders",
    "ingest_order_items": "raw_order_items",
    "ingest_inventory_items": "raw_inventory_items",
    "ingest_events": "raw_events",
    "ingest_users": "raw_users",
    "ingest_products": "raw_products",
    "ingest_distribution_centers": "raw_distribution_centers",
    "filter_since": "raw_events",
    "scope_by_parent": "raw_order_items",
    "publish_mart_table": "fct_order_items",
    "metrics_by_grain": "metrics_by_order",
    "stream_stage_events": "stg_events",
    "stream_hourly_traffic": "hourly_traffic",
    "stream_customer_visits": "customer_visits",
    "stream_fct_order_items": "fct_order_items",
    "stream_daily_revenue": "daily_revenue",
    "stream_item_checks": "quarantined_order_items",
}

# These jobs return a subset of a reference statement's columns.
PARENT_STATEMENT_BY_JOB = {name: "metrics_by_month" for name in METRICS} | {
    name: "fct_order_items"
    for name, job in JOBS.items()
    if job.__module__ == "tillworks.reports.lines" and name not in STATEMENT_BY_JOB
}

# Load jobs write one partition per day, so only the full build runs on the two-year dataset.
LOAD_JOBS = {
    name for name, job in JOBS.items() if job.__module__ == "tillworks.plans.load"
} | {"publish_staging_views"}
CASES = [
    (name, shop)
    for shop in ("messy", "empty", "typical")
    for name in STATEMENT_BY_JOB
    if shop != "typical" or name not in LOAD_JOBS
]


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Map each selected test case to a future of its result and physical plan.

    Query planning dominates the runtime of small jobs, so several run concurrently. Each uses its
    own Spark session to isolate its temporary views.
    """

    def run_job(name, source_dir):
        result_df = JOBS[name](spark.newSession(), source_dir)
        return result_df.toArrow(), physical_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (c["name"], c["shop"]): pool.submit(
            run_job, c["name"], request.getfixturevalue(c["shop"])
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "shop"), CASES)
def test_job_matches_reference_sql(outcomes, request, name, shop):
    actual, plan = outcomes[name, shop].result()
    expected = run_reference_sql(STATEMENT_BY_JOB[name], request.getfixturevalue(shop))

    assert expected.num_rows > 0 or shop == "empty"
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert unscalable_operator not in plan


@pytest.mark.parametrize(
    ("name", "shop"), [(name, "messy") for name in PARENT_STATEMENT_BY_JOB]
)
def test_job_matches_column_subset_of_reference_sql(outcomes, request, name, shop):
    actual, _ = outcomes[name, shop].result()

    assert actual.column_names[-1] == name.removeprefix("item_")
    assert_same_rows(
        actual,
        run_reference_sql(
            PARENT_STATEMENT_BY_JOB[name], request.getfixturevalue(shop)
        ).select(actual.column_names),
    )
