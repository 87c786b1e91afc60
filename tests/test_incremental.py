"""Tests that incremental appends and merges count each row exactly once, wherever a run is interrupted."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_reference_sql
from tillworks.period import Period
from tillworks.plans.incremental import (
    MONTHLY_PERIODS,
    refresh_fact_incremental,
    upsert_order_totals,
)
from tillworks.reports.metrics import metrics_by_month
from tillworks.sources.increments import AppendedTable, MergedTable
from tillworks.sources.warehouse import Warehouse

MAY, JUNE, JULY = MONTHLY_PERIODS[:3]


def test_uncommitted_rows_from_interrupted_refresh_are_hidden_and_replaced(
    spark, messy, target, stopped_before_note
):
    stopped_before_note(
        "1.json", lambda: refresh_fact_incremental(spark, messy, [MAY, JUNE], target)
    )
    fact_df = refresh_fact_incremental(spark, messy, [], target)
    assert_same_rows(
        fact_df.drop("loaded_as_of"), run_reference_sql("fct_order_items", messy, MAY)
    )

    fact_df = refresh_fact_incremental(spark, messy, [JULY, JUNE], target)
    assert_same_rows(
        fact_df.drop("loaded_as_of"), run_reference_sql("fct_order_items", messy, JULY)
    )
    assert_same_rows(
        metrics_by_month(spark, target, JULY),
        run_reference_sql("metrics_by_month", messy, JULY),
    )


@pytest.mark.parametrize("note_name", ["0.json", "_finished.json", "1.json"])
def test_interrupted_merge_does_not_double_count(
    spark, messy, target, stopped_before_note, note_name
):
    stopped_before_note(
        note_name, lambda: upsert_order_totals(spark, messy, target=target)
    )

    assert_same_rows(
        upsert_order_totals(spark, messy, target=target),
        run_reference_sql("upsert_order_totals", messy),
    )


def test_incremental_table_rejects_changed_cutoff(spark, small, target):
    refresh_fact_incremental(spark, small, [MAY], target)

    with pytest.raises(ValueError, match="another cutoff"):
        refresh_fact_incremental(
            spark, small, [Period.of("2024-03-01", JUNE.as_of)], target
        )


def test_merge_rewrites_only_changed_partitions(spark, target):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id long, total long, month date")

    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    table = MergedTable(Warehouse(spark, target), "totals", partition="month")
    aggregations = {"total": F.sum("total"), "month": F.max("month")}
    table.upsert(0, make_df((1, 10, january), (2, 20, february)), ["id"], aggregations)
    january_files = set(Path(target, "totals", "month=2024-01-01").iterdir())

    for _ in range(2):
        table.upsert(1, make_df((2, 5, march), (3, 7, march)), ["id"], aggregations)

    assert sorted(table.read().collect()) == [
        (1, 10, january),
        (2, 25, march),
        (3, 7, march),
    ]
    assert set(Path(target, "totals", "month=2024-01-01").iterdir()) == january_files


def test_append_rejects_run_gaps_and_non_incremental_tables(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace("whole", spark.range(3))

    with pytest.raises(ValueError, match="would leave a gap"):
        AppendedTable(warehouse, "log").append(1, spark.range(3))
    with pytest.raises(ValueError, match="was built whole"):
        AppendedTable(warehouse, "whole").append(0, spark.range(3))
