"""Tests for the CLI and period parsing."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, run_reference_sql
from tillworks.cli import BLOCKED_EXIT_CODE, main
from tillworks.period import Period


def test_build_then_run_report_on_warehouse(spark, small, target, tmp_path, capsys):
    output = str(tmp_path / "report")
    period = Period.of("2024-01-01", "2024-05-01")
    spark.sql("CREATE SCHEMA shop")

    assert (
        main(
            [
                "build",
                "--source",
                small,
                "--target",
                target,
                "--as-of",
                "2024-05-01",
                "--schema",
                "shop",
            ]
        )
        == 0
    )
    assert "0 of 29 checks failed" in capsys.readouterr().out
    assert (
        main(["run", "metrics_by_month", "--source", target, "--output", output]) == 0
    )
    assert_same_rows(
        spark.read.parquet(output), run_reference_sql("metrics_by_month", small, period)
    )
    for view in ("stg_orders", "fct_order_items"):
        assert_same_rows(
            spark.newSession().table(f"shop.{view}"),
            run_reference_sql(view, small, period),
        )


def test_blocked_build_fails_and_reports_blocking_check(spark, small, target, capsys):
    assert (
        main(["build", "--source", small, "--target", target, "--as-of", "2024-06-01"])
        == BLOCKED_EXIT_CODE
    )
    assert (
        "relationships(stg_order_items.order_id): 1 (blocking)"
        in capsys.readouterr().out
    )


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "The exact number of different orders." in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("run nothing --source s", "there is no job"),
        ("run sell_through --source s --target t", "keeps no table"),
        ("build --source s --target t --resume", "needs the --as-of"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments.split())


def test_period_uses_utc_and_exclusive_as_of():
    period = Period.of("2024-01-01T01:00+02:00", date(2024, 3, 1))

    assert (period.first_day, period.last_day) == (
        date(2023, 12, 31),
        date(2024, 2, 29),
    )
    assert period.today == date(2024, 3, 1)
    with pytest.raises(ValueError, match="must lie after"):
        Period.of("2024-03-01", "2024-03-01")
    with pytest.raises(TypeError, match="in UTC"):
        Period(datetime(2024, 1, 1), datetime(2024, 3, 1))
