"""Tests for data quality checks and column profiling on generic tables, independent of the shop schema."""

import pytest

from tillworks.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    build_check_report,
    find_orphans,
    find_duplicate_values,
    find_null_violations,
    find_unaccepted_values,
)
from tillworks.operators.profiles import profile_columns, fill_counts


@pytest.fixture(scope="module")
def parts(spark):
    rows = [
        ("a", None, 1.0),
        ("a", "a", 0.0),
        ("b", "z", -0.0),
        (None, "z", 2.5),
        (None, None, None),
        ("", "b", 2.5),
    ]
    return spark.createDataFrame(rows, "code string, part_of string, size double")


def test_finds_duplicates_unaccepted_values_orphans_and_nulls(parts):
    orphans_df = find_orphans(parts, {"part_of": parts.select("code")}).select(
        "column_name", "missing_value"
    )
    null_violations_df = find_null_violations(parts, ["code", "size"])

    assert find_duplicate_values(parts, "code").collect() == [("a", 2)]
    assert find_unaccepted_values(parts, "code", ["a", "b"]).collect() == [("", 1)]
    assert orphans_df.collect() == [("part_of", "z")] * 2
    assert sorted(row.column_name for row in null_violations_df.collect()) == [
        "code",
        "code",
        "size",
    ]


def test_report_supports_mixed_types_and_self_referencing_table(parts):
    expected_failures = {
        Relationship("parts", "part_of", "parts", "code"): 2,
        Unique("parts", "code"): 1,
        Unique("parts", "size"): 2,
        NotNull("parts", "code"): 2,
        AcceptedValues("parts", "size", (0.0, 1.0)): 1,
        AcceptedValues("parts", "part_of", ("a", "b", "z")): 0,
    }
    report = build_check_report(list(expected_failures), {"parts": parts}.get).collect()

    assert [(row.check_name, row.failures, row.passed) for row in report] == [
        (check.name, count, count == 0) for check, count in expected_failures.items()
    ]


def test_profiles_escape_column_names_and_compare_numbers_by_value(parts):
    special_chars_df = parts.select("code", "size").toDF("a.b", "c`d")

    assert profile_columns(special_chars_df).collect() == [
        ("a.b", 6, 2, 3, 2, False),
        ("c`d", 6, 1, 3, 2, False),
    ]
    assert fill_counts(special_chars_df).collect() == [("a.b", 6, 4), ("c`d", 6, 5)]
