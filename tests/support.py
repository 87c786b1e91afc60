"""Test helpers for writing source tables, running the reference SQL on them and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillworks.period import DEFAULT_PERIOD
from tillworks.plain_sql import render_named_sql
from tillworks.sources.tables import CHANGE_LOG_SCHEMAS, SCHEMAS, get_source_path

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Columns missing from a row are null."""
    columns = (
        column.split()
        for column in (SCHEMAS | CHANGE_LOG_SCHEMAS)[table_name].split(",")
    )
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in columns])
    )


def append_source_file(
    source_dir: Path | str, table_name: str, rows: list[dict] | pa.Table
) -> Path:
    """Append one Parquet file to a source table and return its path."""
    table_dir = Path(get_source_path(str(source_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, file_path)
    return file_path


def write_source(source_dir: Path, tables: dict) -> str:
    """Write all source tables and change logs. Any not provided are written empty."""
    for table_name in SCHEMAS | CHANGE_LOG_SCHEMAS:
        append_source_file(source_dir, table_name, tables.get(table_name, []))
    return str(source_dir)


def run_sql(query: str, source_dir: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS | CHANGE_LOG_SCHEMAS:
        if f"src_{table_name}" in query:
            connection.register(
                f"src_{table_name}",
                pq.read_table(get_source_path(source_dir, table_name)),
            )
    return connection.sql(query).to_arrow_table()


def run_reference_sql(
    statement_name: str, source_dir: str, period=DEFAULT_PERIOD
) -> pa.Table:
    """Run the named reference SQL statement against a source directory."""
    return run_sql(render_named_sql(statement_name, period), source_dir)


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else table


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, including duplicates. Ignore row order and compare doubles within 1e-9."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(actual, expected, strict=True):
        assert list(got) == list(want), f"columns {list(got)} instead of {list(want)}"
        assert all(
            map(_values_equal, got.values(), want.values())
        ), f"{got} instead of {want}"


def _values_equal(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(want) and got == want


def _sort_key(row: dict) -> tuple:
    values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
    ]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan. After execution, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()
