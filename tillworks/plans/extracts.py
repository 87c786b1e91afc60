"""Individual load steps for ad hoc extracts of any source table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.shop import SourceShopModels
from tillworks.models.staging import StagingModel
from tillworks.operators.rows import filter_before, since
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.sources.tables import read_source, get_source_size_bytes
from tillworks.sources.warehouse import (
    UNSORTED_LAYOUT,
    TableLayout,
    Warehouse,
    preserve_write_parallelism,
)


def source_scan(
    spark: SparkSession, source: str, table: str = "order_items"
) -> DataFrame:
    """Read a source table by its logical name, without transformations."""
    return read_source(spark, source, table)


def filter_since(
    spark: SparkSession,
    source: str,
    table: str = "events",
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return source rows created at or after the cutoff."""
    return since(read_source(spark, source, table), "created_at", period.cutoff)


def filter_not_future(
    spark: SparkSession,
    source: str,
    table: str = "orders",
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return source rows created before ``as_of``, with no lower bound."""
    return filter_before(read_source(spark, source, table), "created_at", period.as_of)


def scope_by_parent(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return source lines whose order was placed at or after the cutoff, as a dry run of their load."""
    return SourceShopModels(spark, source, period).raw("order_items")


def minimise_pii(
    spark: SparkSession,
    source: str,
    table: str = "users",
    keep: Sequence[str] = ("id", "country", "traffic_source"),
    hashed: Sequence[str] = ("email",),
) -> DataFrame:
    """Select only the listed columns, hashing identifiers so they remain usable as join keys."""
    return StagingModel(passed=tuple(keep), hashed=tuple(hashed)).project(
        read_source(spark, source, table)
    )


def _copy_table(
    spark: SparkSession,
    source: str,
    table: str,
    layout: TableLayout,
    target: str | None,
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    name = f"extract_{table}"
    df = read_source(spark, source, table)
    with preserve_write_parallelism(spark):
        warehouse.replace(name, df, layout, get_source_size_bytes(df))
    return warehouse.read(name)


def sink_replace(
    spark: SparkSession, source: str, table: str = "orders", target: str | None = None
) -> DataFrame:
    """Write a full source table to ``extract_<table>``, overwriting any existing copy."""
    return _copy_table(spark, source, table, UNSORTED_LAYOUT, target)


def sink_date_partitioned(
    spark: SparkSession,
    source: str,
    table: str = "orders",
    dated_by: str = "created_at",
    target: str | None = None,
) -> DataFrame:
    """Write a full source table partitioned by the UTC date of the ``dated_by`` column."""
    return _copy_table(spark, source, table, TableLayout(dated_by=dated_by), target)


def sink_clustered(
    spark: SparkSession,
    source: str,
    table: str = "order_items",
    key: str = "order_id",
    target: str | None = None,
) -> DataFrame:
    """Write a full source table clustered and sorted by ``key``, so lookups can skip most data pages."""
    return _copy_table(spark, source, table, TableLayout(clustered_by=key), target)
