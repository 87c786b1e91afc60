"""Helpers for registering views and warehouse tables so they can be queried by name in SQL."""

from pyspark.sql import SparkSession

from tillworks.sources.warehouse import Warehouse


def create_view(
    spark: SparkSession, name: str, query: str, schema: str | None = None
) -> str:
    """Create or replace a view and return its qualified name.

    The view is persistent if an existing catalog ``schema`` is given, and temporary otherwise. It is
    defined as SQL text, which Spark resolves on every query, so it stays valid when a table is
    replaced. A view created from a DataFrame would keep referencing the old files.
    """
    qualified_name = f"{schema}.{name}" if schema else name
    if schema and _get_table_type(spark, qualified_name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {qualified_name}")
    spark.sql(
        f"CREATE OR REPLACE {'VIEW' if schema else 'TEMPORARY VIEW'} {qualified_name} AS {query}"
    )
    return qualified_name


def register_table(warehouse: Warehouse, name: str, schema: str) -> str:
    """Register a warehouse table in a catalog schema and return its qualified name.

    Replaces an existing view or external table. Fails if a managed table has the same name,
    because dropping it would delete its data files.
    """
    spark = warehouse.spark
    qualified_name = f"{schema}.{name}"
    if object_type := {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
        _get_table_type(spark, qualified_name)
    ):
        spark.sql(f"DROP {object_type} {qualified_name}")
    table_schema = warehouse.schema(name)
    spark.catalog.createTable(
        qualified_name,
        warehouse.path(name),
        "parquet",
        table_schema,
        recursiveFileLookup="true",
    )
    return qualified_name


def _get_table_type(spark: SparkSession, qualified_name: str) -> str | None:
    return (
        spark.catalog.getTable(qualified_name).tableType
        if spark.catalog.tableExists(qualified_name)
        else None
    )
