"""Readers for the shop's seven source tables, resolved by logical name in a directory or catalog schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tillworks.functions.dates import ntz_to_utc
from tillworks.operators.joins import estimate_size_bytes
from tillworks.sources.folders import Folder

# Expected source schemas. The source enforces no constraints: any value may be null or duplicated.
SCHEMAS = {
    "orders": """
        order_id BIGINT, user_id BIGINT, status STRING, gender STRING, created_at TIMESTAMP,
        shipped_at TIMESTAMP, delivered_at TIMESTAMP, returned_at TIMESTAMP, num_of_item BIGINT""",
    "order_items": """
        id BIGINT, order_id BIGINT, user_id BIGINT, product_id BIGINT, inventory_item_id BIGINT,
        status STRING, sale_price DOUBLE, created_at TIMESTAMP, shipped_at TIMESTAMP,
        delivered_at TIMESTAMP, returned_at TIMESTAMP""",
    "inventory_items": """
        id BIGINT, product_id BIGINT, created_at TIMESTAMP, sold_at TIMESTAMP, cost DOUBLE,
        product_name STRING, product_brand STRING""",
    "events": """
        id BIGINT, user_id BIGINT, session_id STRING, sequence_number BIGINT, event_type STRING,
        uri STRING, browser STRING, traffic_source STRING, ip_address STRING, city STRING,
        state STRING, postal_code STRING, created_at TIMESTAMP""",
    "users": """
        id BIGINT, first_name STRING, last_name STRING, email STRING, gender STRING, age BIGINT,
        street_address STRING, city STRING, state STRING, country STRING, postal_code STRING,
        latitude DOUBLE, longitude DOUBLE, traffic_source STRING, created_at TIMESTAMP""",
    "products": """
        id BIGINT, name STRING, brand STRING, category STRING, department STRING, sku STRING,
        cost DOUBLE, retail_price DOUBLE, distribution_center_id BIGINT""",
    "distribution_centers": "id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE",
}
TABLES = tuple(SCHEMAS)
SOURCE_KEYS = dict.fromkeys(TABLES, "id") | {"orders": "order_id"}
# Change logs stored alongside the source tables. Only required by the jobs that apply them.
CHANGE_METADATA_SCHEMA = (
    "change_id BIGINT, changed_at TIMESTAMP, arrived_at TIMESTAMP, operation STRING"
)
CHANGE_LOG_SCHEMAS = {
    "order_changes": f"{CHANGE_METADATA_SCHEMA}, {SCHEMAS['orders']}",
    "order_item_changes": f"{CHANGE_METADATA_SCHEMA}, {SCHEMAS['order_items']}",
    "erasure_requests": "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP",
}
# A source with this prefix refers to a catalog schema whose tables use their logical names.
CATALOG_PREFIX = "catalog:"

# Approximate input size per core for each micro-batch when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024**2
# By default a file stream skips any file that is a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"
# Spark estimates the size of a table without statistics in exabytes.
UNKNOWN_SIZE = 2**60


def is_catalog_source(source: str) -> bool:
    return str(source).startswith(CATALOG_PREFIX)


def get_source_path(source: str, table: str) -> str:
    """Return the path to a source table's Parquet file or directory."""
    if table not in SCHEMAS | CHANGE_LOG_SCHEMAS:
        raise ValueError(
            f"unknown source table {table!r}; the tables are {', '.join(TABLES)}"
        )
    return f"{source}/src_{table}.parquet"


def read_source(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table with its actual schema, so that added and missing columns can be detected.

    Timestamps exported without a time zone are interpreted as UTC.
    """
    if is_catalog_source(source):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
        return df.withColumns(
            {
                name: ntz_to_utc(name)
                for name, dtype in df.dtypes
                if dtype == "timestamp_ntz"
            }
        )
    path = get_source_path(source, table)
    df = spark.read.parquet(path)
    fields = [
        StructField(f.name, TimestampType()) if f.dataType == TimestampNTZType() else f
        for f in df.schema
    ]
    return (
        df
        if fields == df.schema.fields
        else spark.read.schema(StructType(fields)).parquet(path)
    )


def get_source_size_bytes(df: DataFrame) -> int:
    """Return the estimated size of a source table in bytes, or 0 if no statistics are available."""
    size = estimate_size_bytes(df)
    return size if size < UNKNOWN_SIZE else 0


def stream_source(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table as a file stream, using its declared schema."""
    folder, name = get_source_path(source, table).rsplit("/", 1)
    if not Folder(spark, folder).count(name):
        raise FileNotFoundError(f"{folder} has no source table {name}")
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    # A file stream rejects a single-file path, but accepts a glob that matches only that file.
    return reader.parquet(f"{folder}/{{{name}}}")
