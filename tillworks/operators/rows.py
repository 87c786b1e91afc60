"""Helpers to filter, deduplicate, union and create DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.functions.ordering import nulls_last


def since(df: DataFrame, timestamp_col: str, cutoff: datetime) -> DataFrame:
    """Keep rows with a timestamp at or after ``cutoff``. Rows with a null timestamp are dropped."""
    return df.where(F.col(timestamp_col) >= cutoff)


def filter_before(df: DataFrame, timestamp_col: str, as_of: datetime) -> DataFrame:
    """Keep rows with a timestamp strictly before ``as_of``. Rows with a null timestamp are dropped."""
    return df.where(F.col(timestamp_col) < as_of)


def deduplicate_by_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Keep the first row per non-null key, ordered by ``order_by`` and then the other columns from left to right.

    Every column acts as a tiebreaker, so the result does not depend on input order. Using an
    aggregate lets Spark partially deduplicate before the shuffle.
    """
    value_cols = [column for column in df.columns if column != key]
    first_row = F.min(nulls_last(*order_by, *value_cols))
    deduplicated_df = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*(first_row[name].alias(name) for name in value_cols))
    )
    return deduplicated_df.select(df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple[Any, ...]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow to avoid starting Python workers on the executors."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(1)
