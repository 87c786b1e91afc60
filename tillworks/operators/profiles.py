"""Column-level data profiling that scans each column once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampType,
)

from tillworks.operators.rows import union_all


def widen_type(value: Column, data_type: DataType) -> tuple[str, Column]:
    """Losslessly cast a value to ``long``, ``double`` or ``string``, so that different types can share a column."""
    if isinstance(data_type, TimestampType):
        return "long", F.unix_micros(value)
    if isinstance(data_type, IntegralType):
        return "long", value.cast("long")
    if isinstance(data_type, DoubleType | FloatType):
        # Adding zero normalises -0.0 to 0.0; they compare equal but print differently.
        return "double", value.cast("double") + 0.0
    return "string", value.cast("string")


def _quote_column(column: str) -> Column:
    return F.col("`{}`".format(column.replace("`", "``")))


def fill_counts(rows: DataFrame) -> DataFrame:
    """Return the table's ``row_count`` and the non-null count (``filled_count``) for each column."""
    non_null_counts = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(_quote_column(column)).alias("filled_count"),
        )
        for column in rows.columns
    ]
    counts_df = rows.agg(
        F.count("*").alias("row_count"), F.array(*non_null_counts).alias("filled")
    )
    return counts_df.select("row_count", F.inline("filled")).select(
        "column_name", "row_count", "filled_count"
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's exact null count, distinct count and the frequency of its most common value."""
    # An extra constant column in the last position is never null, so it provides the row count.
    column_names = rows.columns
    columns_by_type: dict[str, list[Column]] = {
        "long": [F.lit(0).cast("long").alias(str(len(column_names)))]
    }
    for position, field in enumerate(rows.schema):
        type_name, value = widen_type(_quote_column(field.name), field.dataType)
        columns_by_type.setdefault(type_name, []).append(value.alias(str(position)))

    stats = F.struct(
        F.sum("count").alias("filled"),
        F.count("*").alias("distinct"),
        F.max("count").alias("top"),
    )
    stats_df = union_all(
        rows.select(columns)
        .unpivot([], None, "position", "value")
        .filter(F.isnotnull("value"))
        .groupBy("position", "value")
        .count()
        .groupBy(F.col("position").cast("int"))
        .agg(stats.alias("spread"))
        for columns in columns_by_type.values()
    ).agg(
        F.map_from_entries(F.collect_list(F.struct("position", "spread"))).alias(
            "spreads"
        )
    )

    def get_stat(position: Column, name: str) -> Column:
        return F.zeroifnull(F.try_element_at("spreads", position)[name])

    row_count = get_stat(F.lit(len(column_names)), "filled")
    column_index = F.col("position")
    return stats_df.select(
        "spreads", F.posexplode(F.lit(column_names)).alias("position", "column_name")
    ).select(
        "column_name",
        row_count.alias("row_count"),
        (row_count - get_stat(column_index, "filled")).alias("null_count"),
        get_stat(column_index, "distinct").alias("distinct_count"),
        get_stat(column_index, "top").alias("top_count"),
        (get_stat(column_index, "distinct") == row_count).alias("is_key"),
    )


def profile_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return one row counting duplicate keys, keys with conflicting rows and exact duplicates, ignoring null keys."""
    # Hash each row to avoid shuffling wide rows. xxhash64 skips nulls, so include a null flag per column.
    row_hash = F.xxhash64(
        *(
            expr
            for column in map(_quote_column, rows.columns)
            for expr in (column.isNull(), column)
        )
    )
    key_counts_df = (
        rows.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("rows"), F.count_distinct(row_hash).alias("versions"))
    )
    return key_counts_df.agg(
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("versions") > 1).alias("conflicting_keys"),
        F.zeroifnull(F.sum(F.col("rows") - F.col("versions"))).alias("exact_copies"),
    )
