"""Sort keys for selecting a row within an aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*columns: Column | str) -> Column:
    """Build a struct sort key for ascending order with nulls last. Its ``min`` holds the first row's values."""
    return F.struct(
        *(field for column in columns for field in (F.isnull(column), column))
    )


def descending_time_key(timestamp: Column | str) -> Column:
    """Return a sort key that orders timestamps from latest to earliest."""
    return -F.unix_micros(timestamp)
