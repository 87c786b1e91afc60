"""Apply change data capture (CDC) logs to the source orders and order lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.shop import SourceShopModels
from tillworks.operators.joins import lookup_join, prefilter_by_keys, semi_join
from tillworks.period import Period
from tillworks.sources.scratch import checkpoint_eagerly
from tillworks.sources.tables import SOURCE_KEYS

LOGS = {"orders": "order_changes", "order_items": "order_item_changes"}


def is_deletion() -> Column:
    return F.col("operation").eqNullSafe("delete")


def filter_by_arrival_time(
    change_log: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return changes with a non-null ``changed_at`` that arrived in ``[start, end)``. A ``start`` of None is unbounded."""
    changes = change_log.filter(F.isnotnull("changed_at") & (F.col("arrived_at") < end))
    return changes.filter(F.col("arrived_at") >= start) if start else changes


def apply_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert or delete by each key's latest change, replacing all rows for that key. The highest ``change_id`` breaks ties."""
    columns = [column for column in df.columns if column in changes.columns]
    latest = F.max_by(
        F.struct("operation", *columns), F.struct("changed_at", "change_id")
    )
    latest_changes = (
        changes.filter(F.isnotnull(key)).groupBy(key).agg(latest.alias("latest"))
    )
    upserts = latest_changes.select("latest.*").filter(~is_deletion()).select(columns)
    return lookup_join(df, latest_changes.select(key), key, "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )


def filter_to_orders(
    orders: DataFrame, df: DataFrame, changes: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Prefilter a table and its change log to the records that can affect the given orders.

    A line that ever belonged to one of them keeps all its changes, since the latest may delete or reassign it.
    """
    df = prefilter_by_keys(df, orders, "order_id")
    keys = orders
    if key != "order_id":
        keys = checkpoint_eagerly(
            df.select(key).union(
                prefilter_by_keys(changes, orders, "order_id").select(key)
            )
        )
    return df, prefilter_by_keys(changes, keys, key)


class CdcShop(SourceShopModels):
    """Shop models built on the source tables after applying all changes that arrived before ``as_of``.

    ``only_orders`` is an optional DataFrame of ``order_id``; if set, other orders, lines and their changes are not shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        period: Period,
        only_orders: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, source_dir, period)
        self.only_orders = only_orders

    def source(self, table: str) -> DataFrame:
        df = super().source(table)
        if table not in LOGS:
            return df
        key, changes = SOURCE_KEYS[table], filter_by_arrival_time(
            super().source(LOGS[table]), None, self.period.as_of
        )
        if self.only_orders is None:
            return apply_changes(df, changes, key)
        df, changes = filter_to_orders(self.only_orders, df, changes, key)
        return semi_join(apply_changes(df, changes, key), self.only_orders, "order_id")
