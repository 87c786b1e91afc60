"""The shop's models for one period, backed by source tables or a warehouse."""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.dimensions import customer_dimension, product_dimension
from tillworks.models.facts import FACT, INCREMENTAL_FACT, build_revenue_fact
from tillworks.models.raw import FACT_TABLES, read_in_scope_rows, raw_name
from tillworks.models.sessions import build_session_fact
from tillworks.models.staging import STAGING_MODELS
from tillworks.operators.joins import find_hot_keys
from tillworks.period import Period, utc_instant
from tillworks.session import configure_session
from tillworks.sources.increments import AppendedTable
from tillworks.sources.tables import is_catalog_source, read_source
from tillworks.sources.warehouse import Warehouse

CUSTOMERS = "dim_customers"
PRODUCTS = "dim_products"
SESSIONS = "fct_sessions"


def period_labels(period: Period) -> dict[str, str]:
    """Return the period parameters that determine a materialized mart's contents."""
    return {"cutoff": period.cutoff.isoformat(), "as_of": period.as_of.isoformat()}


class ShopModels(ABC):
    """Base class that exposes each data layer as lazy DataFrames. Subclasses supply the raw tables."""

    def __init__(self, spark: SparkSession, period: Period) -> None:
        self.spark = configure_session(spark)
        self.period = period

    @abstractmethod
    def raw(self, table: str) -> DataFrame:
        """Return the rows of a source table that are in scope from the cutoff onward."""

    def staged(self, table: str) -> DataFrame:
        return STAGING_MODELS[table].apply(self.raw(table), self.period.as_of)

    def model(self, name: str) -> DataFrame:
        """Return a staging model or the revenue fact by its published name."""
        return self.fact if name == FACT else self.staged(name.removeprefix("stg_"))

    @cached_property
    def lines(self) -> DataFrame:
        """Staged order items for an inner join to staged orders. May include extra rows that the join drops."""
        return self.staged("order_items")

    @cached_property
    def fact(self) -> DataFrame:
        return build_revenue_fact(
            self.lines,
            self.staged("inventory_items"),
            self.staged("orders"),
            self.hot_units,
        )

    @cached_property
    def hot_units(self) -> list[int]:
        """Inventory item ids that are duplicated heavily enough to need skew handling in joins."""
        return find_hot_keys(self.raw("inventory_items"), "id")

    def load_of(self, table: str) -> str | None:
        """Return a stored raw table's version id, which changes whenever its rows may have changed."""
        return None

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension for reports. Omits the email hash, which is unused and only the final tiebreaker."""
        return customer_dimension(self.staged("users").drop("email_hash"))

    @cached_property
    def products(self) -> DataFrame:
        return product_dimension(self.staged("products"))

    @cached_property
    def sessions(self) -> DataFrame:
        return build_session_fact(self.staged("events"))


class SourceShopModels(ShopModels):
    """Models computed directly from source tables in a directory or catalog schema. No data is stored or cached."""

    def __init__(self, spark: SparkSession, location: str, period: Period) -> None:
        super().__init__(spark, period)
        self.folder = str(location)
        self._opened: dict[str, DataFrame] = {}

    def source(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = read_source(self.spark, self.folder, table)
        return self._opened[table]

    def raw(self, table: str) -> DataFrame:
        return read_in_scope_rows(table, self.source, self.period.cutoff)

    @cached_property
    def lines(self) -> DataFrame:
        # Skip the raw layer's semi-join: the downstream join already keeps only items of in-scope orders.
        return STAGING_MODELS["order_items"].apply(
            self.source("order_items"), self.period.as_of
        )


class WarehouseShopModels(ShopModels):
    """Models that read the raw tables and revenue fact from a warehouse instead of recomputing them.

    The raw tables support any period from their cutoff onward, and scans are pruned to its date range.
    The fact is valid only for the period it was built for. Sessions and dimensions are also read from
    the warehouse if they were materialized from the current version of the raw tables.
    """

    def __init__(self, warehouse: Warehouse, period: Period) -> None:
        super().__init__(warehouse.spark, period)
        self.warehouse = warehouse
        self._staged: dict[str, DataFrame] = {}

    def raw(self, table: str, last_day: date | None = None) -> DataFrame:
        name, cutoff = raw_name(table), self.period.cutoff
        if table not in FACT_TABLES:
            return self.warehouse.read(name)
        # An order item can predate its order, and therefore the cutoff, so it gets no lower date bound.
        df = self.warehouse.read(
            name, None if table == "order_items" else self.period.first_day, last_day
        )
        stored_cutoff = utc_instant(self.warehouse.labels(name)["cutoff"])
        if stored_cutoff > cutoff:
            raise ValueError(
                f"{name} starts at {stored_cutoff}, after the cutoff {cutoff}"
            )
        if stored_cutoff == cutoff:
            return df
        return read_in_scope_rows(
            table,
            lambda requested: df if requested == table else self.raw(requested),
            cutoff,
        )

    def staged(self, table: str) -> DataFrame:
        if table not in self._staged:
            model = STAGING_MODELS[table]
            raw_df = self.raw(table, self.period.last_day if model.past_only else None)
            self._staged[table] = model.apply(raw_df, self.period.as_of)
        return self._staged[table]

    def load_of(self, table: str) -> str | None:
        load_id = (self.warehouse.labels(raw_name(table)) or {}).get("load_id")
        return load_id and f"{load_id}.{self.warehouse.rewrites(raw_name(table))}"

    def _mart(self, name: str, source_table: str, **labels: str) -> DataFrame | None:
        """Read a materialized mart if it matches the labels and its raw table's current version, else return None."""
        load_id = self.load_of(source_table)
        return (
            self.warehouse.read(name)
            if load_id and self.warehouse.holds(name, load_id=load_id, **labels)
            else None
        )

    @cached_property
    def hot_units(self) -> list[int]:
        return (self.warehouse.labels(raw_name("inventory_items")) or {}).get(
            "hot_ids", []
        )

    @cached_property
    def customers(self) -> DataFrame:
        return (self._mart(CUSTOMERS, "users") or super().customers).drop("email_hash")

    @cached_property
    def products(self) -> DataFrame:
        return (self._mart(PRODUCTS, "products") or super().products).drop(
            "distribution_center_name"
        )

    @cached_property
    def sessions(self) -> DataFrame:
        return (
            self._mart(SESSIONS, "events", **period_labels(self.period))
            or super().sessions
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The fully built fact for the period, falling back to the incremental fact if its period matches."""
        labels = period_labels(self.period)
        incremental_fact = AppendedTable(self.warehouse, INCREMENTAL_FACT)
        if self.warehouse.holds(FACT, **labels):
            return self.warehouse.read(FACT)
        if incremental_fact.labels() == labels:
            return incremental_fact.read().drop("loaded_as_of")
        stored_labels = self.warehouse.labels(FACT)
        raise ValueError(
            f"{FACT} was built for {stored_labels}, not for {labels}"
            if stored_labels
            else f"{FACT} has not been built"
        )


def open_shop_models(spark: SparkSession, location: str, period: Period) -> ShopModels:
    """Return warehouse-backed models if ``location`` is a built warehouse, otherwise source-backed models."""
    if not is_catalog_source(location) and Warehouse.exists(spark, location):
        return WarehouseShopModels(Warehouse(spark, location), period)
    return SourceShopModels(spark, location, period)
