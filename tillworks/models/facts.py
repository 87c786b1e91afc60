"""The revenue fact at order-item grain, and the order-grain fact aggregated from it.

Duplicate ids are not removed here. They fan out in joins, which the checks and audits then report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import days_between, utc_date
from tillworks.models.metrics import aggregate_metrics
from tillworks.operators.joins import skew_aware_left_join, prefilter_by_keys
from tillworks.operators.rows import deduplicate_by_key
from tillworks.sources.scratch import checkpoint_eagerly
from tillworks.sources.warehouse import TableLayout

FACT = "fct_order_items"
FACT_LAYOUT = TableLayout(monthly_by="order_date")
INCREMENTAL_FACT = "fct_order_items_incremental"
SALE_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "status",
    "sale_price",
    "product_cost",
)
OUTCOME_TIMESTAMP_COLUMNS = ("shipped_at", "delivered_at", "returned_at")


def attach_cost(
    order_items: DataFrame, inventory: DataFrame, hot_keys: Sequence[int] = ()
) -> DataFrame:
    """Add the cost of the inventory item sold to each staged order item.

    An order item with no matching inventory item keeps its revenue and gets a null cost. There is no
    fallback to zero or the catalogue cost, so missing data stays visible. ``hot_keys`` are heavily
    duplicated inventory item ids; they affect only the query plan, never the result.
    """
    costs = inventory.select("inventory_item_id", F.col("cost").alias("product_cost"))
    return skew_aware_left_join(order_items, costs, "inventory_item_id", hot_keys)


def attach_order(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order date and replace each item's customer with the order's. Items without an order are dropped."""
    headers = orders.select(
        "order_id", "customer_id", utc_date("ordered_at").alias("order_date")
    )
    return order_items.drop("customer_id").join(headers, "order_id")


def add_measures(sales: DataFrame) -> DataFrame:
    """Derive profit, outcome flags and durations from each sale's price, cost and timestamps.

    Returns are identified by timestamp and cancellations by exact status match, so an item can be
    both. A null status makes ``is_cancelled`` null.
    """
    profit = F.col("sale_price") - F.col("product_cost")
    return sales.select(
        *SALE_COLUMNS,
        profit.alias("gross_profit"),
        F.try_divide(profit, "sale_price").alias("margin_pct"),
        F.isnotnull("returned_at").alias("is_returned"),
        (F.col("status") == "Cancelled").alias("is_cancelled"),
        days_between("order_date", utc_date("shipped_at")).alias("days_to_ship"),
        days_between("order_date", utc_date("delivered_at")).alias("days_to_deliver"),
    )


def build_revenue_fact(
    order_items: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    hot_keys: Sequence[int] = (),
) -> DataFrame:
    """Build the revenue fact from staged order items, inventory items and orders.

    All three grow with sales volume, so none gets a broadcast hint. Orders are joined last, which leaves
    the fact partitioned by ``order_id`` for the many reports that aggregate by order.
    """
    return add_measures(
        attach_order(attach_cost(order_items, inventory, hot_keys), orders)
    )


def build_fact_increment(
    existing_items: DataFrame,
    new_items: DataFrame,
    existing_orders: DataFrame,
    new_orders: DataFrame,
    inventory: DataFrame,
    hot_keys: Sequence[int] = (),
) -> DataFrame:
    """Build the fact rows to append for a batch of new order items and orders.

    The increment covers new items of any order, plus existing items whose order arrived late.
    Historical data is prefiltered by the batch's join keys before it is joined.
    """
    new_sales = attach_order(
        new_items,
        prefilter_by_keys(existing_orders, new_items, "order_id").unionByName(
            new_orders
        ),
    )
    late_order_sales = attach_order(
        prefilter_by_keys(existing_items, new_orders, "order_id"), new_orders
    )
    return build_fact_subset(
        new_sales.unionByName(late_order_sales), inventory, hot_keys
    )


def build_fact_subset(
    sales: DataFrame, inventory: DataFrame, hot_keys: Sequence[int] = ()
) -> DataFrame:
    """Build fact rows for items already joined to their orders, reading only the inventory they reference."""
    sales = checkpoint_eagerly(sales)
    return add_measures(
        attach_cost(
            sales, prefilter_by_keys(inventory, sales, "inventory_item_id"), hot_keys
        )
    )


def build_order_fact(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Build one row per order from its earliest header and its item totals, including orders with no items."""
    headers = deduplicate_by_key(
        orders.select("order_id", "ordered_at", "customer_id", "status", "item_count"),
        "order_id",
    )
    totals = aggregate_metrics(
        fact,
        ["order_id"],
        ["items_sold", "gross_revenue", "gross_profit", "net_revenue", "net_profit"],
    )
    return (
        headers.select(
            "order_id",
            "customer_id",
            utc_date("ordered_at").alias("order_date"),
            "status",
            "item_count",
        )
        .join(totals, "order_id", "left")
        .fillna({"items_sold": 0})
    )
