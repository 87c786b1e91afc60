"""The raw layer: an unmodified copy of the in-scope source data.

Facts are filtered by the cutoff. Dimensions are copied in full, since a new order may reference a
customer or product created at any time. Nothing is renamed, cleaned or deduplicated here.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from tillworks.operators.joins import semi_join
from tillworks.operators.rows import since
from tillworks.sources.warehouse import UNSORTED_LAYOUT, TableLayout

LAYOUTS = {
    "orders": TableLayout(dated_by="created_at", clustered_by="user_id"),
    "order_items": TableLayout(dated_by="created_at", clustered_by="order_id"),
    "inventory_items": TableLayout(dated_by="created_at"),
    "events": TableLayout(dated_by="created_at", clustered_by="user_id"),
    "users": TableLayout(clustered_by="id"),
    "products": UNSORTED_LAYOUT,
    "distribution_centers": UNSORTED_LAYOUT,
}
FACT_TABLES = ("orders", "order_items", "inventory_items", "events")


def raw_name(table: str) -> str:
    return f"raw_{table}"


def read_in_scope_rows(
    table: str, read_table: Callable[[str], DataFrame], cutoff: datetime
) -> DataFrame:
    """Read the source rows that belong in the raw layer. ``read_table`` loads a source table by name.

    Order items are filtered by their parent order, regardless of their own timestamp. Filtering each table
    on its own timestamp would orphan the late items of orders placed just before the cutoff.
    """
    if table == "order_items":
        return semi_join(
            read_table(table),
            read_in_scope_rows("orders", read_table, cutoff),
            "order_id",
        )
    if table in FACT_TABLES:
        return since(read_table(table), "created_at", cutoff)
    return read_table(table)
