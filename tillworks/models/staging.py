"""The staging layer: raw tables with business column names, no future-dated rows and minimal PII."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from tillworks.operators.rows import filter_before

CURRENT_TIMESTAMP_SQL = "current_timestamp()"


@dataclass(frozen=True)
class StagingModel:
    """A business-facing projection of one raw table that preserves its grain and values.

    ``passed`` is a column allowlist, so columns added to the source later cannot leak. Columns in
    ``hashed`` appear as ``<name>_hash``, an unsalted SHA-256 of the exact text. This is pseudonymization,
    not anonymization: hashes can be matched. ``past_only`` excludes rows created at or after ``as_of``.
    """

    passed: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)
    hashed: tuple[str, ...] = ()
    past_only: bool = False

    def select_list(self) -> list[str]:
        passthrough_exprs = [
            f"`{column}` AS `{self.renamed.get(column, column)}`"
            for column in self.passed
        ]
        return passthrough_exprs + [
            f"sha2(`{column}`, 256) AS `{column}_hash`" for column in self.hashed
        ]

    def project(self, raw_df: DataFrame) -> DataFrame:
        """Select the model's columns without filtering rows."""
        return raw_df.selectExpr(*self.select_list())

    def apply(self, raw_df: DataFrame, as_of: datetime) -> DataFrame:
        """Apply the staging model to a raw batch or streaming DataFrame."""
        return self.project(
            filter_before(raw_df, "created_at", as_of) if self.past_only else raw_df
        )

    def view_query(
        self,
        relation: str,
        as_of: datetime | None,
        now_sql: str = CURRENT_TIMESTAMP_SQL,
    ) -> str:
        """Return the model as SQL over ``relation``. Without ``as_of``, ``now_sql`` is evaluated at query time."""
        as_of_sql = now_sql if as_of is None else f"TIMESTAMP_LTZ '{as_of.isoformat()}'"
        query = f"SELECT {', '.join(self.select_list())} FROM {relation}"
        return f"{query} WHERE created_at < {as_of_sql}" if self.past_only else query


LIFECYCLE_COLUMNS = ("created_at", "shipped_at", "delivered_at", "returned_at")
COORDINATE_COLUMNS = ("latitude", "longitude")

# Each model's allowlisted columns, in source order, and any renames to business names.
STAGING_MODELS = {
    "orders": StagingModel(
        passed=(
            "order_id",
            "user_id",
            "status",
            "gender",
            *LIFECYCLE_COLUMNS,
            "num_of_item",
        ),
        renamed={
            "user_id": "customer_id",
            "created_at": "ordered_at",
            "num_of_item": "item_count",
        },
        past_only=True,
    ),
    "order_items": StagingModel(
        passed=(
            "id",
            "order_id",
            "user_id",
            "product_id",
            "inventory_item_id",
            "status",
            "sale_price",
            *LIFECYCLE_COLUMNS,
        ),
        renamed={
            "id": "order_item_id",
            "user_id": "customer_id",
            "created_at": "ordered_at",
        },
        past_only=True,
    ),
    # The denormalized product name and brand on each inventory item go stale, so they are excluded.
    "inventory_items": StagingModel(
        passed=("id", "product_id", "created_at", "sold_at", "cost"),
        renamed={"id": "inventory_item_id", "created_at": "received_at"},
    ),
    "events": StagingModel(
        passed=(
            "id",
            "user_id",
            "session_id",
            "sequence_number",
            "event_type",
            "uri",
            "browser",
            "traffic_source",
            "city",
            "state",
            "postal_code",
            "created_at",
        ),
        renamed={"id": "event_id", "user_id": "customer_id", "created_at": "event_at"},
        past_only=True,
    ),
    "users": StagingModel(
        passed=(
            "id",
            "gender",
            "age",
            "city",
            "state",
            "country",
            "postal_code",
            *COORDINATE_COLUMNS,
            "traffic_source",
            "created_at",
        ),
        renamed={"id": "customer_id", "created_at": "customer_since"},
        hashed=("email",),
    ),
    "products": StagingModel(
        passed=(
            "id",
            "name",
            "brand",
            "category",
            "department",
            "sku",
            "cost",
            "retail_price",
            "distribution_center_id",
        ),
        renamed={"id": "product_id", "name": "product_name"},
    ),
    "distribution_centers": StagingModel(
        passed=("id", "name", *COORDINATE_COLUMNS),
        renamed={"id": "distribution_center_id", "name": "distribution_center_name"},
    ),
}


def get_staging_name(table: str) -> str:
    return f"stg_{table}"
