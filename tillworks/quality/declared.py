"""Data quality checks run on every build, and the jobs that report their results."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.facts import FACT
from tillworks.models.shop import open_shop_models
from tillworks.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    build_check_report,
    find_orphans,
    find_duplicate_values,
    find_null_violations,
    find_unaccepted_values,
)
from tillworks.operators.rows import union_with_label, union_all
from tillworks.period import DEFAULT_PERIOD, Period

Kind = TypeVar("Kind", bound=Check)

# Accepted order line statuses. A new status fails the build until its revenue treatment is defined.
LINE_STATUSES = ("Processing", "Shipped", "Complete", "Returned", "Cancelled")

PRIMARY_KEYS = {
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "stg_inventory_items": "inventory_item_id",
    "stg_events": "event_id",
    "stg_users": "customer_id",
    "stg_products": "product_id",
    "stg_distribution_centers": "distribution_center_id",
    FACT: "order_item_id",
}


def _build_primary_key_checks(model: str) -> list[Check]:
    return [Unique(model, PRIMARY_KEYS[model]), NotNull(model, PRIMARY_KEYS[model])]


def _build_foreign_key_checks(model: str, *parents: str) -> list[Check]:
    return [
        Relationship(model, PRIMARY_KEYS[parent], parent, PRIMARY_KEYS[parent])
        for parent in parents
    ]


STAGING_CHECKS = (
    *(
        check
        for model in PRIMARY_KEYS
        if model != FACT
        for check in _build_primary_key_checks(model)
    ),
    NotNull("stg_order_items", "order_id"),
    AcceptedValues("stg_order_items", "status", LINE_STATUSES),
    *_build_foreign_key_checks(
        "stg_order_items", "stg_orders", "stg_products", "stg_users"
    ),
    *_build_foreign_key_checks("stg_orders", "stg_users"),
)

MART_CHECKS = (
    *_build_primary_key_checks(FACT),
    *(
        NotNull(FACT, column)
        for column in ("order_id", "customer_id", "product_id", "order_date")
    ),
    AcceptedValues(FACT, "status", LINE_STATUSES),
    *_build_foreign_key_checks(FACT, "stg_users", "stg_products"),
)

ALL_CHECKS = STAGING_CHECKS + MART_CHECKS

# Only failures in the fact table's direct inputs can drop or duplicate revenue, so only those block its build.
BLOCKING_CHECKS = tuple(
    check
    for check in STAGING_CHECKS
    if check.models <= {"stg_orders", "stg_order_items", "stg_inventory_items"}
)


def get_checks_by_type(check_type: type[Kind]) -> list[Kind]:
    """Return all staging and mart checks of the given type."""
    return [check for check in ALL_CHECKS if isinstance(check, check_type)]


def staging_quality_report(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report failure counts for all 20 staging checks, including those that pass."""
    return build_check_report(
        STAGING_CHECKS, open_shop_models(spark, source, period).model
    )


def mart_quality_report(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report failure counts for all 9 revenue fact checks, including those that pass."""
    return build_check_report(
        MART_CHECKS, open_shop_models(spark, source, period).model
    )


def check_unique(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return duplicate keys in the staging models and fact table, with their occurrence counts."""
    shop = open_shop_models(spark, source, period)
    return union_all(
        find_duplicate_values(shop.model(check.model), check.column).select(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("key_value"),
            "occurrences",
        )
        for check in get_checks_by_type(Unique)
    )


def check_not_null(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return fact rows with nulls in required columns, once per null column."""
    required_columns = [
        check.column for check in get_checks_by_type(NotNull) if check.model == FACT
    ]
    return find_null_violations(
        open_shop_models(spark, source, period).fact.select(required_columns),
        required_columns,
    )


def check_accepted_values(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return line statuses outside the five accepted values. These have no gross or net revenue mapping yet."""
    shop = open_shop_models(spark, source, period)
    violations_by_model = {
        check.model: find_unaccepted_values(
            shop.model(check.model), check.column, check.accepted
        )
        for check in get_checks_by_type(AcceptedValues)
    }
    return union_with_label("model", violations_by_model)


def check_relationships(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return orphan rows whose foreign key references a missing order, product or customer."""
    shop = open_shop_models(spark, source, period)
    parent_keys: dict[str, dict[str, DataFrame]] = {}
    for check in get_checks_by_type(Relationship):
        keys = shop.model(check.parent).select(check.parent_column)
        parent_keys.setdefault(check.model, {})[check.column] = keys
    orphans_by_model = {
        model: find_orphans(shop.model(model), keys).select(
            "column_name", F.col(PRIMARY_KEYS[model]).alias("row_key"), "missing_value"
        )
        for model, keys in parent_keys.items()
    }
    return union_with_label("model", orphans_by_model)
