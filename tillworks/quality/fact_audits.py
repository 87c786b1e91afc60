"""Audits of the revenue fact build: dropped, duplicated, uncosted and inconsistent order lines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_month
from tillworks.models.changes import CdcShop
from tillworks.models.metrics import KEPT_CONDITION, order_month
from tillworks.models.shop import SourceShopModels, open_shop_models
from tillworks.operators.joins import lookup_join, semi_join
from tillworks.operators.rows import union_with_label
from tillworks.period import DEFAULT_PERIOD, Period

SIDES = ("before", "after")


def _with_costed_row_count(lines: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Add each line's row count after the cost join, without materializing the fan-out."""
    match_counts = inventory_items.groupBy("inventory_item_id").agg(
        F.count("*").alias("costed_rows")
    )
    return lookup_join(lines, match_counts, "inventory_item_id").fillna(
        {"costed_rows": 1}
    )


def _sum_or_zero(amount: Column) -> Column:
    return F.zeroifnull(F.sum(amount))


def compute_grain_changes(
    lines: DataFrame, inventory_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute how the fact's cost and order joins each change the row count of the staged lines."""
    header_counts = orders.groupBy("order_id").agg(F.count("*").alias("headers"))
    fanout = lookup_join(
        _with_costed_row_count(lines, inventory_items), header_counts, "order_id"
    ).fillna({"headers": 0})

    def summarize_join(name: str, rows_in: Column, matches: Column) -> Column:
        dropped = _sum_or_zero(F.when(matches == 0, rows_in))
        multiplied = _sum_or_zero(F.when(matches > 1, rows_in))
        return F.struct(
            F.lit(name).alias("step_name"),
            _sum_or_zero(rows_in).alias("rows_in"),
            _sum_or_zero(rows_in * matches).alias("rows_out"),
            dropped.alias("dropped_rows"),
            multiplied.alias("multiplied_rows"),
            ((dropped == 0) & (multiplied == 0)).alias("grain_kept"),
        )

    costed_rows = F.col("costed_rows")
    steps = F.array(
        summarize_join("cost", F.lit(1), costed_rows),
        summarize_join("order", costed_rows, F.col("headers")),
    )
    return fanout.agg(steps.alias("steps")).select(F.inline("steps"))


def audit_grain(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Check whether the cost and order joins preserve the grain of one row per order line.

    Dropped and duplicated lines are counted separately so that they cannot cancel out.
    """
    shop = open_shop_models(spark, source, period)
    return compute_grain_changes(
        shop.staged("order_items"),
        shop.staged("inventory_items"),
        shop.staged("orders"),
    )


def reconcile_source_to_fact(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile source line counts and revenue to the fact by outcome: included, duplicated or a drop reason.

    All outcomes except ``extra_copy`` sum to the source; ``in_fact`` and ``extra_copy`` sum to the fact.
    """
    shop = SourceShopModels(spark, source, period)
    created_at = F.col("created_at")
    is_loaded = created_at >= period.cutoff
    is_past = created_at < period.as_of
    header_counts = (
        shop.source("orders")
        .groupBy("order_id")
        .agg(
            F.count_if(is_loaded).alias("raw_headers"),
            F.count_if(is_loaded & is_past).alias("staged_headers"),
        )
    )
    # Order matters: a dropped line is assigned the first matching reason.
    drop_reasons = {
        "no_order": F.isnull("raw_headers"),
        "order_out_of_scope": F.col("raw_headers") == 0,
        "line_not_past": created_at.isNull() | ~is_past,
        "future_order": F.col("staged_headers") == 0,
    }
    outcome = F.coalesce(
        *(F.when(condition, name) for name, condition in drop_reasons.items()),
        F.lit("in_fact"),
    )
    lines = _with_costed_row_count(
        shop.source("order_items"), shop.staged("inventory_items")
    )
    lines = lookup_join(lines, header_counts, "order_id").withColumn("outcome", outcome)

    weights = {
        name: F.when(F.col("outcome") == name, 1) for name in [*drop_reasons, "in_fact"]
    }
    weights["extra_copy"] = weights["in_fact"] * (
        F.col("staged_headers") * F.col("costed_rows") - 1
    )
    outcome_totals = [
        F.struct(
            F.lit(name).alias("outcome"),
            _sum_or_zero(weight).alias("line_count"),
            _sum_or_zero(weight * F.col("sale_price")).alias("revenue"),
        )
        for name, weight in weights.items()
    ]
    return lines.agg(F.array(*outcome_totals).alias("accounts")).select(
        F.inline("accounts")
    )


def audit_cost_coverage(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report how much monthly revenue has no unit cost, by reason. Missing costs understate the margin."""
    shop = SourceShopModels(spark, source, period)
    is_loaded = F.col("created_at") >= period.cutoff
    inventory_counts = (
        shop.source("inventory_items")
        .groupBy(F.col("id").alias("inventory_item_id"))
        .agg(
            F.count_if(is_loaded).alias("loaded"),
            F.count_if(is_loaded & F.isnotnull("cost")).alias("costed"),
        )
    )
    cost_state = (
        F.when(F.col("costed") > 0, "costed")
        .when(F.col("loaded") > 0, "null_cost")
        .when(F.col("loaded") == 0, "unit_out_of_scope")
        .otherwise("no_unit")
    )
    monthly_revenue = F.sum("revenue").over(Window.partitionBy("month"))
    return (
        lookup_join(shop.staged("order_items"), inventory_counts, "inventory_item_id")
        .groupBy(utc_month("ordered_at").alias("month"), cost_state.alias("cost_state"))
        .agg(F.count("*").alias("line_count"), F.sum("sale_price").alias("revenue"))
        .withColumn("revenue_share", F.try_divide("revenue", monthly_revenue))
    )


def find_line_inconsistencies(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per staged line and violated rule (``finding``). Comparisons with null are not violations."""
    # Min and max are enough to detect a mismatch between a line and any of its order's duplicate headers.
    header_bounds = orders.groupBy("order_id").agg(
        F.max("ordered_at").alias("last_placed_at"),
        F.min("customer_id").alias("lowest_customer"),
        F.max("customer_id").alias("highest_customer"),
    )
    status = F.col("status")
    customer_id = F.col("customer_id")
    shipped_at = F.col("shipped_at")
    delivered_at = F.col("delivered_at")
    returned_at = F.col("returned_at")
    rules = {
        "returned_without_time": (status == "Returned") & returned_at.isNull(),
        "time_without_returned": (status != "Returned") & returned_at.isNotNull(),
        "delivered_unshipped": delivered_at.isNotNull() & shipped_at.isNull(),
        "delivered_before_shipped": delivered_at < shipped_at,
        "returned_before_delivered": returned_at < delivered_at,
        "shipped_before_order": shipped_at < F.col("last_placed_at"),
        "customer_differs": (customer_id != F.col("lowest_customer"))
        | (customer_id != F.col("highest_customer")),
    }
    findings = F.array(*(F.when(condition, name) for name, condition in rules.items()))
    return (
        lookup_join(lines, header_bounds, "order_id")
        .select("order_item_id", "order_id", F.explode(findings).alias("finding"))
        .filter(F.isnotnull("finding"))
    )


def audit_line_consistency(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find order lines whose status, timestamps or customer conflict with each other or with the order header."""
    shop = open_shop_models(spark, source, period)
    return find_line_inconsistencies(shop.staged("order_items"), shop.staged("orders"))


def audit_declared_line_counts(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find order headers whose declared line count differs from the line count in the raw layer.

    A line missing from the source fails no other check, so this is the only sign of its missing revenue.
    Future-dated lines are included because the header counts them too. ``loaded_lines`` includes exact
    duplicates, but the header is compared with ``distinct_lines``.
    """
    shop = open_shop_models(spark, source, period)
    lines = shop.raw("order_items")
    loaded_counts = (
        lines.groupBy(lines.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("loaded_lines"), F.count("*").alias("distinct_lines")
        )
    )
    declared_counts = (
        shop.staged("orders")
        .select("order_id", F.col("item_count").alias("declared_lines"))
        .dropna()
    )
    return (
        lookup_join(declared_counts, loaded_counts, "order_id")
        .fillna({"loaded_lines": 0, "distinct_lines": 0})
        .filter(F.col("declared_lines") != F.col("distinct_lines"))
        .distinct()
    )


def audit_units_sold_twice(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find inventory items whose cost is charged to more than one order line in the fact.

    Only lines included in the fact and items with a non-null cost are considered. Lines are identified
    by ``(order_item_id, order_id)``, with a null id treated as a regular value.
    """
    shop = open_shop_models(spark, source, period)
    sold_lines = semi_join(
        shop.lines.filter(F.isnotnull("inventory_item_id")),
        shop.staged("orders"),
        "order_id",
    )
    line_counts = sold_lines.groupBy("inventory_item_id").agg(
        F.count_distinct(F.struct("order_item_id", "order_id")).alias("line_count"),
        F.min("order_item_id").alias("first_order_item_id"),
        F.max("order_item_id").alias("last_order_item_id"),
    )
    costed_items = shop.staged("inventory_items").filter(F.isnotnull("cost"))
    return semi_join(
        line_counts.filter(F.col("line_count") > 1), costed_items, "inventory_item_id"
    )


def find_restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the fact by month. An updated row counts as both removed and added."""
    snapshots = union_with_label(
        "side", {"before": before, "after": after.select(before.columns)}
    )
    row_counts = snapshots.groupBy(before.columns).agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in SIDES)
    )
    unchanged_count = F.least(*SIDES)
    net_metrics = [
        F.sum(
            F.when(
                F.expr(KEPT_CONDITION) & (F.col(side) > 0), F.col(amount) * F.col(side)
            )
        ).alias(f"{name}_{side}")
        for name, amount in {
            "net_revenue": "sale_price",
            "net_profit": "gross_profit",
        }.items()
        for side in SIDES
    ]
    return row_counts.groupBy(order_month()).agg(
        F.sum(unchanged_count).alias("unchanged_rows"),
        F.sum(F.col("before") - unchanged_count).alias("removed_rows"),
        F.sum(F.col("after") - unchanged_count).alias("added_rows"),
        *net_metrics,
        ((F.sum("before") > 0) & F.bool_or(F.col("before") != F.col("after"))).alias(
            "is_restated"
        ),
    )


def audit_restated_months(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    later_by: timedelta = timedelta(days=31),
) -> DataFrame:
    """Report which months of the fact are restated by CDC changes arriving within ``later_by`` after the period."""
    updated_shop = CdcShop(
        spark, source, Period(period.cutoff, period.as_of + later_by)
    )
    return find_restated_months(
        SourceShopModels(spark, source, period).fact, updated_shop.fact
    )
