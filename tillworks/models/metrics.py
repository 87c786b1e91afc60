"""Governed business metric definitions, shared by every report."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillworks.functions.dates import month_start

# An order item with a null status matches neither condition, unless it was returned.
KEPT_CONDITION = "NOT is_returned AND NOT is_cancelled"
RETURNED_OR_CANCELLED_CONDITION = "is_returned OR is_cancelled"

# Aggregates over the revenue fact, written in SQL so that dashboards can reuse them. Rates and
# margins are fractions computed as ratios of sums; like the averages and the order count they are
# non-additive and must be recomputed from the fact at each grain.
METRICS = {
    "gross_revenue": "sum(sale_price)",
    "gross_profit": "sum(gross_profit)",
    "gross_margin_pct": "try_divide(sum(gross_profit), sum(sale_price))",
    "return_rate_pct": "try_divide(count_if(is_returned), count(*))",
    "cancellation_rate_pct": "try_divide(count_if(is_cancelled), count(*))",
    "net_revenue": f"sum(sale_price) FILTER (WHERE {KEPT_CONDITION})",
    "net_profit": f"sum(gross_profit) FILTER (WHERE {KEPT_CONDITION})",
    "return_cost": "sum(gross_profit) FILTER (WHERE is_returned)",
    "items_sold": "count(*)",
    "order_count": "count(DISTINCT order_id)",
    "avg_order_value": "try_divide(sum(sale_price), count(DISTINCT order_id))",
    "avg_days_to_ship": "avg(days_to_ship)",
    "avg_days_to_deliver": "avg(days_to_deliver)",
}


def metric(name: str) -> Column:
    """Return a governed metric as an aliased aggregate expression over the fact."""
    if name not in METRICS:
        raise ValueError(
            f"unknown metric {name!r}; the metrics are {', '.join(METRICS)}"
        )
    return F.expr(METRICS[name]).alias(name)


def order_month() -> Column:
    return month_start("order_date").alias("month")


def kept_items(fact: DataFrame) -> DataFrame:
    """Filter to order items that were neither returned nor cancelled, the basis of all net metrics."""
    return fact.filter(KEPT_CONDITION)


def group_by_grain(fact: DataFrame, grain: Sequence[str]) -> GroupedData:
    """Group the fact by the given columns, resolving ``month`` to the order month."""
    return fact.groupBy(*(order_month() if name == "month" else name for name in grain))


def aggregate_metrics(
    fact: DataFrame, grain: Sequence[str] = (), metrics: Iterable[str] = METRICS
) -> DataFrame:
    """Compute governed metrics at the given grain."""
    return group_by_grain(fact, grain).agg(*map(metric, metrics))
