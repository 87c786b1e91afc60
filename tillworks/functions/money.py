"""Exact decimal sums for cases where floating-point error could change a ranking or leave a non-zero balance."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(amount: Column) -> Column:
    """Cast an amount to decimal so that its sum does not depend on row order."""
    return amount.cast("decimal(38, 10)")


def sum_to_cents(amount_col: str) -> Column:
    """Return the exact sum of a column, rounded half up to cents."""
    return F.round(F.sum(to_decimal(F.col(amount_col))), 2)
