"""Exact decimal arithmetic for revenue. Revenue is a ranking tiebreaker, so it never uses floating point."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

REVENUE_TYPE = "decimal(28,4)"


def line_revenue() -> Column:
    """Return an order line's `price` net of its `discount`, or 0 if either is null."""
    return expr("coalesce(price * (1 - discount), 0)")


def total_revenue(column: str = "revenue") -> Column:
    """Return the sum of `column` aliased as `revenue`, or 0 if there are no non-null values."""
    return expr(f"CAST(coalesce(sum({column}), 0) AS {REVENUE_TYPE}) AS revenue")
