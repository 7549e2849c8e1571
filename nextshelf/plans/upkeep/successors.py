"""Staging purchases under each product's current successor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from nextshelf.functions.money import total_revenue
from nextshelf.operators.chains import resolve_roots
from nextshelf.plans.refresh.prepare import (
    get_order_lines_between,
    staging_table,
    with_area,
)
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize, output_folder


def prepare_relaunches(sales: Sales) -> DataFrame:
    """Build the staging table, rolling up purchases of replaced products to their current successor.

    `source_products` counts the distinct products in the successor chain that the customer bought. An order
    containing several of them is counted once.
    """
    successor_map = materialize(
        resolve_roots(sales.products, "product_id", "successor_id", "current_id")
    )
    totals = (
        get_order_lines_between(sales.lines, sales.headers)
        .join(successor_map, "product_id")
        .groupBy("customer_id", "current_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            total_revenue(),
            count_distinct("product_id").alias("source_products"),
        )
    )
    return with_area(totals, sales.accounts).selectExpr(
        "customer_id",
        "area_id",
        "current_id AS product_id",
        "order_count",
        "revenue",
        "source_products",
    )


def prepare_with_successors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage purchases under each product's current successor, so that relaunches are not suggested as new.

    Successors are resolved transitively; a product whose chain contains a cycle maps to itself. This replaces
    the standard prepare step, so the process step can run afterwards on the same `output`.

    Returns one row per customer and current product, with area, order count, revenue and source product count.
    """
    staging = prepare_relaunches(read_sales(spark, source))
    return staging_table(output_folder(spark, output)).replace(staging).read()
