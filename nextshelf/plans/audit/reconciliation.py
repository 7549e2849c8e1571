"""Reconcile raw order lines with the prepare step: each line is either staged or dropped with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from nextshelf.functions.dates import month_start
from nextshelf.functions.money import line_revenue, total_revenue
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table


def order_totals(sales: Sales) -> DataFrame:
    """Aggregate lines by order, load month and whether the product is known, and assign an `outcome`.

    The outcome is 'kept' or the first applicable drop reason. Lines are aggregated before the join to orders.
    """
    totals = (
        _with_is_product(sales)
        .groupBy("order_id", month_start("loaded_ts").alias("load_month"), "is_product")
        .agg(count("*").alias("line_count"), F.sum(line_revenue()).alias("revenue"))
    )
    accounts = sales.accounts.selectExpr(
        "customer_id", "area_id IS NOT NULL AS has_area"
    )
    orders = sales.headers.join(accounts, "customer_id", "left")
    outcome = (
        when(col("is_order").isNull(), "no_order")
        .when(col("has_area").isNull(), "no_customer")
        .when(~col("has_area"), "no_area")
        .when(~col("is_product"), "no_product")
        .otherwise("kept")
    )
    joined = totals.join(
        orders.selectExpr("order_id", "has_area", "true AS is_order"),
        "order_id",
        "left",
    )
    return joined.select(*totals.columns, outcome.alias("outcome"))


def prepare_reconciliation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconcile order line counts and revenue, and quarantine the lines that the prepare step drops.

    The drop reason is the first of these that applies: 'no_order', 'no_customer', 'no_area', 'no_product'.

    Returns one row per load month and outcome, with the line count, distinct order count and revenue. Line
    counts sum to the source row count, and 'kept' revenue sums to the staging table's total.
    """
    sales = read_sales(spark, source)
    totals = materialize(order_totals(sales))
    drop_reasons = materialize(
        totals.filter("outcome <> 'kept'")
        .select("order_id", "is_product", "outcome")
        .distinct()
    )
    dropped = _with_is_product(sales).join(drop_reasons, ["order_id", "is_product"])
    Table(output_folder(spark, output) / "dropped_lines").replace(
        dropped.select(*sales.lines.columns, "outcome")
    )
    return totals.groupBy("load_month", "outcome").agg(
        F.sum("line_count").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        total_revenue(),
    )


def _with_is_product(sales: Sales) -> DataFrame:
    known_products = sales.products.selectExpr("product_id", "true AS is_product")
    return sales.lines.join(known_products, "product_id", "left").fillna(
        {"is_product": False}
    )
