"""Best-selling products per area: overall, by the customer's area at order time, and by month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from nextshelf.functions.dates import month_start
from nextshelf.functions.money import line_revenue, total_revenue
from nextshelf.operators.asof import asof_join
from nextshelf.operators.windows import number_rows
from nextshelf.plans.refresh.prepare import prepare, purchases
from nextshelf.plans.refresh.views import TOP_N, rank_top_products
from nextshelf.sources.reader import read_sales, read_table
from nextshelf.sources.scratch import materialize


def with_area_at_order_time(
    headers: DataFrame, accounts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Look up the customer's `area_id` as of each order, dropping orders with no timestamp or no area."""
    orders = asof_join(
        headers.select("order_id", "customer_id", "order_ts").dropna(),
        updates.withColumn("area_id", expr("if(is_deleted, NULL, area_id)")),
        "last_update",
        keys=["customer_id"],
        time="order_ts",
        event=["changed_ts", "change_id", "area_id"],
    )
    return (
        orders.join(accounts.select("customer_id", "area_id"), "customer_id", "left")
        .withColumn(
            "area_id", expr("if(last_update IS NULL, area_id, last_update.area_id)")
        )
        .filter("area_id IS NOT NULL")
        .select("order_id", "customer_id", "area_id")
    )


def monthly_movers(purchase_lines: DataFrame) -> DataFrame:
    """Rank each area's monthly top ten by revenue, with the previous month's rank and the top-ten streak."""
    monthly_revenue = (
        purchase_lines.filter("order_ts IS NOT NULL")
        .groupBy("area_id", month_start("order_ts").alias("order_month"), "product_id")
        .agg(total_revenue())
    )
    ranked = number_rows(
        monthly_revenue,
        ["area_id", "order_month"],
        [desc("revenue"), "product_id"],
        "place",
    ).rows
    previous_ranks = ranked.selectExpr(
        "area_id",
        "add_months(order_month, 1) AS order_month",
        "product_id",
        "int(place) AS previous_rank",
    )
    product_window = Window.partitionBy("area_id", "product_id").orderBy("order_month")
    streak_start = expr(f"max(if(previous_rank <= {TOP_N}, NULL, order_month))").over(
        product_window
    )
    months_since_entry = (
        "12 * (year(order_month) - year(entered)) + month(order_month) - month(entered)"
    )
    return (
        ranked.filter(col("place") <= TOP_N)
        .join(previous_ranks, ["area_id", "order_month", "product_id"], "left")
        .withColumn("entered", streak_start)
        .selectExpr(
            "area_id",
            "order_month",
            "int(place) AS product_rank",
            "product_id",
            "revenue",
            "previous_rank",
            f"{months_since_entry} + 1 AS streak_months",
        )
    )


def top_ten_sold_products(spark: SparkSession, source: str) -> DataFrame:
    """Rank each area's top ten products by revenue, for comparison with its top ten suggested products.

    Returns one row per area and rank, with the area and product names and the product's revenue, buyer count
    and order count in that area.
    """
    sales = read_sales(spark, source)
    areas = read_table(spark, source, "areas")
    product_sales = (
        prepare(sales)
        .groupBy("area_id", "product_id")
        .agg(
            total_revenue(),
            count("*").alias("buyers"),
            F.sum("order_count").alias("order_count"),
        )
    )
    metric_columns = ["revenue", "buyers", "order_count"]
    return (
        rank_top_products(materialize(product_sales), ["revenue"])
        .join(areas.select("area_id", "area_name"), "area_id", "left")
        .join(sales.products.select("product_id", "product_name"), "product_id", "left")
        .select(
            "area_id",
            "area_name",
            "product_rank",
            "product_id",
            "product_name",
            *metric_columns,
        )
    )


def top_ten_sold_as_of_area(spark: SparkSession, source: str) -> DataFrame:
    """Rank each area's ten best sellers, attributing each sale to the customer's area at order time.

    The area comes from the customer's latest update as of the order, falling back to the customer master.
    Sales with no order timestamp, or made while the customer was deleted or had no area, are excluded.

    Returns one row per area and rank, with the product, its revenue and its distinct buyer count.
    """
    sales = read_sales(spark, source)
    orders = with_area_at_order_time(
        sales.headers, sales.accounts, read_table(spark, source, "account_updates")
    )
    product_sales = (
        sales.lines.join(sales.products, "product_id", "semi")
        .withColumn("revenue", line_revenue())
        .join(orders, "order_id")
        .groupBy("area_id", "product_id")
        .agg(total_revenue(), count_distinct("customer_id").alias("buyers"))
    )
    ranked = rank_top_products(product_sales, ["revenue"])
    return ranked.select("area_id", "product_rank", "product_id", "revenue", "buyers")


def top_ten_monthly_movers(spark: SparkSession, source: str) -> DataFrame:
    """Track month-over-month rank changes among each area's ten best sellers.

    Returns one row per area, month and rank, with the product, its revenue, its previous month's rank (even if
    outside the top ten), and its number of consecutive months in the top ten.
    """
    return monthly_movers(purchases(read_sales(spark, source)))
