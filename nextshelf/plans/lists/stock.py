"""Suggestion lists constrained by the stock in each area's depot.

Each allocation depends on all earlier ones, so processing within an area is sequential. Spark sorts the accounts
and splits them into bounded batches (waves). Each wave processes all areas in parallel, each within one task,
and only the remaining stock carries over to the next wave.
"""

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, zeroifnull

from nextshelf.operators.windows import number_rows
from nextshelf.plans.refresh.prepare import filter_accounts_with_area, stage_revenue
from nextshelf.plans.refresh.process import LIST_LENGTH, compute_area_popularity
from nextshelf.sources.reader import read_sales, read_table
from nextshelf.sources.scratch import materialize, scratch_folder
from nextshelf.sources.tables import Table

ACCOUNTS_PER_WAVE = 50_000

STOCK_KEYS = ["area_id", "product_id"]


def aggregate_stock(lots: DataFrame) -> DataFrame:
    """Deduplicate lots and sum their units into `stock` per area and product, keeping only positive totals."""
    stock = (
        lots.select("lot_id", *STOCK_KEYS, "units")
        .distinct()
        .groupBy(*STOCK_KEYS)
        .agg(F.sum("units").alias("stock"))
    )
    return stock.filter("stock > 0")


def build_stock_constrained_lists(
    staging: DataFrame,
    accounts: DataFrame,
    stock: DataFrame,
    list_length: int,
    accounts_per_wave: int,
) -> DataFrame:
    """Allocate the top-ranked products still in stock to each area's accounts, in descending revenue order."""
    inventory = materialize(compute_area_popularity(staging).join(stock, STOCK_KEYS))
    customer_revenue = materialize(
        staging.groupBy("customer_id").agg(F.sum("revenue").alias("spent"))
    )
    queue = (
        filter_accounts_with_area(accounts)
        .select("customer_id", "area_id")
        .join(customer_revenue, "customer_id", "left")
    )
    queue = number_rows(
        queue, ["area_id"], [zeroifnull("spent").desc(), "customer_id"], "turn"
    ).rows
    queue = materialize(
        queue.drop("spent").selectExpr(
            "*", f"(turn - 1) div {accounts_per_wave} AS wave"
        )
    )
    purchases = staging.join(inventory, STOCK_KEYS, "semi").select(
        "customer_id", "product_id"
    )
    waves = Table(scratch_folder(staging.sparkSession), partition_by=["wave"])
    waves = waves.replace(queue.join(purchases, "customer_id", "left")).read()

    def allocate_wave(wave_accounts: pa.Table, area_inventory: pa.Table) -> pa.Table:
        return _allocate_stock(wave_accounts, area_inventory, list_length)

    remaining = inventory
    lists = Table(scratch_folder(staging.sparkSession))
    for wave in range((queue.agg(F.max("wave")).first()[0] or 0) + 1):
        if wave:
            allocated_units = (
                lists.read()
                .filter(col("wave") == wave - 1)
                .groupBy(*STOCK_KEYS)
                .count()
            )
            remaining = remaining.join(allocated_units, STOCK_KEYS, "left").withColumn(
                "stock", col("stock") - zeroifnull("count")
            )
            remaining = materialize(remaining.filter("stock > 0").drop("count"))
        by_area = (
            waves.filter(col("wave") == wave)
            .groupBy("area_id")
            .cogroup(remaining.groupBy("area_id"))
        )
        allocations = by_area.applyInArrow(
            allocate_wave,
            "customer_id long, area_id long, wave long, products array<long>",
        )
        allocations = allocations.select(
            "*", posexplode("products").alias("place", "product_id")
        )
        lists.append(
            allocations.selectExpr(
                "customer_id", *STOCK_KEYS, "place + 1 AS suggest_rank", "wave"
            )
        )
    return (
        lists.read()
        .join(inventory, STOCK_KEYS)
        .select("customer_id", "area_id", "suggest_rank", "product_id", "stock")
    )


def _allocate_stock(
    accounts: pa.Table, inventory: pa.Table, list_length: int
) -> pa.Table:
    """Allocate stock for one area and wave.

    `accounts` has one row per account and purchased product, or a single row with a null product if it has none.
    """
    inventory = inventory.sort_by(
        [
            ("buyers", "descending"),
            ("area_revenue", "descending"),
            ("product_id", "ascending"),
        ]
    )
    remaining_units = dict(
        zip(inventory["product_id"].to_pylist(), inventory["stock"].to_pylist())
    )
    keys = ["customer_id", "area_id", "wave"]
    queue = (
        accounts.group_by([*keys, "turn"])
        .aggregate([("product_id", "list")])
        .sort_by("turn")
    )
    lists = []
    for products in queue["product_id_list"]:
        purchased = set(products.as_py())
        lists.append(
            list(
                islice(
                    (
                        product
                        for product in remaining_units
                        if product not in purchased
                    ),
                    list_length,
                )
            )
        )
        for product in lists[-1]:
            remaining_units[product] -= 1
            if not remaining_units[product]:
                del remaining_units[product]
    return queue.select(keys).append_column(
        "products", pa.array(lists, pa.list_(pa.int64()))
    )


def suggest_within_stock(
    spark: SparkSession,
    source: str,
    list_length: int = LIST_LENGTH,
    accounts_per_wave: int = ACCOUNTS_PER_WAVE,
) -> DataFrame:
    """Suggest products up to each area's depot stock, prioritizing the highest-revenue customers.

    Each suggestion consumes one unit. Accounts are processed by descending total revenue, with ties broken by
    lowest id. Out-of-stock products are replaced by the next ones in the area ranking. `accounts_per_wave`
    bounds the data held by one task and does not affect the result.

    Returns one row per customer and rank, with the product and its stock before allocation.
    """
    sales = read_sales(spark, source)
    stock = aggregate_stock(read_table(spark, source, "depot_stock"))
    return build_stock_constrained_lists(
        stage_revenue(sales), sales.accounts, stock, list_length, accounts_per_wave
    )
