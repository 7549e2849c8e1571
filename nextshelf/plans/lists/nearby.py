"""Suggestions based on geographically nearest shops, regardless of area boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, desc, explode, expr, sort_array

from nextshelf.functions.geo import has_valid_coordinates, to_cartesian
from nextshelf.operators.neighbours import nearest_neighbours
from nextshelf.operators.partitions import repartition_by_keys
from nextshelf.operators.ranking import top_n
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    filter_accounts_with_area,
    prepare,
)
from nextshelf.plans.refresh.process import LIST_LENGTH
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize

# A shop's products are shuffled as arrays. Each array covers this many consecutive ids, which bounds its size.
IDS_PER_BLOCK = 65_536


def collect_purchased_products(staging: DataFrame) -> DataFrame:
    """Collect purchased `products` into one sorted array per account `id` and `block` of product ids."""
    block = expr(f"product_id div {IDS_PER_BLOCK} AS block")
    grouped = staging.groupBy(col("customer_id").alias("id"), block)
    return grouped.agg(sort_array(collect_list("product_id")).alias("products"))


def pool_neighbour_products(
    neighbour_lists: DataFrame, product_blocks: DataFrame
) -> DataFrame:
    """Collect each customer's `own` products and a sorted `pool` of its neighbours' products, per block."""
    neighbour_pairs = neighbour_lists.selectExpr(
        "id AS customer_id",
        "size(neighbours) AS found",
        "explode(array_append(neighbours, id)) AS id",
    )
    return (
        repartition_by_keys(neighbour_pairs.join(product_blocks, "id"), "customer_id")
        .groupBy("customer_id", expr("bigint(found) AS neighbours"), "block")
        .agg(
            expr(
                "flatten(collect_list(products) FILTER (WHERE id = customer_id)) AS own"
            ),
            expr(
                "sort_array(flatten(collect_list(products) FILTER (WHERE id <> customer_id))) AS pool"
            ),
        )
    )


def build_lists_from_pools(
    pools: DataFrame, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return the most frequent products in each customer's pool, excluding those already purchased.

    Most products occur once, and of those only the lowest ids can make the list. Exploding only those and the
    repeated products from the pool keeps the cost low even when a neighbour buys every product.
    """
    tagged_products = expr(f"""explode(map(
            'repeat', filter(pool, (product, i) -> product = get(pool, i - 1)),
            'lowest', slice(array_except(pool, own), 1, {list_length}),
            'own', own
        )) AS (kind, products)""")
    candidates = (
        pools.select("customer_id", "neighbours", tagged_products)
        .withColumn("product_id", explode("products"))
        .groupBy(*PAIR_KEYS, "neighbours")
        .agg(
            expr("count_if(kind = 'repeat') + 1 AS neighbour_buyers"),
            expr("bool_or(kind = 'own') AS bought"),
        )
        .filter("NOT bought")
    )
    order = [desc("neighbour_buyers"), "product_id"]
    lists = top_n(candidates, ["customer_id"], order, list_length, "suggest_rank")
    return lists.select(
        "customer_id", "suggest_rank", "product_id", "neighbour_buyers", "neighbours"
    )


def suggest_nearby(
    spark: SparkSession, source: str, neighbours: int = 20, metres: int = 2000
) -> DataFrame:
    """Suggest products purchased by the nearest shops, regardless of area.

    An account's neighbours are the nearest `neighbours` other accounts with purchases within `metres`. Only
    accounts with an area and valid coordinates are included. Accounts without neighbours get no suggestions.

    Returns one row per customer and rank, with the product, the number of neighbours that bought it and the
    total neighbour count.
    """
    sales = read_sales(spark, source)
    product_blocks = materialize(collect_purchased_products(prepare(sales)))
    shops = filter_accounts_with_area(sales.accounts).filter(has_valid_coordinates())
    shops = materialize(
        shops.select(col("customer_id").alias("id"), to_cartesian().alias("point"))
    )
    neighbour_lists = nearest_neighbours(
        shops, shops.join(product_blocks, "id", "semi"), neighbours, metres
    )
    return build_lists_from_pools(
        pool_neighbour_products(neighbour_lists, product_blocks)
    )
