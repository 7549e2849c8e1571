"""Personalized suggestions using item-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from nextshelf.operators.cooccurrence import symmetrize_pairs, count_cooccurrences
from nextshelf.operators.partitions import repartition_by_keys
from nextshelf.operators.ranking import top_n
from nextshelf.operators.windows import number_rows
from nextshelf.plans.refresh.prepare import PAIR_KEYS, stage_pairs
from nextshelf.plans.refresh.process import LIST_LENGTH
from nextshelf.sources.reader import read_sales

# Similarity is stored in integer millionths so that sums, and hence ties, are exact.
SIMILARITY_SCALE = 1_000_000


def find_similar_products(staging: DataFrame, kept: int, min_shared: int) -> DataFrame:
    """Return the top `kept` similar products for each product, by Jaccard similarity of their buyers."""
    pairs = symmetrize_pairs(
        count_cooccurrences(staging.select(*PAIR_KEYS), min_shared)
    ).selectExpr(
        "item AS product_id",
        "partner AS similar_id",
        f"({SIMILARITY_SCALE} * together) div (item_baskets + partner_baskets - together) AS similarity",
    )
    return top_n(
        pairs, ["product_id"], [desc("similarity"), "similar_id"], kept, "place"
    ).drop("place")


def build_item_similarity_lists(
    staging: DataFrame, similarities: DataFrame, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Rank unpurchased products by total similarity to an account's purchases; `because_of` is the top contributor.

    Purchases are repartitioned by customer before joining the similarity edges, so the join fan-out needs no
    further shuffle as long as the edges are small enough to broadcast.
    """
    # Self-edges flag the products an account has already purchased without an extra join.
    self_edges = (
        staging.select("product_id")
        .distinct()
        .withColumn("similar_id", col("product_id"))
    )
    edges = similarities.unionByName(self_edges, allowMissingColumns=True)
    edges = number_rows(
        edges, ["similar_id"], [desc("similarity"), "product_id"], "reason_no"
    ).rows
    candidates = (
        repartition_by_keys(staging.select(*PAIR_KEYS), "customer_id")
        .join(edges, "product_id")
        .groupBy("customer_id", "similar_id")
        .agg(
            F.sum("similarity").alias("points"),
            F.min("reason_no").alias("reason_no"),
            expr("bool_or(product_id = similar_id) AS bought"),
        )
        .filter("NOT bought")
    )
    lists = top_n(
        candidates,
        ["customer_id"],
        [desc("points"), "similar_id"],
        list_length,
        "suggest_rank",
    )
    return lists.join(edges, ["similar_id", "reason_no"]).selectExpr(
        "customer_id",
        "suggest_rank",
        "similar_id AS product_id",
        "points",
        "product_id AS because_of",
    )


def suggest_from_similar_products(
    spark: SparkSession, source: str, kept: int = 20, min_shared: int = 2
) -> DataFrame:
    """Suggest products similar to a customer's purchases, with the main reason for each suggestion.

    Similarity is the Jaccard index of two products' buyers. Each product retains its `kept` most similar
    products among those with at least `min_shared` buyers in common.

    Returns one row per customer and rank, with the product, its total similarity in millionths as `points`,
    and the purchased product that contributes most to that score.
    """
    staging = stage_pairs(read_sales(spark, source))
    return build_item_similarity_lists(
        staging, find_similar_products(staging, kept, min_shared)
    )
