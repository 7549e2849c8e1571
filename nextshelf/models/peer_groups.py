"""Cluster customers by category mix, as an alternative to area-based peer groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, posexplode

from nextshelf.operators.windows import number_rows
from nextshelf.plans.refresh.prepare import prepare
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize

KMEANS_SETTINGS = {"maxIter": 15, "tol": 1e-3, "seed": 1}


def build_category_profiles(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each account's number of categorised products (`product_count`) and category shares (`profile`)."""
    products = products.filter("category IS NOT NULL")
    categories = number_rows(
        products.select("category").distinct(), [], ["category"], "place"
    )
    share_expr = "coalesce(counts[place], 0) / product_count"
    return (
        staging.join(
            products.join(categories.rows, "category").select("product_id", "place"),
            "product_id",
        )
        .groupBy("customer_id", "place")
        .agg(count("*").alias("products"))
        .groupBy("customer_id")
        .agg(
            F.sum("products").alias("product_count"),
            expr("map_from_entries(collect_list(struct(place, products))) AS counts"),
        )
        .withColumn(
            "profile",
            expr(
                f"transform(sequence(1L, {categories.total}L), place -> {share_expr})"
            ),
        )
        .drop("counts")
    )


def assign_peer_groups(profiles: DataFrame, groups: int) -> DataFrame:
    """Assign each account a k-means `peer_group` and compute its Euclidean `distance` from the group's centroid.

    Centroids are recomputed from the final assignments, because the model's centres lag by one iteration.
    """
    profiles = materialize(profiles)
    if profiles.count() > 1 and groups > 1:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        model = KMeans(k=groups, predictionCol="peer_group", **KMEANS_SETTINGS).fit(
            vectors
        )
        assignments = model.transform(vectors)
    else:
        assignments = profiles.withColumn("peer_group", lit(0))
    centroids = materialize(
        assignments.select("peer_group", posexplode("profile").alias("place", "share"))
        .groupBy("peer_group", "place")
        .agg(avg("share").alias("share"))
        .groupBy("peer_group")
        .agg(expr("sort_array(collect_list(struct(place, share))).share AS mean"))
    )
    distance_expr = "sqrt(aggregate(zip_with(profile, mean, (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap))"
    return assignments.join(centroids, "peer_group").selectExpr(
        "customer_id", "product_count", "peer_group", f"{distance_expr} AS distance"
    )


def customer_peer_groups(
    spark: SparkSession, source: str, groups: int = 8
) -> DataFrame:
    """Cluster customers into at most `groups` peer groups with similar category profiles.

    A customer's profile is the share of its distinct products in each category, so it is independent of volume.

    Returns one row per customer with a profile: its product count, peer group and distance from the centroid.
    """
    sales = read_sales(spark, source)
    return assign_peer_groups(
        build_category_profiles(prepare(sales), sales.products), groups
    )
