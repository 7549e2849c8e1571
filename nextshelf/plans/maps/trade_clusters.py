"""Density-based clustering of shops into local markets, at a finer grain than sales areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextshelf.functions.geo import has_valid_coordinates, to_cartesian
from nextshelf.operators.density import density_clusters
from nextshelf.sources.reader import read_table
from nextshelf.sources.scratch import materialize


def trade_clusters(accounts: DataFrame, metres: int, min_shops: int) -> DataFrame:
    """Cluster accounts with valid coordinates and label each as 'core', 'border' or 'noise'.

    Each cluster is identified by its lowest core account id.
    """
    geocoded_accounts = accounts.filter(has_valid_coordinates())
    shops = materialize(
        geocoded_accounts.select(
            col("customer_id").alias("id"), to_cartesian().alias("point")
        )
    )
    return density_clusters(shops, metres, min_shops).withColumnRenamed(
        "id", "customer_id"
    )


def map_trade_clusters(
    spark: SparkSession, source: str, metres: int = 500, min_shops: int = 5
) -> DataFrame:
    """Cluster shops with DBSCAN to find local markets at a finer grain than sales areas.

    A shop is 'core' if at least `min_shops` shops, including itself, are within `metres`. Core shops within that
    distance of each other form a cluster. Other shops in range of a core shop are 'border'; the rest are 'noise'.

    Returns one row per account with valid coordinates, with its label and cluster id (the lowest core account id).
    """
    return trade_clusters(read_table(spark, source, "accounts"), metres, min_shops)
