"""Validate each account's recorded area with a point-in-polygon lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from nextshelf.functions.geo import has_valid_coordinates
from nextshelf.operators.polygons import find_containing_polygons
from nextshelf.sources.reader import read_table


def area_verdicts(accounts: DataFrame, areas: DataFrame) -> DataFrame:
    """Compare each account's recorded area with the lowest area id whose polygon contains the account."""
    points = accounts.filter(has_valid_coordinates()).selectExpr(
        "customer_id AS id", "lat", "lon"
    )
    matched_areas = (
        find_containing_polygons(
            points, areas.selectExpr("area_id AS outline_id", "boundary")
        )
        .groupBy(col("id").alias("customer_id"))
        .agg(F.min("outline_id").alias("found_area_id"))
    )
    match_status = (
        when(~has_valid_coordinates(), "unlocated")
        .when(col("found_area_id").isNull(), "outside")
        .when(col("area_id").isNull(), "filled")
        .when(col("area_id") == col("found_area_id"), "confirmed")
        .otherwise("conflict")
    )
    return accounts.join(matched_areas, "customer_id", "left").select(
        "customer_id",
        col("area_id").alias("filed_area_id"),
        "found_area_id",
        match_status.alias("verdict"),
    )


def map_area_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Match each account to its containing area polygon to fill missing areas and flag mismatches.

    Boundary points count as inside. If several polygons match, the lowest area id is used.

    Returns one row per account, with the recorded area, the matched area and a `verdict`: 'unlocated', 'outside',
    'filled', 'confirmed' or 'conflict'.
    """
    return area_verdicts(
        read_table(spark, source, "accounts"), read_table(spark, source, "areas")
    )
