"""Product penetration by area compared with the national rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from nextshelf.operators.windows import number_rows
from nextshelf.plans.refresh.prepare import stage_pairs
from nextshelf.plans.refresh.process import count_purchasing_accounts
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize


def penetration_by_area(staging: DataFrame) -> DataFrame:
    """Compute each sold product's share of purchasing accounts in every area with sales.

    `missing_buyers` is the number of additional buyers the area would have at the national rate. Each product's
    national row is exploded over sequential area numbers, so that areas with no sales of that product also
    get a row.
    """
    areas = number_rows(count_purchasing_accounts(staging), [], ["area_id"], "area_no")
    total_purchasers = areas.rows.agg(F.sum("purchasers")).scalar()
    buyer_counts = materialize(
        staging.groupBy("area_id", "product_id").agg(count("*").alias("buyers"))
    )
    return (
        buyer_counts.groupBy("product_id")
        .agg(F.sum("buyers").alias("national_buyers"))
        .withColumn("area_no", expr(f"explode(sequence(1L, {areas.total}L))"))
        .join(areas.rows, "area_no")
        .join(buyer_counts, ["area_id", "product_id"], "left")
        .fillna(0, ["buyers"])
        .withColumn("everyone", total_purchasers)
        .withColumn(
            "expected_buyers",
            expr("(purchasers::decimal(18) * national_buyers) div everyone"),
        )
        .selectExpr(
            "area_id",
            "product_id",
            "buyers",
            "buyers / purchasers AS penetration",
            "national_buyers / everyone AS national_penetration",
            "(buyers / purchasers) / (national_buyers / everyone) AS penetration_index",
            "greatest(expected_buyers - buyers, 0) AS missing_buyers",
        )
    )


def map_product_penetration(spark: SparkSession, source: str) -> DataFrame:
    """Compare each product's area penetration with its national rate, including areas where it never sold.

    Returns one row per area with sales and product sold anywhere, with the buyer count, the area and national
    penetration rates, their ratio, and the additional buyers needed to match the national rate.
    """
    return penetration_by_area(stage_pairs(read_sales(spark, source)))
