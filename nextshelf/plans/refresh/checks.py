"""The seven data quality checks that suggestions must pass before they are published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from nextshelf.plans.refresh.prepare import PAIR_KEYS
from nextshelf.plans.refresh.process import LIST_LENGTH


def check_suggestions(
    suggestions: DataFrame,
    staging: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Validate suggestions and return one row per check with `check_name`, `violations` and `passed`.

    Violations are counted as follows:

    - non_empty: 1 if there are no suggestions.
    - unique_pair: customer-product pairs that occur more than once.
    - not_already_bought: rows whose customer has already purchased the product.
    - known_customer, known_product: rows whose id is null or missing from the master table.
    - score_in_range: rows whose score is null or outside (0, 1].
    - ranks_contiguous: customers whose ranks are not exactly 1, 2, ..., n with n <= `list_length`.
    """
    pairs = (
        suggestions.groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("copies"),
            expr("count_if(score > 0 AND score <= 1) AS scored"),
        )
        .join(staging.selectExpr(*PAIR_KEYS, "true AS bought"), PAIR_KEYS, "left")
        .join(
            products.selectExpr("product_id", "true AS is_product"),
            "product_id",
            "left",
        )
        .join(
            accounts.selectExpr("customer_id", "true AS is_account"),
            "customer_id",
            "left",
        )
    )
    pair_checks = pairs.selectExpr(
        "bigint(count(*) = 0) AS non_empty",
        "count_if(copies > 1) AS unique_pair",
        "sum(copies) FILTER (WHERE bought) AS not_already_bought",
        "sum(copies) FILTER (WHERE is_account IS NULL) AS known_customer",
        "sum(copies) FILTER (WHERE is_product IS NULL) AS known_product",
        "sum(copies - scored) AS score_in_range",
    )
    list_stats = suggestions.groupBy("customer_id").agg(
        count("*").alias("length"),
        count_distinct(when(col("suggest_rank") >= 1, col("suggest_rank"))).alias(
            "ranks"
        ),
        F.max("suggest_rank").alias("last_rank"),
    )
    list_checks = list_stats.selectExpr(
        f"count_if(ranks <> length OR last_rank <> length OR length > {list_length}) AS ranks_contiguous"
    )
    pair_results, list_results = (
        checks.unpivot([], None, "check_name", "violations")
        for checks in (pair_checks, list_checks)
    )
    return (
        pair_results.unionByName(list_results)
        .fillna(0)
        .withColumn("passed", col("violations") == 0)
    )


def get_failed_checks(report: DataFrame) -> dict[str, int]:
    """Collect the violation count for each failed check in the seven-row `report`."""
    return {
        row.check_name: row.violations for row in report.filter("NOT passed").collect()
    }
