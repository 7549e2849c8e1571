"""Compare two suggestion runs before one replaces the other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, expr, lit, try_divide

from nextshelf.functions.dates import DateLike
from nextshelf.operators.diff import diff_runs
from nextshelf.plans.refresh.prepare import PAIR_KEYS, split_staging_at_cutoff
from nextshelf.plans.refresh.process import suggest
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize

_RANK_COLUMNS = ["old.suggest_rank AS old_rank", "new.suggest_rank AS new_rank"]


def compare_suggestions(old_run: DataFrame, new_run: DataFrame) -> DataFrame:
    """Classify each customer-product pair in either run as added, removed, changed or same."""
    return diff_runs(old_run, new_run, PAIR_KEYS).selectExpr(
        *PAIR_KEYS, "change_type", *_RANK_COLUMNS
    )


def churn_by_area(old_run: DataFrame, new_run: DataFrame) -> DataFrame:
    """Compute suggestion list churn per area, over accounts with a list in either run."""
    customer_churn = (
        diff_runs(old_run, new_run, ["area_id", *PAIR_KEYS])
        .selectExpr("area_id", "customer_id", *_RANK_COLUMNS)
        .groupBy("area_id", "customer_id")
        .agg(
            expr("bool_or(old_rank IS DISTINCT FROM new_rank) AS changed"),
            expr("NOT bool_or(old_rank <=> 1 AND new_rank <=> 1) AS first_changed"),
            count("old_rank").alias("had"),
            expr("count_if(old_rank IS NOT NULL AND new_rank IS NOT NULL) AS kept"),
        )
    )
    return customer_churn.groupBy("area_id").agg(
        count("*").alias("customers"),
        count_if("changed").alias("changed_lists"),
        count_if("first_changed").alias("changed_firsts"),
        try_divide(F.sum("kept"), F.sum("had")).alias("kept_share"),
    )


def suggest_diff(
    spark: SparkSession, source: str, cutoff: DateLike = "2024-10-01"
) -> DataFrame:
    """Diff the suggestions built from orders before `cutoff` against those built from all orders.

    Returns one row per customer and product in either run, with both ranks and a change type: 'added',
    'removed', 'same', or 'changed' if the rank, buyer count or score differs.
    """
    return compare_suggestions(
        *_build_old_and_new_lists(read_sales(spark, source), cutoff)
    )


def suggest_list_churn(
    spark: SparkSession, source: str, cutoff: DateLike = "2024-10-01"
) -> DataFrame:
    """Report list churn per area since `cutoff`, so that field teams can be warned before a rollout.

    Returns one row per area with the number of accounts that have a list in either run, the counts of changed
    lists and changed top suggestions, and the share of old suggestions retained.
    """
    return churn_by_area(*_build_old_and_new_lists(read_sales(spark, source), cutoff))


def _build_old_and_new_lists(
    sales: Sales, cutoff: DateLike
) -> tuple[DataFrame, DataFrame]:
    split = split_staging_at_cutoff(sales, cutoff)
    staging = split.before.withColumn("is_new", lit(False))
    staging = staging.unionByName(split.overall.withColumn("is_new", lit(True)))
    accounts = sales.accounts.withColumn("is_new", explode(lit([False, True])))
    suggestions = materialize(suggest(staging, accounts, area=["is_new", "area_id"]))
    return suggestions.filter("NOT is_new").drop("is_new"), suggestions.filter(
        "is_new"
    ).drop("is_new")
