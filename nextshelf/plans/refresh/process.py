"""Process step: generate each customer's suggestions from the staging table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc

from nextshelf.operators.ranking import SortOrder
from nextshelf.operators.unowned import top_unowned_items
from nextshelf.plans.refresh.prepare import (
    filter_accounts_with_area,
    require_current_areas,
    staging_table,
    suggest_prepare,
)
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import read_table
from nextshelf.sources.scratch import output_folder
from nextshelf.sources.tables import Table

LIST_LENGTH = 10
AREA_KEYS = ("area_id",)


def compute_area_popularity(
    staging: DataFrame, area: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Compute `buyers` and `area_revenue` per area and product."""
    return staging.groupBy(*area, "product_id").agg(
        count("*").alias("buyers"), F.sum("revenue").alias("area_revenue")
    )


def count_purchasing_accounts(
    staging: DataFrame, area: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Count the distinct accounts with a purchase in each area, as `purchasers`."""
    return staging.groupBy(*area).agg(count_distinct("customer_id").alias("purchasers"))


def popularity_order() -> SortOrder:
    """Return the sort order for ranking suggested products within an area."""
    return [desc("buyers"), desc("area_revenue"), "product_id"]


def build_suggestion_lists(
    customers: DataFrame,
    purchases: DataFrame,
    candidates: DataFrame,
    group_keys: list[str],
    sort_order: SortOrder,
    list_length: int,
) -> DataFrame:
    """Select the top `candidates` in each customer's peer group, excluding that customer's `purchases`."""
    return top_unowned_items(
        customers,
        purchases,
        candidates,
        owner=["customer_id"],
        group=group_keys,
        item="product_id",
        order=sort_order,
        count=list_length,
        rank="suggest_rank",
    )


def suggest(
    staging: DataFrame,
    accounts: DataFrame,
    list_length: int = LIST_LENGTH,
    popular: str = "true",
    area: Sequence[str] = AREA_KEYS,
) -> DataFrame:
    """Suggest the most popular products in each account's area that the account has not purchased.

    `score` is the fraction of the area's purchasing accounts that bought the product. An account with no
    purchases gets the area's top products, and one that has bought every product gets no suggestions.

    `staging` should be built from the same `accounts`, and stored or materialized because it is read several
    times. Only rows matching the SQL predicate `popular` count toward a product's buyers and revenue. To compute
    multiple runs in one pass, add a column identifying the run to both tables and to `area`.
    """
    scored = (
        compute_area_popularity(staging.filter(popular), area)
        .join(count_purchasing_accounts(staging, area), [*area])
        .selectExpr(
            *area,
            "product_id",
            "buyers",
            "area_revenue",
            "buyers / purchasers AS score"
        )
    )
    customers = filter_accounts_with_area(accounts)
    suggestions = build_suggestion_lists(
        customers, staging, scored, [*area], popularity_order(), list_length
    )
    return suggestions.select(
        "customer_id", *area, "product_id", "buyers", "score", "suggest_rank"
    )


def build_area_lists(
    customers: DataFrame,
    purchases: DataFrame,
    staging: DataFrame,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Build unscored suggestions from area popularity in `staging`, excluding each customer's `purchases`."""
    candidates = compute_area_popularity(staging)
    suggestions = build_suggestion_lists(
        customers, purchases, candidates, ["area_id"], popularity_order(), list_length
    )
    return suggestions.select(
        "customer_id", "area_id", "suggest_rank", "product_id", "buyers"
    )


def suggest_for_accounts(target_accounts: DataFrame, staging: DataFrame) -> DataFrame:
    """Build unscored suggestions for `target_accounts` only. Popularity is still computed over all accounts."""
    return build_area_lists(
        target_accounts, staging.join(target_accounts, "customer_id", "semi"), staging
    )


def suggestion_table(folder: Folder) -> Table:
    """Return the suggestion table in an output folder."""
    return Table(folder / "suggestions")


def suggest_process(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Suggest the most popular products in each customer's area that the customer has not purchased.

    Products are ranked by buyer count in the area, then area revenue, then lowest ID. Purchases are read from
    the staging table, so the job fails unless the prepare step has run in `output` since an account last
    changed area. A trial run (no `output`) builds its own staging table first.

    Returns the stored table: one row per customer and suggested product, with its buyer count, score and rank.
    """
    accounts = read_table(spark, source, "accounts")
    folder = output_folder(spark, output)
    require_current_areas(folder, accounts)
    if output is None:
        suggest_prepare(spark, source, folder.path)
    suggestions = suggest(staging_table(folder).read(), accounts, list_length)
    return suggestion_table(folder).replace(suggestions).read()
