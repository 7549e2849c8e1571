"""Suggestion lists that exclude retired and recently declined products and apply a per-category cap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from nextshelf.functions.dates import DateLike, to_timestamp_ntz, in_time_range
from nextshelf.operators.ranking import latest, top_n
from nextshelf.operators.unowned import top_unowned_items
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    filter_accounts_with_area,
    stage_revenue,
    with_area,
)
from nextshelf.plans.refresh.process import (
    LIST_LENGTH,
    compute_area_popularity,
    build_suggestion_lists,
    popularity_order,
)
from nextshelf.sources.reader import read_sales, read_table
from nextshelf.sources.scratch import materialize


def declined_since(offers: DataFrame, since: DateLike) -> DataFrame:
    """Return customer-product pairs whose latest answered offer was made on or after `since` and declined."""
    answered = offers.filter("accepted IS NOT NULL").filter(
        in_time_range("offered_ts", since)
    )
    return (
        latest(answered, PAIR_KEYS, ["offered_ts", "offer_id"])
        .filter("NOT accepted")
        .select(*PAIR_KEYS)
    )


def build_diversified_lists(
    customers: DataFrame,
    excluded: DataFrame,
    candidates: DataFrame,
    per_category: int,
    list_length: int,
) -> DataFrame:
    """Return each customer's most popular `candidates` not in `excluded`, at most `per_category` per category.

    Not every category needs to be evaluated for every customer. A category with no exclusions always yields
    its top product, so only the top `list_length` such categories can contribute to the list.
    """
    # Wrap the category in a struct to make it a null-safe join key.
    candidates = materialize(candidates.withColumn("shelf", struct("category")))
    excluded = excluded.join(
        candidates.select("area_id", "product_id", "shelf"), ["area_id", "product_id"]
    )
    affected_categories = materialize(
        excluded.select("customer_id", "area_id", "shelf").distinct()
    )
    unaffected_categories = top_unowned_items(
        customers,
        affected_categories,
        top_n(candidates, ["area_id", "shelf"], popularity_order(), 1, "place"),
        owner=["customer_id"],
        group=["area_id"],
        item="shelf",
        order=popularity_order(),
        count=list_length,
        rank="shelf_no",
    )
    categories = affected_categories.unionByName(
        unaffected_categories.select(*affected_categories.columns)
    )
    capped = build_suggestion_lists(
        categories,
        excluded,
        candidates,
        ["area_id", "shelf"],
        popularity_order(),
        per_category,
    )
    suggestions = top_n(
        capped, ["customer_id"], popularity_order(), list_length, "suggest_rank"
    )
    # Materialize now, while tasks are sized for the excluded pairs, rather than lazily when the caller reads it.
    return materialize(
        suggestions.select(
            "customer_id", "suggest_rank", "product_id", "category", "buyers"
        )
    )


def suggest_eligible(
    spark: SparkSession,
    source: str,
    as_of: DateLike = "2025-01-01",
    declined_from: DateLike = "2024-07-01",
    per_category: int = 2,
) -> DataFrame:
    """Build lists of up to ten eligible products, replacing excluded products with the next best candidates.

    Excludes products retired by `as_of`, and those whose latest answered offer to the customer was made on or
    after `declined_from` and declined. Each list has at most `per_category` products per category.

    Returns one row per customer and rank, with the product, its category and its buyer count in the area.
    """
    sales = read_sales(spark, source)
    staging = stage_revenue(sales)
    active_products = sales.products.filter(
        col("retired_on").isNull() | (col("retired_on") > to_timestamp_ntz(as_of))
    )
    candidates = compute_area_popularity(staging).join(
        active_products.select("product_id", "category"), "product_id"
    )
    declined = with_area(
        declined_since(read_table(spark, source, "offers"), declined_from),
        sales.accounts,
    )
    excluded = materialize(
        declined.unionByName(staging.select(*declined.columns)).distinct()
    )
    return build_diversified_lists(
        filter_accounts_with_area(sales.accounts),
        excluded,
        candidates,
        per_category,
        LIST_LENGTH,
    )
