"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date, datetime

import pytest

from nextshelf.models.demand import top_ten_demand_forecast
from nextshelf.operators.unowned import top_unowned_items
from nextshelf.plans.baskets.next_order import next_order_products
from nextshelf.plans.lists.eligible import suggest_eligible
from nextshelf.plans.refresh.prepare import prepare, stage_revenue
from nextshelf.plans.refresh.process import suggest
from nextshelf.plans.refresh.views import top_ten_suggested_products
from nextshelf.plans.reports import estimates
from nextshelf.session import tuned
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize
from nextshelf.sources.tables import Table
from nextshelf.streaming import offer_acceptance
from nextshelf.streaming.offer_orders import filter_to_follow_up_window, offer_matches

# Thresholds low enough that a few thousand rows with the same key count as skew.
SMALL_SKEW_LIMITS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_at_scale(nothing_broadcast, capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def splits_a_hot_key(spark, plan_at_scale, monkeypatch):
    """Yield a function that checks whether `module` materializes a plan with a skew join during `action`."""

    def uses_skew_join(module, action):
        plans = []

        def capture_plan_and_materialize(df):
            with tuned(spark):
                df.collect()
                plans.append(plan_at_scale(df))
            return materialize(df)

        monkeypatch.setattr(module, "materialize", capture_plan_and_materialize)
        action()
        return any("skew=true" in plan for plan in plans)

    for key, value in SMALL_SKEW_LIMITS.items():
        spark.conf.set(key, value)
    yield uses_skew_join
    for key in SMALL_SKEW_LIMITS:
        spark.conf.unset(key)


def test_prepare_prunes_columns_and_pushes_down_date_filters(
    spark, small_source, plan_at_scale
):
    plan = plan_at_scale(
        prepare(read_sales(spark, small_source), "2024-01-01", "2024-10-01")
    )
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {
        "order_id",
        "product_id",
        "price",
        "discount",
        "customer_id",
        "order_ts",
        "area_id",
    }
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_ts.*LessThan\(order_ts", plan
    )


def test_suggest_uses_only_equi_joins_and_jvm_operators(
    spark, small_source, plan_at_scale
):
    sales = read_sales(spark, small_source)
    plan = plan_at_scale(suggest(stage_revenue(sales), sales.accounts))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|Arrow|collect_list|SinglePartition", plan
    )


def test_top_unowned_items_uses_sort_merge_join_when_ranking_exceeds_broadcast_threshold(
    spark, plan_at_scale
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    owners = spark.range(100).selectExpr("id AS owner", "0L AS area")
    items = spark.range(20_000).selectExpr("id AS item", "id div 10000 AS area")
    owned = owners.selectExpr("*", "owner AS item")
    top_items = top_unowned_items(
        owners,
        owned,
        items,
        owner=["owner"],
        group=["area"],
        item="item",
        order=["item"],
        count=200,
        rank="place",
    )
    expected = [
        (owner, index + 1, index + (index >= owner))
        for owner in range(100)
        for index in range(200)
    ]
    assert (
        sorted((row.owner, row.place, row.item) for row in top_items.collect())
        == expected
    )
    joins = re.findall(r"\w+Join", plan_at_scale(top_items))
    assert joins[0] == "SortMergeJoin"


def test_top_ten_applies_partial_limit_before_shuffle(
    spark, small_source, plan_at_scale
):
    assert "row_number(), 10, Partial" in plan_at_scale(
        top_ten_suggested_products(spark, small_source)
    )


def test_micro_batch_prunes_month_partitions_outside_follow_up_window(
    spark, folder, plan_at_scale
):
    rows = [
        (month, 1, 1, datetime(2024, month, 15), date(2024, month, 1))
        for month in range(1, 13)
    ]
    schema = "offer_id long, customer_id long, product_id long, offered_ts timestamp_ntz, month date"
    offers = spark.createDataFrame(rows, schema)
    stored = offer_matches(folder).replace(offers).upsert(offers).read()
    plan = plan_at_scale(
        filter_to_follow_up_window(
            stored, "offered_ts", offers.filter("offer_id = 7"), "offered_ts"
        )
    )
    partition_filters = re.findall(r"PartitionFilters: (.*)", plan)
    assert len(partition_filters) == 2 and all(
        "= 2024-07-01" in predicate for predicate in partition_filters
    )


def test_spend_quantiles_use_skew_join_for_hot_product_key(spark, splits_a_hot_key):
    staging = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS product_id", "decimal(id) AS revenue"
    )
    assert splits_a_hot_key(
        estimates, lambda: estimates.estimate_spend_quantiles(staging)
    )


def test_acceptance_stream_uses_skew_join_for_hot_customer_key(
    spark, folder, splits_a_hot_key
):
    offers = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS customer_id",
        "timestamp_seconds(id) AS offered_ts",
        "true AS accepted",
    )
    accounts = spark.range(500).selectExpr("id AS customer_id", "id % 5 AS area_id")
    assert splits_a_hot_key(
        offer_acceptance,
        lambda: offer_acceptance.update_acceptance_counts(
            offers, accounts, Table(folder), 1
        ),
    )


def test_reading_eligible_suggestions_requires_no_shuffle(
    spark, messy_source, plan_at_scale
):
    assert "Exchange" not in plan_at_scale(suggest_eligible(spark, messy_source))


def test_reading_next_order_products_requires_no_shuffle(
    spark, messy_source, plan_at_scale
):
    assert "Exchange" not in plan_at_scale(next_order_products(spark, messy_source))


def test_reading_demand_forecast_requires_no_shuffle(
    spark, messy_source, plan_at_scale
):
    assert "Exchange" not in plan_at_scale(top_ten_demand_forecast(spark, messy_source))
