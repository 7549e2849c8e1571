"""Check approximate results against their error bounds, and the random walk against a NumPy reference."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from nextshelf.plans.baskets import walk
from nextshelf.plans.baskets.similar_customers import approx_similar_customers
from nextshelf.plans.refresh.process import suggest
from nextshelf.plans.reports.estimates import (
    QUANTILES,
    approx_product_spend_quantiles,
    approx_rolling_buyers,
    approx_top_ten_preview,
    preview_top_ten,
    estimate_spend_quantiles,
)
from nextshelf.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    query_reference_rows,
    collect_sorted_rows,
    write_source,
)


def test_preview_of_small_areas_is_exact(spark, messy_source):
    expected = query_reference_rows(
        messy_source,
        "suggestion_map",
        "area_id, row_number() OVER (PARTITION BY area_id ORDER BY suggested_customers DESC, product_id)"
        " AS place, product_id, suggested_customers / size",
        "JOIN (SELECT area_id, count(*) AS size FROM accounts GROUP BY ALL) USING (area_id)"
        " QUALIFY place <= 10",
    )
    assert_rows_equal(approx_top_ten_preview(spark, messy_source), expected)


def test_preview_of_large_area_is_within_tolerance_and_deterministic(spark):
    num_customers = 30_000
    accounts = spark.range(num_customers).selectExpr(
        "id AS customer_id", "1L AS area_id"
    )
    staging = accounts.selectExpr(
        "*", "explode(sequence(1L, 30L)) AS product_id", "1 AS revenue"
    )
    staging = materialize(
        staging.filter("pmod(hash(customer_id, product_id), 50) > product_id + 15")
    )
    exact_counts = dict(
        collect_sorted_rows(suggest(staging, accounts).groupBy("product_id").count())
    )
    preview = collect_sorted_rows(preview_top_ten(staging, accounts, 0.05))
    errors = {
        product: abs(share - exact_counts[product] / num_customers)
        for _, _, product, share in preview
    }
    assert len(errors) == 10
    assert 0 < max(errors.values()) <= 0.05
    max_excluded_count = max(
        count for product, count in exact_counts.items() if product not in errors
    )
    assert (
        max_excluded_count
        <= min(exact_counts[product] for product in errors) + 0.1 * num_customers
    )
    assert (
        collect_sorted_rows(preview_top_ten(staging, accounts.repartition(3), 0.05))
        == preview
    )


@pytest.mark.parametrize("tables", ["messy_source", "medium_source"])
def test_rolling_buyers(spark, request, tables):
    source = request.getfixturevalue(tables)
    buyers = defaultdict(list)
    purchases = query_reference_rows(
        source, "purchases", "area_id, category, order_ts, customer_id"
    )
    for area, category, order_ts, customer in purchases:
        if category is not None and order_ts is not None:
            buyers[area, category, 12 * order_ts.year + order_ts.month].append(customer)
    actual = collect_sorted_rows(approx_rolling_buyers(spark, source))
    assert len(actual) == len(buyers)
    for area, category, start, line_count, estimate in actual:
        monthly_buyers = [
            buyers[area, category, 12 * start.year + start.month - lag]
            for lag in range(3)
        ]
        assert line_count == len(monthly_buyers[0])
        assert estimate == pytest.approx(
            len(set().union(*monthly_buyers)), rel=0.05, abs=2
        )


def assert_quantiles(result_df, spends):
    actual = collect_sorted_rows(result_df)
    assert [row[:2] for row in actual] == sorted(
        (product, len(spends[product])) for product in spends
    )
    for product, buyer_count, *estimates in actual:
        sorted_spends = sorted(spends[product])
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = [
                rank for rank, spend in enumerate(sorted_spends, 1) if spend == estimate
            ]
            assert any(
                abs(rank - quantile * buyer_count) <= 0.01 * buyer_count + 1
                for rank in ranks
            )


def test_spend_quantiles(spark, messy_source):
    spends = dict(
        query_reference_rows(
            messy_source, "staging", "product_id, list(revenue)", "GROUP BY ALL"
        )
    )
    assert_quantiles(approx_product_spend_quantiles(spark, messy_source), spends)


def test_spend_quantiles_with_many_buyers_and_high_precision_decimals(spark):
    spends = {
        1: [Decimal(i * 7919 % 20_011 - 50) for i in range(20_000)],
        2: [Decimal("1e17") + Decimal("1e-4")],
    }
    rows = [
        (product, spend) for product, amounts in spends.items() for spend in amounts
    ]
    staging = spark.createDataFrame(rows, "product_id long, revenue decimal(28,4)")
    assert_quantiles(estimate_spend_quantiles(staging), spends)


def test_similar_customers_have_no_false_positives_and_high_recall(
    spark, medium_source
):
    exact_pairs = set(query_reference_rows(medium_source, "all_similar_customers"))
    actual = collect_sorted_rows(approx_similar_customers(spark, medium_source))
    assert set(actual) <= exact_pairs
    assert len(set(actual)) == len(actual) >= 0.95 * len(exact_pairs) > 0


def test_similar_customers_require_ten_known_products_and_an_area(spark, tmp_path):
    purchases = {
        1: [*range(10), 0, 0],
        2: [*range(11), None],
        3: [*range(9), 99],
        4: range(10),
        5: range(5, 20),
        -6: range(10),
    }
    source = write_source(
        tmp_path,
        order_headers=[
            {"order_id": customer, "customer_id": customer} for customer in purchases
        ],
        order_lines=[
            {"order_id": customer, "product_id": product}
            for customer in purchases
            for product in purchases[customer]
        ],
        accounts=[
            {"customer_id": customer, "area_id": None if customer == 4 else customer}
            for customer in purchases
        ],
        products=[{"product_id": product} for product in range(20)],
    )
    expected = [(-6, 1, 10, 1.0), (-6, 2, 10, 10 / 11), (1, 2, 10, 10 / 11)]
    assert_rows_equal(approx_similar_customers(spark, source), expected)


def test_random_walk_matches_numpy_reference(spark, messy_source, monkeypatch):
    monkeypatch.setattr(walk, "AREAS_PER_ROW", 3)
    staging = query_reference_rows(
        messy_source, "staging", "customer_id, area_id, product_id"
    )
    customer_ids, area_ids, product_ids = np.array(staging).T
    (_, row_idx), (products, col_idx) = (
        np.unique(ids, return_inverse=True) for ids in (customer_ids, product_ids)
    )
    adjacency = np.zeros((row_idx.max() + 1, len(products)))
    adjacency[row_idx, col_idx] = 1
    to_product = adjacency / adjacency.sum(1, keepdims=True)
    to_buyer = (adjacency / adjacency.sum(0)).T
    expected = []
    for area in set(area_ids):
        initial_probs = to_product[np.unique(row_idx[area_ids == area])].mean(0)
        step_probs = [
            initial_probs @ np.linalg.matrix_power(to_buyer @ to_product, steps)
            for steps in range(10)
        ]
        scores = sum(
            probs * 0.5 ** min(steps + 1, 9) for steps, probs in enumerate(step_probs)
        )
        assert scores.sum() == pytest.approx(1)
        expected += [
            (area, *entry)
            for entry in zip(products, scores, initial_probs > 0)
            if entry[1] > 0
        ]
    assert_rows_equal(walk.area_product_walk(spark, messy_source), expected)
