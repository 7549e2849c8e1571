"""Tests that stock-constrained suggestions match sequential per-account allocation for any batch size."""

from collections import Counter

import pytest

from nextshelf.plans.lists.stock import suggest_within_stock
from tests.support import assert_rows_equal, query_reference_rows, run_duckdb_query


def reference_stock_allocation(source):
    stock_sql = "SELECT area_id, product_id, coalesce(sum(units), 0) FROM (SELECT DISTINCT * FROM depot_stock)"
    stock = {
        (area, product): units
        for area, product, units in run_duckdb_query(
            source, f"{stock_sql} GROUP BY ALL"
        )[1]
    }
    revenue_by_customer = dict(
        query_reference_rows(
            source, "staging", "customer_id, sum(revenue)", "GROUP BY ALL"
        )
    )
    order_by_popularity = "ORDER BY buyers DESC, area_revenue DESC, product_id"
    candidates = query_reference_rows(
        source, "candidates", "customer_id, area_id, product_id", order_by_popularity
    )
    allocated_units = Counter()
    suggestion_counts = Counter()
    for customer, area, product in sorted(
        candidates, key=lambda row: (-revenue_by_customer.get(row[0], 0), row[0])
    ):
        if suggestion_counts[customer] < 10 and allocated_units[
            area, product
        ] < stock.get((area, product), 0):
            allocated_units[area, product] += 1
            suggestion_counts[customer] += 1
            yield customer, area, suggestion_counts[customer], product, stock[
                area, product
            ]


@pytest.mark.parametrize("accounts_per_wave", [60, 10_000])
def test_allocation_is_independent_of_batch_size(
    spark, medium_source, accounts_per_wave
):
    expected = list(reference_stock_allocation(medium_source))
    assert len(expected) > 1000
    assert_rows_equal(
        suggest_within_stock(spark, medium_source, accounts_per_wave=accounts_per_wave),
        expected,
    )


def test_empty_source_returns_no_suggestions(spark, empty_source):
    assert suggest_within_stock(spark, empty_source).isEmpty()
