"""Check every suggestion, map and report job against hand-computed results for six synthetic accounts.

In area 1, products 10 and 20 have two buyers each, and 40 outsells 30. So the baseline suggestions are: account 1
gets 40 and 30; account 2 gets 40; account 3 gets 10, 20 and 30; account 4, which never ordered, gets all four.
Account 5 is the only account in area 2, and account 6 has a null area.
"""

from datetime import date

import pytest

from tests.support import assert_rows_equal, write_source
from tests.test_definitions import JOB_BY_NAME

# (customer_id, order date, {product_id: price})
ORDERS = [
    (1, "2023-12-01", {10: 10}),
    (1, "2024-11-01", {10: 20}),
    (1, "2024-11-21", {10: 20}),
    (1, "2024-12-01", {10: 20, 20: 5}),
    (2, "2024-11-05", {10: 30, 20: 5, 30: 40}),
    (3, "2023-06-01", {40: 100}),
    (5, "2024-12-10", {10: 7, 30: 8}),
    (6, "2024-12-10", {20: 50}),
]


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "order_headers": table(
        "order_id customer_id order_ts status",
        *(
            (order_id, customer_id, day, " Cancelled" if customer_id == 3 else None)
            for order_id, (customer_id, day, _) in enumerate(ORDERS)
        ),
    ),
    "order_lines": table(
        "order_id product_id price quantity discount",
        *(
            (order_id, *line, 1, 0)
            for order_id, (_, _, lines) in enumerate(ORDERS)
            for line in lines.items()
        ),
    ),
    "accounts": table(
        "customer_id area_id segment lat lon parent_id phone",
        (1, 1, "cafe", 10, 10, None, "0812345678"),
        (2, 1, "cafe", 10, 10.001, 1),
        (3, 1, "hotel", 10.5, 10.5),
        (4, 1, "cafe", 10, 10, None, "081-234-5678"),
        (5, 2, "cafe", 10, 10.002, 2),
        (6, None, None, 10, 10),
    ),
    "products": table(
        "product_id category retired_on",
        (10, "food"),
        (20, "food"),
        (30, "drink"),
        (40, "drink", "2024-06-01"),
    ),
    "areas": table(
        "area_id area_name region_name boundary",
        (1, "Centre", "North", table("lat lon", (0, 0), (0, 20), (20, 20), (20, 0))),
    ),
    "offers": table(
        "offer_id customer_id product_id offered_ts logic_version accepted",
        (1, 2, 30, "2024-10-30", "new", True),
        (2, 4, 10, "2024-08-01", "old", False),
        (3, 4, 10, "2024-08-11", "old", None),
        (4, 3, 20, "2024-08-05", "old", True),
    ),
    "rep_picks": table(
        "customer_id product_id priority", (1, 10, 1), (1, 30, 2), (5, 40, None)
    ),
    "account_updates": table(
        "change_id customer_id changed_ts is_deleted area_id",
        (1, 2, "2024-11-05", False, 2),
    ),
    "depot_stock": table(
        "lot_id area_id product_id units",
        *[
            (1, 1, 40, 1),
            (1, 1, 40, 1),
            (2, 1, 30, 3),
            (3, 1, 30, -1),
            (4, 1, 10, None),
            (5, 1, 20, 5),
        ],
    ),
}

LIST_COLUMNS = "customer_id suggest_rank product_id"

# Job name -> (row filter, selected columns, expected rows)
EXPECTED = {
    "suggest_by_segment": (
        "customer_id IN (1, 5)",
        f"{LIST_COLUMNS} peer_level buyers",
        [
            (1, 1, 30, "area", 1),
            (1, 2, 40, "area", 1),
            (5, 1, 20, "national", 2),
            (5, 2, 40, "national", 1),
        ],
    ),
    "suggest_recent": (
        "customer_id = 4",
        f"{LIST_COLUMNS} points",
        [(4, 1, 10, 8192), (4, 2, 20, 8192), (4, 3, 30, 4096), (4, 4, 40, 8)],
    ),
    "suggest_nearby": (
        "true",
        f"{LIST_COLUMNS} neighbour_buyers neighbours",
        [
            (1, 1, 30, 2, 2),
            (4, 1, 10, 3, 3),
            (4, 2, 20, 2, 3),
            (4, 3, 30, 2, 3),
            (5, 1, 20, 2, 2),
        ],
    ),
    "suggest_eligible": (
        "true",
        LIST_COLUMNS,
        [(1, 1, 30), (3, 1, 10), (3, 2, 20), (3, 3, 30), (4, 1, 20), (4, 2, 30)],
    ),
    "suggest_with_rep_picks": (
        "customer_id IN (1, 5)",
        f"{LIST_COLUMNS} origin",
        [(1, 1, 30, "rep"), (1, 2, 40, "computed"), (5, 1, 40, "rep")],
    ),
    "suggest_reorder": (
        "true",
        f"{LIST_COLUMNS} order_days usual_gap days_since",
        [(1, 1, 10, 4, 20, 31)],
    ),
    "suggest_category_gaps": (
        "true",
        "customer_id category buyers penetration revenue_per_buyer",
        [(1, "drink", 2, 2 / 3, 70), (3, "food", 2, 2 / 3, 55)],
    ),
    "suggest_from_similar_products": (
        "true",
        f"{LIST_COLUMNS} points because_of",
        [(1, 1, 30, 666666, 10), (5, 1, 20, 666666, 10)],
    ),
    "product_prospects": (
        "true",
        "product_id customer_id category_revenue",
        [(20, 5, 7), (30, 3, 100)],
    ),
    "suggest_within_chain": (
        "true",
        f"{LIST_COLUMNS} head_id chain_buyers",
        [(1, 1, 30, 1, 2), (5, 1, 20, 1, 2)],
    ),
    "suggest_net_of_returns": (
        "customer_id < 4",
        LIST_COLUMNS,
        [(1, 1, 30), (3, 1, 10), (3, 2, 20), (3, 3, 30)],
    ),
    "suggest_by_located_area": (
        "customer_id IN (3, 6)",
        LIST_COLUMNS,
        [(3, 1, 20), (3, 2, 10), (3, 3, 30), (6, 1, 10), (6, 2, 40), (6, 3, 30)],
    ),
    "suggest_for_merged_shops": (
        "customer_id = 4",
        f"{LIST_COLUMNS} master_id",
        [(4, 1, 40, 1), (4, 2, 30, 1)],
    ),
    "suggest_within_stock": (
        "true",
        f"{LIST_COLUMNS} stock",
        [(3, 1, 20, 5), (3, 2, 30, 2), (1, 1, 40, 1), (1, 2, 30, 2), (4, 1, 20, 5)],
    ),
    "top_ten_sold_products": (
        "area_id = 1",
        "product_rank product_id revenue buyers order_count",
        [(1, 10, 100, 2, 5), (2, 40, 100, 1, 1), (3, 30, 40, 1, 1), (4, 20, 10, 2, 2)],
    ),
    "top_ten_sold_as_of_area": (
        "area_id = 2",
        "product_rank product_id revenue buyers",
        [(1, 30, 48, 2), (2, 10, 37, 2), (3, 20, 5, 1)],
    ),
    "top_ten_monthly_movers": (
        "area_id = 1 AND month(order_month) = 12",
        "product_rank product_id revenue previous_rank streak_months",
        [(1, 10, 10, None, 1), (1, 10, 20, 1, 2), (2, 20, 5, 3, 2)],
    ),
    "map_customer_pins": (
        "true",
        "customer_id order_count revenue first_suggestion tier",
        [
            (1, 4, 75, 40, "B"),
            (2, 1, 75, 40, "B"),
            (3, 1, 100, 10, "A"),
            (4, 0, 0, 10, "C"),
            (5, 1, 15, None, "A"),
        ],
    ),
    "map_cells_top_ten": (
        "cells_per_degree = 10 AND cell_y = 100 AND cell_x = 100",
        "product_rank product_id suggested_customers",
        [(1, 40, 3), (2, 30, 2), (3, 10, 1), (4, 20, 1)],
    ),
    "map_area_lookup": (
        "customer_id > 3",
        "customer_id found_area_id verdict",
        [(4, 1, "confirmed"), (5, 1, "conflict"), (6, 1, "filled")],
    ),
    "map_drilldown_totals": (
        "place_level = 'region' AND product_level <> 'product'",
        "region_name category suggestions customers",
        [("North", None, 10, 4), ("North", "drink", 6, 4), ("North", "food", 4, 2)],
    ),
    "map_product_penetration": (
        "product_id = 20",
        "area_id buyers penetration national_penetration penetration_index missing_buyers",
        [(1, 2, 2 / 3, 0.5, 4 / 3, 0), (2, 0, 0, 0.5, 0, 0)],
    ),
    "map_suggestion_value": (
        "true",
        "product_rank product_id revenue_at_stake",
        [(1, 40, 100.0), (2, 10, 200 / 3), (3, 30, 40.0), (4, 20, 20 / 3)],
    ),
    "map_trade_clusters": (
        "customer_id > 2",
        "customer_id kind cluster_id",
        [(3, "noise", None), (4, "core", 1), (5, "core", 1), (6, "core", 1)],
    ),
    "offer_conversion": (
        "true",
        "offer_month offer_count converted revenue",
        [(date(2024, 8, 1), 3, 0, 0), (date(2024, 10, 1), 1, 1, 40)],
    ),
    "offer_version_comparison": (
        "true",
        "area_id old_customers new_customers old_rate new_rate lift standard_error",
        [(None, 2, 1, 0.5, 1, 2, None), (1, 2, 1, 0.5, 1, 2, None)],
    ),
    "offer_repeat_response": (
        "true",
        "last_answer min_wait_days offer_count answered acceptance_rate",
        [("declined", 7, 1, 0, None), ("never_offered", None, 3, 3, 2 / 3)],
    ),
    "area_revenue_bridge": (
        "area_id = 1",
        "cause customers pairs revenue_change",
        [
            ("added_product", 1, 1, 5),
            ("grown", 1, 1, 50),
            ("lost_customer", 1, 1, -100),
            ("new_customer", 1, 3, 75),
        ],
    ),
    "offer_lasting_adoption": (
        "area_id = 1 AND horizon_days >= 180",
        "pitched horizon_days trials reordered reorder_rate",
        [
            (False, 180, 5, 0, 0),
            (False, 365, 5, 1, 0.5),
            (True, 180, 1, 0, 0),
            (True, 365, 1, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_rows(spark, source, job):
    row_filter, columns, expected = EXPECTED[job]
    assert_rows_equal(
        JOB_BY_NAME[job](spark, source).filter(row_filter).select(*columns.split()),
        expected,
    )
