"""Small source tables with dirty data and edge cases. All data, including names and numbers, is synthetic.

Values have low cardinality, so ties are common. The data is skewed: one account, one product, one area and one
location each cover about a third of their rows. Timestamps fall exactly on the boundaries that the jobs use,
and parent and successor references contain cycles.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

DATE_BOUNDARIES = [
    datetime(2024, 1, 1),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 1),
]
DAYS_BEFORE = [0, 0, 1, 7, 14, 14, 21, 28, 60, 90, 91, 180, 420, 780]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta.resolution,
    -timedelta.resolution,
    timedelta(hours=13),
]
STATUSES = [
    "delivered",
    "open",
    None,
    "delivered",
    "cancelled",
    "Delivered",
    " CANCELLED ",
]
NAMES = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "ร้านค้า",
    "Same",
    "Same",
]
SEGMENTS = ["cafe", " CAFE ", "Cafe", "hotel", "CAFÉ", "café", "", "  ", None]
TOWN_COORDINATES = [
    (13.5, 100.5),
    (13.5, 100.5),
    (-0.001, -0.001),
    (65, 179.999),
    (89.998, 10),
]
INVALID_COORDINATES = [(None, None), (0, 0), (None, 100), (100.5, 13.5), (0, 181)]
CUSTOMERS = [-3, 0, *range(1, 68), 2**62]
PRODUCTS = [-70_000, 0, *range(1, 42), 2**40]


def make_messy_tables(seed):
    """Generate all source tables as lists of dicts, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def with_edge_cases(value, *edge_cases):
        return choice(edge_cases) if rng.random() < 0.08 else value

    def skewed_choice(values):
        return values[5] if rng.random() < 1 / 3 else choice(values)

    def random_timestamp():
        return (
            choice(DATE_BOUNDARIES)
            - timedelta(days=choice(DAYS_BEFORE))
            + choice(TIME_OFFSETS)
        )

    def add_ingestion_delay(event_ts):
        return (
            (event_ts or random_timestamp())
            + timedelta(days=choice([0, 0, 0, 7, 14, 40]))
            + choice(TIME_OFFSETS)
        )

    def random_coordinates():
        if rng.random() < 1 / 3:
            return TOWN_COORDINATES[0]
        lat, lon = choice(TOWN_COORDINATES)
        lat = min(90, lat + rng.uniform(-0.006, 0.006))
        lon = lon + rng.uniform(-0.012, 0.012)
        return with_edge_cases(
            (round(lat, 6), round((lon + 180) % 360 - 180, 6)), *INVALID_COORDINATES
        )

    def random_line_fields():
        return {
            "product_id": with_edge_cases(skewed_choice(PRODUCTS), None, 999),
            "quantity": with_edge_cases(1, None, 0, -1),
            "price": with_edge_cases(
                choice([10, 10, 20, 0, -10]), None, "9999999999.99"
            ),
            "discount": with_edge_cases(choice([0, 0, 0.5]), None, -0.05, 1, 5),
        }

    def random_account_fields():
        area_id = with_edge_cases(choice([1, 1, 1, 2, 3, 0]), None, 9)
        return {
            "customer_name": choice(NAMES),
            "area_id": area_id,
            "segment": choice(SEGMENTS),
        }

    def random_tax_number():
        return choice(
            [
                None,
                " ",
                f"tx{choice(range(30))}",
                f" TX{choice(range(30))}",
                str(choice(range(40))),
            ]
        )

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    accounts = [
        {
            "customer_id": customer_id,
            **random_account_fields(),
            **dict(zip(("lat", "lon"), random_coordinates())),
            "phone": choice(
                [
                    None,
                    "n/a",
                    "000-0",
                    f"0{choice(range(40))}",
                    f"({choice(range(40))})",
                ]
            ),
            "tax_no": random_tax_number(),
            "parent_id": choice(
                [
                    None,
                    customer_id - 1,
                    customer_id - 1,
                    customer_id - 1,
                    customer_id + 1,
                    skewed_choice(CUSTOMERS),
                ]
            ),
            "opened_on": with_edge_cases(random_timestamp().date(), None),
        }
        for customer_id in CUSTOMERS
    ]
    accounts += [
        {"customer_id": 80, "area_id": 7, "parent_id": 80},
        {"customer_id": 81, "area_id": 1},
    ]
    products = [
        {
            "product_id": product_id,
            "product_name": choice(NAMES),
            "category": choice(
                [None, "", "tea", "tea", "Tea", "soap", *"abcdefghijkl"]
            ),
            "list_price": choice([None, 0, -1, 25]),
            "retired_on": choice([None, None, None, None, "2025-01-01", "2025-01-02"]),
            "successor_id": choice(
                [
                    None,
                    product_id + 1,
                    product_id + 1,
                    product_id + 1,
                    product_id - 1,
                    product_id,
                    999,
                ]
            ),
        }
        for product_id in PRODUCTS
    ]
    headers, lines = [], []
    for order_id in range(1, 301):
        order_ts = with_edge_cases(random_timestamp(), None)
        customer_id = with_edge_cases(skewed_choice(CUSTOMERS), None, 90)
        if order_id % 40:
            headers.append(
                {
                    "order_id": order_id,
                    "customer_id": customer_id,
                    "order_ts": order_ts,
                    "received_ts": add_ingestion_delay(order_ts),
                    "status": STATUSES[order_id % len(STATUSES)],
                }
            )
        for _ in range(60 if order_id == 7 else choice(range(7))):
            line = {
                "order_id": order_id,
                "line_no": choice(range(4)),
                **random_line_fields(),
                "loaded_ts": add_ingestion_delay(order_ts),
            }
            lines.append(line)
    lines = with_duplicates(lines)
    updates = [
        {
            "change_id": change_id,
            "customer_id": with_edge_cases(skewed_choice(CUSTOMERS), 90),
            "changed_ts": random_timestamp(),
            "received_ts": random_timestamp(),
            "is_deleted": rng.random() < 0.2,
            **random_account_fields(),
        }
        for change_id in range(120)
    ]
    corrections = [
        {
            "correction_id": correction_id,
            "order_id": choice(range(15)),
            "line_no": choice(range(5)),
            "corrected_ts": choice(DATE_BOUNDARIES),
            "is_deleted": rng.random() < 0.3,
            **random_line_fields(),
        }
        for correction_id in range(100)
    ]
    offers = [
        {
            "offer_id": offer_id,
            "customer_id": (
                customer_id := with_edge_cases(skewed_choice(CUSTOMERS), 90)
            ),
            "product_id": with_edge_cases(skewed_choice(PRODUCTS), 999),
            "offered_ts": random_timestamp(),
            "received_ts": random_timestamp(),
            "logic_version": with_edge_cases(
                "new" if customer_id % 2 else "old", None, "NEW", "old"
            ),
            "channel": choice(["app", "visit", None]),
            "slot": choice([1, 5, None]),
            "discount": choice([0, 0.1, None]),
            "accepted": choice([True, False, False, None]),
        }
        for offer_id in range(400)
    ]
    rep_picks = [
        {
            "customer_id": with_edge_cases(skewed_choice(CUSTOMERS), None, 90),
            "product_id": with_edge_cases(choice(PRODUCTS), None, 999),
            "priority": choice([None, 0, 1, 1, 2, 3]),
            "confidence": choice([None, 0, 0.5, 1, 85]),
        }
        for _ in range(150)
    ]
    return {
        "accounts": accounts,
        "products": products,
        "order_headers": headers,
        "order_lines": lines,
        "account_updates": with_duplicates(updates),
        "line_corrections": with_duplicates(corrections),
        "offers": with_duplicates(offers),
        "rep_picks": with_duplicates(rep_picks),
        "areas": _make_areas(),
        **_make_warehouse_tables(rng, accounts, products, headers, lines),
    }


def make_boundary(*vertices):
    """Build a boundary polygon from (lat, lon) pairs."""
    return [
        {"lat": Decimal(str(lat)), "lon": Decimal(str(lon))} for lat, lon in vertices
    ]


def _make_areas():
    boundaries = [
        make_boundary((-1, -1), (-1, 1), (1, 1), (0, 0), (1, -1)),
        make_boundary((13, 100), (13.5, 100.5), (14, 101), (13, 101)),
        make_boundary((13, 100), (14, 101), (14, 100)),
        None,
        make_boundary((60, 170), (70, 180)),
        [*make_boundary((60, 170), (70, 180), (60, 180)), None],
    ]
    regions = ["North", "North", "north", None, None, "South"]
    return [
        {
            "area_id": area_id,
            "area_name": "Twin",
            "region_name": regions[area_id],
            "boundary": boundary,
        }
        for area_id, boundary in enumerate(boundaries)
    ]


def _make_warehouse_tables(rng, accounts, products, headers, lines):
    prices = [10.0, 10.004, 10.005, 1.005, None, float("nan"), float("inf"), 1e10]
    discounts = [0.0, 0.0, 0.005, 0.1, None, float("nan"), 9.995]
    return {
        "lineitem": [
            {
                "l_orderkey": line["order_id"],
                "l_partkey": line["product_id"],
                "l_extendedprice": rng.choice(prices),
                "l_discount": rng.choice(discounts),
            }
            for line in lines
        ],
        "orders": [
            {"o_orderkey": order["order_id"], "o_custkey": order["customer_id"]}
            for order in headers
        ],
        "customer": [
            {"c_custkey": row["customer_id"], "c_nationkey": row["area_id"]}
            for row in accounts
        ],
        "part": [
            {"p_partkey": row["product_id"], "p_name": row["product_name"]}
            for row in products
        ],
        "nation": [
            {"n_nationkey": key, "n_name": f"Nation {key}", "n_regionkey": key}
            for key in range(3)
        ],
        "region": [{"r_regionkey": key, "r_name": f"Region {key}"} for key in range(2)],
    }
