"""Test JSON order ingestion. All payloads, including the deliberately malformed ones, are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

from nextshelf.plans.upkeep.inbox import (
    loaded_lines_table,
    order_inbox_load,
    parse_messages,
    quarantine_table,
)
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    collect_sorted_rows,
    write_source,
)


def make_payload(
    order="1",
    customer="2",
    time='"2024-03-09T14:05:00"',
    product="3",
    price="4",
    more="",
):
    line = f'{{"product_id":{product},"price":{price}{more}}}'
    return f'{{"order_id":{order},"customer_id":{customer},"order_ts":{time},"lines":[{line}]}}'


VALID_PAYLOADS = {
    make_payload(): ("4", "0"),
    f" \n{json.dumps(json.loads(make_payload()), indent=1)}\t\r\n": ("4", "0"),
    make_payload(price="1.005", more=',"discount":0.125'): ("1.01", "0.13"),
    make_payload(price="-1.005", more=',"discount":null'): ("-1.01", "0"),
    make_payload(price="1.5e2", more=',"discount":1'): ("150", "1"),
    make_payload(price="9999999999.994", more=',"discount":0.999'): (
        "9999999999.99",
        "1",
    ),
    make_payload(more=',"discount":-0.0,"note":{"a":1,"a":["}"]}'): ("4", "0"),
    make_payload(order=str(2**63 - 1), time='"2024-02-29T00:00:00"'): ("4", "0"),
    make_payload(time='"2024-09-08T00:30:00"'): ("4", "0"),
}
INVALID_PAYLOADS = {
    "empty": [None, "", "  "],
    "not_one_json_object": [
        "upload failed",
        "null",
        "12",
        '""',
        make_payload()[:-1],
        make_payload() + "}",
        make_payload() + " x",
        make_payload() + make_payload(),
        make_payload() + ',"more":1',
        make_payload() + ',"seal":0}',
        f"[{make_payload()}]",
        make_payload().replace('"', "'"),
        make_payload(price="NaN"),
        make_payload(price="04"),
        make_payload(more=","),
    ],
    "bad_order_id": [
        "{}",
        make_payload().replace("order_id", "Order_ID"),
        *(
            make_payload(order=order)
            for order in ('"1"', "1.5", "null", "true", str(2**63))
        ),
    ],
    "bad_customer_id": [make_payload(customer='"2"'), make_payload(customer="[2]")],
    "bad_order_time": [
        make_payload(time=time)
        for time in (
            '"2023-02-29T10:00:00"',
            '"2024-03-09T24:00:00"',
            '"2024-03-09 14:05:00"',
            '"2024-03-09T14:05:00Z"',
            '"2024-03-09T14:05:00\\n"',
            '"2024-3-9T14:05:00"',
            "1709993100",
        )
    ],
    "no_lines": [
        make_payload().split('"lines"')[0] + suffix
        for suffix in ('"lines":[]}', '"lines":{}}', '"other":1}')
    ],
    "bad_product_id": [
        make_payload(product="null"),
        make_payload(product='"3"'),
        make_payload().replace("}]", "},null]"),
    ],
    "bad_price": [
        make_payload(price=price)
        for price in ('"4"', "null", "true", "9999999999.995", "1e400")
    ],
    "bad_discount": [
        make_payload(more=f',"discount":{value}')
        for value in ('"0"', "1.001", "-0.001", "500", "false")
    ],
}


def test_payload_validation(spark):
    expected = [
        (None, tuple(map(Decimal, amounts))) for amounts in VALID_PAYLOADS.values()
    ]
    expected += [
        (reason, None)
        for reason, payloads in INVALID_PAYLOADS.items()
        for _ in payloads
    ]
    payloads = [
        *VALID_PAYLOADS,
        *(payload for cases in INVALID_PAYLOADS.values() for payload in cases),
    ]
    messages = spark.createDataFrame(
        list(enumerate(payloads)), "message_id long, payload string"
    )
    for message in parse_messages(messages).collect():
        amounts = None if message.reason else tuple(message.lines[0][1:])
        assert (message.reason, amounts) == expected[message.message_id], payloads[
            message.message_id
        ]


def test_keeps_latest_valid_version_across_loads(spark, tmp_path, folder):
    def load_batch(name, messages):
        inbox = [
            {"message_id": message_id, "payload": payload}
            for message_id, payload in messages
        ]
        result_df = order_inbox_load(
            spark, write_source(tmp_path / name, order_inbox=inbox), folder.path
        )
        return collect_sorted_rows(
            result_df, "message_id", "line_no", "outcome", "product_id"
        )

    two_lines = make_payload(more='},{"product_id":8,"price":1')
    first_batch = [
        (1, make_payload(product="7")),
        (3, two_lines),
        (3, two_lines),
        (4, make_payload(price='"free"')),
    ]
    expected = [(3, 1, "loaded", 3), (3, 2, "loaded", 8), (4, 0, "rejected", None)]
    assert load_batch("first", first_batch) == expected
    assert (
        load_batch("again", [*first_batch, (2, make_payload(product="9"))]) == expected
    )
    amended_payload = make_payload(time='"2024-04-01T00:00:00"')
    assert load_batch("amended", [(5, amended_payload)]) == [
        (4, 0, "rejected", None),
        (5, 1, "loaded", 3),
    ]
    assert (
        "order_month=2024-04-01"
        in loaded_lines_table(folder).live_folders()[-1].names()
    )
    assert collect_sorted_rows(quarantine_table(folder).read()) == [
        (4, "bad_price", make_payload(price='"free"'))
    ]


def reference_parse_lines(payload):
    order = json.loads(payload, parse_float=Decimal)
    header = (
        order["order_id"],
        order["customer_id"],
        datetime.strptime(order["order_ts"], "%Y-%m-%dT%H:%M:%S"),
    )
    lines = [
        (*header, line["product_id"], line["price"], line.get("discount") or 0)
        for line in order["lines"]
    ]
    has_integer_ids = all(type(line[idx]) is int for line in lines for idx in (0, 1, 3))
    if not (
        lines
        and has_integer_ids
        and all(abs(line[4]) < 10**10 and 0 <= line[5] <= 1 for line in lines)
    ):
        raise ValueError(payload)
    return lines


def test_load_matches_stdlib_json_parser(spark, medium_source):
    _, messages = run_duckdb_query(
        medium_source, "SELECT DISTINCT message_id, payload FROM order_inbox ORDER BY 1"
    )
    rejected, orders = [], {}
    for message_id, payload in messages:
        try:
            lines = reference_parse_lines(payload)
        except (ValueError, TypeError, KeyError):
            rejected.append((message_id, 0, "rejected", *[None] * 6))
        else:
            orders[lines[0][0]] = [
                (message_id, line_no, "loaded", *line)
                for line_no, line in enumerate(lines, 1)
            ]
    loaded = [row for rows in orders.values() for row in rows]
    assert_rows_equal(order_inbox_load(spark, medium_source), rejected + loaded)
