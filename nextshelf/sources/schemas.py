"""Declared schemas of the source tables, as DDL strings."""

SCHEMAS = {
    "order_lines": (
        "order_id bigint, line_no int, product_id bigint, quantity int, price decimal(12,2), "
        "discount decimal(3,2), loaded_ts timestamp_ntz"
    ),
    "order_headers": (
        "order_id bigint, customer_id bigint, order_ts timestamp_ntz, received_ts timestamp_ntz, "
        "status string, channel string, note string"
    ),
    "accounts": (
        "customer_id bigint, customer_name string, area_id bigint, segment string, lat decimal(9,6), "
        "lon decimal(9,6), phone string, tax_no string, parent_id bigint, opened_on date"
    ),
    "account_updates": (
        "change_id bigint, customer_id bigint, changed_ts timestamp_ntz, received_ts timestamp_ntz, "
        "is_deleted boolean, customer_name string, area_id bigint, segment string"
    ),
    "line_corrections": (
        "correction_id bigint, order_id bigint, line_no int, corrected_ts timestamp_ntz, is_deleted boolean, "
        "product_id bigint, quantity int, price decimal(12,2), discount decimal(3,2)"
    ),
    "order_inbox": "message_id bigint, received_ts timestamp_ntz, payload string",
    "offers": (
        "offer_id bigint, customer_id bigint, product_id bigint, offered_ts timestamp_ntz, "
        "received_ts timestamp_ntz, logic_version string, channel string, slot int, discount decimal(3,2), "
        "accepted boolean"
    ),
    "rep_picks": "customer_id bigint, product_id bigint, priority int, confidence decimal(5,2)",
    "depot_stock": "lot_id bigint, area_id bigint, product_id bigint, units int",
    "products": (
        "product_id bigint, product_name string, brand string, category string, list_price decimal(12,2), "
        "launched_on date, retired_on date, successor_id bigint"
    ),
    "areas": (
        "area_id bigint, area_name string, region_name string, "
        "boundary array<struct<lat: decimal(9,6), lon: decimal(9,6)>>"
    ),
}
