"""Ingest raw JSON orders from field devices into typed order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    is_variant_null,
    json_object_keys,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from nextshelf.functions.dates import month_start
from nextshelf.operators.ranking import latest
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import read_table
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table

# Read fields as variants to preserve their JSON types; a typed schema would coerce "12" to 12.
PAYLOAD_SCHEMA = (
    "struct<order_id: variant, customer_id: variant, order_ts: variant, "
    "lines: array<struct<product_id: variant, price: variant, discount: variant>>>"
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ORDER_TS_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into typed order fields and `lines`; invalid ones also get a `reason` and the raw `payload`."""
    parsed = _with_parsed_order(messages).select(
        "message_id",
        "payload",
        "is_one_object",
        _parse_integer(col("order.order_id")).alias("order_id"),
        _parse_integer(col("order.customer_id")).alias("customer_id"),
        _parse_timestamp(col("order.order_ts")).alias("order_ts"),
        transform("order.lines", _parse_line).alias("lines"),
    )
    rejection_reason = (
        when(expr("coalesce(trim(payload), '') = ''"), "empty")
        .when(~col("is_one_object"), "not_one_json_object")
        .when(col("order_id").isNull(), "bad_order_id")
        .when(col("customer_id").isNull(), "bad_customer_id")
        .when(col("order_ts").isNull(), "bad_order_time")
        .when(expr("lines IS NULL OR size(lines) = 0"), "no_lines")
        .when(expr("exists(lines, line -> line.product_id IS NULL)"), "bad_product_id")
        .when(expr("exists(lines, line -> line.price IS NULL)"), "bad_price")
        .when(expr("exists(lines, line -> line.discount IS NULL)"), "bad_discount")
    )
    validated = parsed.withColumn("reason", rejection_reason).drop("is_one_object")
    return validated.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def loaded_lines_table(folder: Folder) -> Table:
    """Return the table of lines from each order's latest valid message, partitioned by order month."""
    return Table(
        folder / "inbox_lines", keys=["order_id"], partition_by=["order_month"]
    )


def quarantine_table(folder: Folder) -> Table:
    """Return the table of invalid messages, with their payloads and rejection reasons."""
    return Table(folder / "inbox_quarantine")


def load_messages(messages: DataFrame, folder: Folder) -> None:
    """Load `messages` idempotently, skipping duplicates and messages older than their order's stored version."""
    parsed = materialize(
        parse_messages(messages.select("message_id", "payload").distinct())
    )

    lines = (
        latest(parsed.filter("reason IS NULL"), ["order_id"], ["message_id"])
        .select("*", posexplode("lines").alias("place", "line"))
        .selectExpr(
            "message_id",
            "place + 1 AS line_no",
            "order_id",
            "customer_id",
            "order_ts",
            "line.*",
        )
        .withColumn("order_month", month_start("order_ts"))
    )
    stored_versions = (
        loaded_lines_table(folder).read_or_empty(lines).filter("line_no = 1")
    )
    stored_versions = stored_versions.selectExpr(
        "order_id AS stored_order", "message_id AS stored_message"
    )
    newer_lines = lines.join(
        stored_versions,
        expr("order_id = stored_order AND message_id <= stored_message"),
        "anti",
    )
    loaded_lines_table(folder).upsert(newer_lines)

    invalid = parsed.filter("reason IS NOT NULL").select(
        "message_id", "reason", "payload"
    )
    quarantine_table(folder).append(
        invalid.join(
            quarantine_table(folder).read_or_empty(invalid), "message_id", "anti"
        )
    )


def order_inbox_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load raw JSON orders from field devices into typed order lines, and quarantine invalid messages.

    A payload must be a single JSON object with integer IDs, a valid order timestamp and at least one line. Each
    line has a product, a price and an optional discount between 0 and 1. An order's latest valid message
    supersedes earlier ones.

    Returns the stored results: one 'loaded' row per order line, and one 'rejected' row per invalid message.
    """
    folder = output_folder(spark, output)
    load_messages(read_table(spark, source, "order_inbox"), folder)
    columns = ["order_id", "customer_id", "order_ts", "product_id", "price", "discount"]
    loaded = (
        loaded_lines_table(folder)
        .read()
        .selectExpr("message_id", "line_no", "'loaded' AS outcome", *columns)
    )
    rejected = (
        quarantine_table(folder)
        .read()
        .selectExpr("message_id", "0 AS line_no", "'rejected' AS outcome")
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)


def _with_parsed_order(messages: DataFrame) -> DataFrame:
    """Add the parsed `order` and `is_one_object`, true if the payload is a JSON object with no trailing content.

    Spark's parser stops at the end of the first object. To detect trailing content, the payload is parsed as the
    first field of a wrapper whose second field, a checksum, is only reached if the first spans the whole payload.
    """
    checksum = xxhash64("payload")
    wrapped_json = concat(
        lit('{"order":'), "payload", lit(',"seal":'), checksum.cast("string"), lit("}")
    )
    wrapper = from_json(
        wrapped_json,
        f"struct<order: {PAYLOAD_SCHEMA}, seal: bigint>",
        STRICT_JSON_OPTIONS,
    )
    is_fully_parsed = col("wrapper.order").isNotNull() & col("wrapper.seal").eqNullSafe(
        checksum
    )
    has_no_extra_keys = size(json_object_keys(wrapped_json)).eqNullSafe(2)
    return messages.withColumn("wrapper", wrapper).select(
        *messages.columns,
        "wrapper.order",
        (is_fully_parsed & has_no_extra_keys).alias("is_one_object"),
    )


def _parse_line(line: Column) -> Column:
    discount = line["discount"]
    fraction = when(
        _parse_number(discount, "decimal(38,36)").between(0, 1),
        _parse_number(discount, "decimal(3,2)"),
    )
    no_discount = discount.isNull() | is_variant_null(discount)
    return struct(
        _parse_integer(line["product_id"]).alias("product_id"),
        _parse_number(line["price"], "decimal(12,2)").alias("price"),
        when(no_discount, lit(0).cast("decimal(3,2)"))
        .otherwise(fraction)
        .alias("discount"),
    )


def _parse_integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _parse_number(value: Column, data_type: str) -> Column:
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast(data_type),
    )


def _parse_timestamp(value: Column) -> Column:
    text = value.try_cast("string")
    return when(text.rlike(ORDER_TS_PATTERN), text.try_cast("timestamp_ntz"))
