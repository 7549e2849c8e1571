"""Data quality checks on the raw inputs before a refresh."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, struct, to_json

from nextshelf.functions.geo import has_valid_coordinates
from nextshelf.sources.reader import Sales, read_sales, read_table
from nextshelf.sources.scratch import output_folder
from nextshelf.sources.tables import Table

# Table name -> rule name -> SQL expression counting how many of a row's `copies` violate the rule.
RULES = {
    "order_lines": {
        "line_repeated": "copies - 1",
        "line_unknown_order": "if(is_order, 0, copies)",
        "line_unknown_product": "if(is_product, 0, copies)",
        "line_missing_amount": "if(price IS NULL OR discount IS NULL, copies, 0)",
        "line_bad_discount": "if(discount < 0 OR discount > 1, copies, 0)",
    },
    "order_headers": {
        "order_unknown_customer": "if(is_account, 0, copies)",
        "order_missing_time": "if(order_ts IS NULL, copies, 0)",
        "order_late": "if(received_ts > order_ts + INTERVAL 168 HOURS, copies, 0)",
        "order_without_lines": "if(has_lines, 0, copies)",
    },
    "accounts": {
        "account_unknown_area": "if(is_area, 0, copies)",
        "account_unlocated": "if(is_located, 0, copies)",
    },
}


class _AuditedTable(NamedTuple):
    """A source table and its distinct rows, enriched with the columns that its rules reference."""

    name: str
    table: DataFrame
    facts: DataFrame


def offending_rows(sales: Sales, areas: DataFrame) -> DataFrame:
    """Return one row per rule and distinct violating source row, with the violation count and the row as JSON."""

    def evaluate_rules(audited: _AuditedTable) -> DataFrame:
        map_entries = ", ".join(
            f"'{rule}', {count_expr}"
            for rule, count_expr in RULES[audited.name].items()
        )
        source_row = to_json(struct(*audited.table.columns)).alias("source_row")
        return (
            audited.facts.selectExpr(
                "*", f"explode(map({map_entries})) AS (rule_name, violations)"
            )
            .filter("violations > 0")
            .select(
                "rule_name",
                lit(audited.name).alias("table_name"),
                "violations",
                source_row,
            )
        )

    return reduce(
        DataFrame.unionByName, map(evaluate_rules, _iter_audited_tables(sales, areas))
    )


def quality_report(sales: Sales, violations: DataFrame) -> DataFrame:
    """Return the `checked` and `violations` counts for every rule, including rules with no violations."""
    tables = {
        "order_lines": sales.lines,
        "order_headers": sales.headers,
        "accounts": sales.accounts,
    }
    checked_counts = (
        df.agg(count("*").alias("checked")).withColumn(
            "rule_name", explode(lit(list(RULES[name])))
        )
        for name, df in tables.items()
    )
    violation_counts = violations.groupBy("rule_name").agg(
        F.sum("violations").alias("violations")
    )
    return (
        reduce(DataFrame.unionByName, checked_counts)
        .join(violation_counts, "rule_name", "left")
        .fillna(0)
    )


def source_quality_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Check the source against eleven data quality rules, and write the report and the violating rows.

    The rules cover duplicate lines, referential integrity, missing or invalid amounts, orders with no timestamp
    or received over a week late, and invalid coordinates. A row can violate multiple rules.

    Returns one row per rule with the number of rows checked and the number of violations.
    """
    sales = read_sales(spark, source)
    areas = read_table(spark, source, "areas")
    folder = output_folder(spark, output)
    violations = (
        Table(folder / "offending_rows").replace(offending_rows(sales, areas)).read()
    )
    return (
        Table(folder / "quality_report")
        .replace(quality_report(sales, violations))
        .read()
    )


def _iter_audited_tables(sales: Sales, areas: DataFrame) -> Iterator[_AuditedTable]:
    lines = sales.lines.groupBy(*sales.lines.columns).agg(count("*").alias("copies"))
    lines = _flag_known_keys(lines, "is_product", sales.products, "product_id")
    yield _AuditedTable(
        "order_lines",
        sales.lines,
        _flag_known_keys(lines, "is_order", sales.headers, "order_id"),
    )

    headers = sales.headers.selectExpr("*", "1L AS copies")
    headers = _flag_known_keys(headers, "is_account", sales.accounts, "customer_id")
    order_ids = sales.lines.select("order_id").distinct()
    yield _AuditedTable(
        "order_headers",
        sales.headers,
        _flag_known_keys(headers, "has_lines", order_ids, "order_id"),
    )

    accounts = sales.accounts.selectExpr("*", "1L AS copies").withColumn(
        "is_located", has_valid_coordinates()
    )
    yield _AuditedTable(
        "accounts",
        sales.accounts,
        _flag_known_keys(accounts, "is_area", areas, "area_id"),
    )


def _flag_known_keys(
    df: DataFrame, flag_col: str, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Add `flag_col`, true if `join_key` exists in `lookup` and null otherwise. Lookup keys must be unique."""
    return df.join(lookup.select(join_key, lit(True).alias(flag_col)), join_key, "left")
