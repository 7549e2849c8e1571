"""Syncing stored suggestion lists and emitting only the changed rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from nextshelf.functions.money import total_revenue
from nextshelf.operators.diff import diff_runs
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    filter_purchases,
    get_order_lines_between,
)
from nextshelf.plans.refresh.process import suggest
from nextshelf.plans.upkeep.accounts import apply_account_updates
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import read_sales, read_table
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table

SUGGESTION_KEYS = ["customer_id", "suggest_rank"]


def synced_lists_table(folder: Folder) -> Table:
    """Return the table of suggestion lists, with one product per customer and rank."""
    return Table(folder / "lists", keys=SUGGESTION_KEYS)


def sync_lists(new_suggestions: DataFrame, folder: Folder) -> DataFrame:
    """Diff the stored lists against `new_suggestions`, then persist and apply the inserts, updates and deletes."""
    lists_table = synced_lists_table(folder)
    diff = diff_runs(
        lists_table.read(),
        new_suggestions.select(*SUGGESTION_KEYS, "product_id"),
        SUGGESTION_KEYS,
    )
    changes = diff.filter("change_type <> 'same'").selectExpr(
        *SUGGESTION_KEYS,
        "decode(change_type, 'added', 'insert', 'removed', 'delete', 'update') AS change_type",
        "old.product_id AS old_product_id",
        "new.product_id AS new_product_id",
    )
    changes = Table(folder / "list_changes").replace(changes).read()
    lists_table.upsert(
        changes.filter("change_type <> 'delete'").selectExpr(
            *SUGGESTION_KEYS, "new_product_id AS product_id"
        ),
        removed=changes.filter("change_type = 'delete'"),
    )
    return changes


def suggest_sync_account_moves(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update the stored lists after accounts are moved, added or deleted, and emit only the changes.

    The first run initializes the lists from the source accounts, before any updates. Order lines are
    aggregated only once, since totals per customer and product do not depend on the accounts.

    Returns one row per customer and rank to insert, update or delete, with the old and the new product.
    """
    sales = read_sales(spark, source)
    folder = output_folder(spark, output)
    totals = materialize(
        get_order_lines_between(sales.lines, sales.headers)
        .groupBy(*PAIR_KEYS)
        .agg(total_revenue())
    )

    def build_suggestions(accounts: DataFrame) -> DataFrame:
        staging = materialize(
            filter_purchases(totals, replace(sales, accounts=accounts))
        )
        return suggest(staging, accounts).select(*SUGGESTION_KEYS, "product_id")

    if not synced_lists_table(folder).exists():
        synced_lists_table(folder).replace(build_suggestions(sales.accounts))
    updated_accounts = apply_account_updates(
        sales.accounts, read_table(spark, source, "account_updates")
    )
    return sync_lists(
        build_suggestions(
            materialize(updated_accounts.select("customer_id", "area_id"))
        ),
        folder,
    )
