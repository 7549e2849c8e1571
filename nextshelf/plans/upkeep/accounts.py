"""Incremental updates to the customer master from its change feed."""

from pyspark.sql import DataFrame, SparkSession

from nextshelf.functions.dates import DateLike, split_into_periods, in_time_range
from nextshelf.operators.changes import filter_newer_changes
from nextshelf.operators.ranking import latest
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import read_table
from nextshelf.sources.scratch import output_folder
from nextshelf.sources.tables import Table

ACCOUNT_COLUMNS = ["customer_id", "customer_name", "area_id", "segment"]
RECENCY_COLUMNS = ["changed_ts", "change_id"]


def apply_account_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each customer's latest change (insert, update or delete) to `accounts`."""
    latest_updates = latest(updates, ["customer_id"], RECENCY_COLUMNS)
    unchanged = accounts.join(latest_updates, "customer_id", "anti")
    return unchanged.select(*ACCOUNT_COLUMNS).unionByName(
        latest_updates.filter("NOT is_deleted").select(*ACCOUNT_COLUMNS)
    )


class AccountMaster:
    """The stored customer master table.

    Deleted accounts are kept as tombstones, so an older, late-arriving change cannot restore them.
    """

    def __init__(self, folder: Folder):
        self.table = Table(folder / "accounts", keys=["customer_id"])

    def start_from(self, accounts: DataFrame) -> None:
        """Initialize the master table from `accounts` if it does not exist."""
        if not self.table.exists():
            null_change_columns = [
                "CAST(NULL AS timestamp_ntz) AS changed_ts",
                "CAST(NULL AS bigint) AS change_id",
            ]
            self.table.replace(
                accounts.selectExpr(
                    *ACCOUNT_COLUMNS, *null_change_columns, "false AS is_deleted"
                )
            )

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. Only those newer than the stored rows are written."""
        newer_updates = filter_newer_changes(
            updates, self.table.read(), ["customer_id"], RECENCY_COLUMNS
        )
        self.table.upsert(
            newer_updates.select(*ACCOUNT_COLUMNS, *RECENCY_COLUMNS, "is_deleted")
        )

    def read(self) -> DataFrame:
        """Return the non-deleted accounts, each with the ID of its last applied change."""
        return (
            self.table.read()
            .filter("NOT is_deleted")
            .selectExpr(*ACCOUNT_COLUMNS, "change_id AS last_change_id")
        )


def accounts_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cuts: tuple[DateLike, ...] = ("2024-07-01",),
) -> DataFrame:
    """Upsert account updates into the master table, in batches split at the arrival times in `cuts`.

    Each customer's latest change takes precedence regardless of its batch, so replaying a batch is idempotent.

    Returns one row per non-deleted customer, with its name, area, segment and last applied change ID.
    """
    master = AccountMaster(output_folder(spark, output))
    master.start_from(read_table(spark, source, "accounts"))
    updates = read_table(spark, source, "account_updates")
    for start, end in split_into_periods(cuts):
        master.apply(updates.filter(in_time_range("received_ts", start, end)))
    return master.read()
