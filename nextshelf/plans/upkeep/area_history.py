"""History of each customer's sales area, as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from nextshelf.operators.windows import with_running_aggregate, with_previous
from nextshelf.sources.reader import read_table
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table


def get_area_changes(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each customer's area changes, including changes to no area. The initial area has a null `moved_ts`.

    If several of a customer's updates share an effective timestamp, only the last to arrive is used.
    """
    area_updates = updates.groupBy(
        "customer_id", col("changed_ts").alias("moved_ts")
    ).agg(expr("max_by(if(is_deleted, NULL, area_id), change_id) AS area_id"))
    assignments = area_updates.unionByName(
        accounts.select("customer_id", "area_id"), allowMissingColumns=True
    )
    assignments = with_previous(
        assignments, "previous", ["customer_id"], ["moved_ts", "area_id"]
    )
    return assignments.filter("area_id IS DISTINCT FROM previous.area_id").drop(
        "previous"
    )


def area_stretches(changes: DataFrame) -> DataFrame:
    """Build one row per customer and continuous interval [`valid_from`, `valid_to`) in a single area.

    An interval starts when the customer is assigned to an area and ends at the customer's next area change.
    """
    is_start = col("area_id").isNotNull().cast("int")
    changes = with_running_aggregate(
        changes,
        "stretches_before",
        is_start,
        F.sum,
        keys=["customer_id"],
        order=["moved_ts"],
    )
    changes = materialize(changes.fillna(0, "stretches_before"))
    starts = changes.filter("area_id IS NOT NULL").selectExpr(
        "customer_id",
        "int(stretches_before + 1) AS stretch_no",
        "area_id",
        "moved_ts AS valid_from",
    )
    ends = changes.groupBy(
        "customer_id", expr("int(stretches_before) AS stretch_no")
    ).agg(F.min("moved_ts").alias("valid_to"))
    return starts.join(ends, ["customer_id", "stretch_no"], "left")


def account_area_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild and store each customer's sales area history, so that past assignments can be reproduced.

    Returns one row per customer and validity interval. `valid_from` is null for the initial area from the
    accounts table, and `valid_to` is null for the current area. Periods without an area have no row.
    """
    changes = get_area_changes(
        read_table(spark, source, "accounts"),
        read_table(spark, source, "account_updates"),
    )
    return (
        Table(output_folder(spark, output) / "area_history")
        .replace(area_stretches(changes))
        .read()
    )
