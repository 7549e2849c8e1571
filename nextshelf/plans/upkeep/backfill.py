"""Snapshots of each area's ten most suggested products as of past dates."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from nextshelf.functions.dates import DateLike, to_timestamp_ntz
from nextshelf.functions.money import total_revenue
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    filter_purchases,
    get_order_lines_between,
    filter_accounts_with_area,
)
from nextshelf.plans.refresh.process import (
    LIST_LENGTH,
    build_suggestion_lists,
    popularity_order,
)
from nextshelf.plans.refresh.views import rank_top_products
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table

QUARTER_STARTS = (
    "2023-04-01",
    "2023-07-01",
    "2023-10-01",
    "2024-01-01",
    "2024-04-01",
    "2024-07-01",
    "2024-10-01",
    "2025-01-01",
)


def top_ten_as_of(sales: Sales, dates: Sequence[date]) -> DataFrame:
    """Compute the top ten that a refresh would have produced on each date, from the orders placed before it.

    Order lines are scanned once for all dates. Each line is aggregated under the first snapshot date after its
    order time, and those partial aggregates then count toward that snapshot and every later one.
    """
    dates = sorted(dates)
    first_snapshot = coalesce(
        *(when(col("order_ts") < to_timestamp_ntz(day), lit(day)) for day in dates)
    )
    lines = get_order_lines_between(sales.lines, sales.headers, end=dates[-1])
    period_revenue = lines.groupBy(*PAIR_KEYS, first_snapshot.alias("known_from")).agg(
        total_revenue()
    )
    period_revenue = materialize(filter_purchases(period_revenue, sales))
    first_purchases = materialize(
        period_revenue.groupBy("area_id", *PAIR_KEYS).agg(
            F.min("known_from").alias("known_from")
        )
    )

    def explode_dates(df: DataFrame) -> DataFrame:
        return df.withColumn("as_of", explode(lit(dates)))

    def sum_metrics(df: DataFrame, date_column: str) -> DataFrame:
        sums = (F.sum(column).alias(column) for column in ("buyers", "area_revenue"))
        return df.groupBy(date_column, "area_id", "product_id").agg(*sums)

    increments = first_purchases.withColumn("buyers", lit(1)).unionByName(
        period_revenue.withColumnRenamed("revenue", "area_revenue"),
        allowMissingColumns=True,
    )
    suggestions = build_suggestion_lists(
        explode_dates(filter_accounts_with_area(sales.accounts)),
        explode_dates(first_purchases).filter("known_from <= as_of"),
        sum_metrics(
            explode_dates(sum_metrics(increments, "known_from")).filter(
                "known_from <= as_of"
            ),
            "as_of",
        ),
        ["as_of", "area_id"],
        popularity_order(),
        LIST_LENGTH,
    )
    suggestion_counts = suggestions.groupBy("as_of", "area_id", "product_id").agg(
        count("*").alias("suggested_customers"), F.max("buyers").alias("buyers")
    )
    ranked = rank_top_products(
        suggestion_counts, ["suggested_customers", "buyers"], per=["as_of", "area_id"]
    )
    return ranked.select(
        "as_of", "area_id", "product_rank", "product_id", "suggested_customers"
    )


def snapshot_table(folder: Folder, day: date) -> Table:
    """Return the snapshot table for one date, which can be overwritten independently of other dates."""
    return Table(folder / "top_ten_history" / f"as_of={day}")


def top_ten_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dates: tuple[DateLike, ...] = QUARTER_STARTS,
    redo: bool = False,
) -> DataFrame:
    """Backfill each area's ten most suggested products as of past dates, one partition per date.

    Only `dates` without a snapshot are computed, so rerunning resumes an interrupted backfill; `redo` overwrites
    all requested dates. Each snapshot uses the orders before its date and covers all accounts in the source.

    Returns one row per date, area and rank, with the product and the number of accounts it was suggested to.
    """
    folder = output_folder(spark, output)
    tables = {
        day: snapshot_table(folder, day)
        for day in (date.fromisoformat(str(day)) for day in dates)
    }
    pending_dates = [day for day, table in tables.items() if redo or not table.exists()]
    if pending_dates:
        snapshots = materialize(top_ten_as_of(read_sales(spark, source), pending_dates))
        for day in pending_dates:
            tables[day].replace(snapshots.filter(col("as_of") == day))
    return reduce(DataFrame.unionByName, (table.read() for table in tables.values()))
