"""Full refresh from the source tables with all three change feeds applied."""

from pyspark.sql import DataFrame, SparkSession

from nextshelf.plans.refresh.jobs import published_map
from nextshelf.plans.refresh.publish import NAMESPACE, Reporting
from nextshelf.plans.refresh.runs import STAGING, RunSettings
from nextshelf.plans.upkeep.accounts import AccountMaster, accounts_upsert
from nextshelf.plans.upkeep.corrections import corrected_lines
from nextshelf.plans.upkeep.inbox import load_messages, loaded_lines_table
from nextshelf.sources.reader import Sales, read_sales, read_table
from nextshelf.sources.scratch import materialize, output_folder

LINE_COLUMNS = ["order_id", "product_id", "price", "discount"]
HEADER_COLUMNS = ["order_id", "customer_id", "order_ts"]


def with_field_orders(sales: Sales, field_lines: DataFrame) -> Sales:
    """Add unbooked orders from field devices, i.e. those without an order header yet.

    Until an order is booked, only the device's lines are used, which avoids double counting.
    """
    unbooked_lines = materialize(field_lines.join(sales.headers, "order_id", "anti"))
    field_headers = unbooked_lines.filter("line_no = 1").select(*HEADER_COLUMNS)
    booked_lines = sales.lines.join(field_headers, "order_id", "anti")
    return Sales(
        booked_lines.select(*LINE_COLUMNS).unionByName(
            unbooked_lines.select(*LINE_COLUMNS)
        ),
        sales.headers.select(*HEADER_COLUMNS).unionByName(field_headers),
        sales.accounts,
        sales.products,
    )


def suggest_refresh_from_feeds(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str = NAMESPACE,
    run_id: str | None = None,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Apply account updates, line corrections and the order inbox, then run the refresh.

    A resumed run that has already staged its purchases skips ingestion, so all its stages see the same
    accounts. Validation, publishing and the return value are the same as for `suggest_refresh`.
    """
    source_sales = read_sales(spark, source)
    areas = read_table(spark, source, "areas")
    lines = corrected_lines(
        source_sales.lines, read_table(spark, source, "line_corrections")
    )
    folder = output_folder(spark, output)
    reporting = Reporting(folder, namespace)
    run = reporting.run(run_id)
    run.claim(RunSettings(), resume)
    if not run.table(STAGING).exists():
        accounts_upsert(spark, source, folder.path, cuts=())
        load_messages(read_table(spark, source, "order_inbox"), folder)
    current_sales = Sales(
        lines, source_sales.headers, AccountMaster(folder).read(), source_sales.products
    )
    run.build(
        with_field_orders(current_sales, loaded_lines_table(folder).read()),
        areas,
        resume=True,
    )
    return published_map(reporting, run, strict)
