"""CSV export of the suggestion lists for field teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from nextshelf.plans.refresh.prepare import stage_revenue
from nextshelf.plans.refresh.process import suggest
from nextshelf.sources.csv_exports import CsvExport
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import output_folder

COLUMNS = {
    "area_id": "bigint",
    "customer_id": "bigint",
    "customer_name": "string",
    "suggest_rank": "int",
    "product_id": "bigint",
    "product_name": "string",
}


def list_export(folder: Folder) -> CsvExport:
    """Return the CSV export for the suggestion lists, partitioned by area."""
    schema = ", ".join(f"{column} {data_type}" for column, data_type in COLUMNS.items())
    return CsvExport(folder / "export", schema, partition_by="area_id")


def suggest_export_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all suggestions as CSV files, partitioned by area, for field teams and reporting tools.

    The files are written to `export` under `output`, fully overwriting any previous export.

    Returns the exported data read back: one row per customer and rank, with names exactly as in the source.
    CSV cannot distinguish an empty name from a missing one, so both are returned as null.
    """
    sales = read_sales(spark, source)
    suggestions = (
        suggest(stage_revenue(sales), sales.accounts)
        .join(sales.accounts.select("customer_id", "customer_name"), "customer_id")
        .join(sales.products.select("product_id", "product_name"), "product_id")
    )
    exported = (
        list_export(output_folder(spark, output))
        .write(suggestions.select(*COLUMNS))
        .read()
    )
    normalized_names = {
        column: nullif(col(column), lit(""))
        for column in ("customer_name", "product_name")
    }
    return exported.select(*COLUMNS).withColumns(normalized_names)
