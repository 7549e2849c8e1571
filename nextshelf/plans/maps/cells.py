"""The most suggested products per map grid cell, at several zoom levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr, lit

from nextshelf.functions.geo import has_valid_coordinates
from nextshelf.plans.refresh.prepare import stage_revenue
from nextshelf.plans.refresh.process import suggest
from nextshelf.plans.refresh.views import rank_top_products
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import output_folder
from nextshelf.sources.tables import Table

CELL_KEYS = ["cells_per_degree", "cell_y", "cell_x"]


def top_ten_by_cell(
    suggestions: DataFrame, accounts: DataFrame, zooms: Sequence[int]
) -> DataFrame:
    """Return the ten most suggested products per grid cell and zoom level. `zooms` are in cells per degree."""
    counts = (
        suggestions.join(
            accounts.filter(has_valid_coordinates()).select(
                "customer_id", "lat", "lon"
            ),
            "customer_id",
        )
        .withColumn("cells_per_degree", explode(lit(list(zooms))))
        .withColumn("cell_y", expr("int(floor(lat * cells_per_degree))"))
        .withColumn("cell_x", expr("int(floor(lon * cells_per_degree))"))
        .groupBy(*CELL_KEYS, "product_id")
        .agg(count("*").alias("suggested_customers"))
    )
    ranked = rank_top_products(counts, ["suggested_customers"], per=CELL_KEYS)
    return ranked.select(
        *CELL_KEYS, "product_rank", "product_id", "suggested_customers"
    )


def map_cells_top_ten(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zooms: tuple[int, ...] = (1, 10, 100),
) -> DataFrame:
    """Write the ten most suggested products per grid cell, partitioned by zoom level.

    `zooms` are in cells per degree. A cell may span areas. Accounts without valid coordinates are excluded.

    Returns one row per zoom level, cell and rank, with the product and the number of accounts in the cell it
    is suggested to.
    """
    sales = read_sales(spark, source)
    cells = top_ten_by_cell(
        suggest(stage_revenue(sales), sales.accounts), sales.accounts, zooms
    )
    table = Table(
        output_folder(spark, output) / "cell_top_ten", partition_by=["cells_per_degree"]
    )
    return table.replace(cells).read()
