"""Read the shared warehouse tables as an alternative source for the refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextshelf.errors import SourceSchemaError
from nextshelf.sources.reader import Sales, read_raw_table

# (source column, target column, target type) for each warehouse table.
COLUMN_MAPPING = {
    "lineitem": (
        ("l_orderkey", "order_id", "bigint"),
        ("l_partkey", "product_id", "bigint"),
        ("l_extendedprice", "price", "decimal(12,2)"),
        ("l_discount", "discount", "decimal(3,2)"),
    ),
    "orders": (
        ("o_orderkey", "order_id", "bigint"),
        ("o_custkey", "customer_id", "bigint"),
        ("o_orderdate", "order_ts", "timestamp_ntz"),
    ),
    "customer": (
        ("c_custkey", "customer_id", "bigint"),
        ("c_nationkey", "area_id", "bigint"),
    ),
    "part": (
        ("p_partkey", "product_id", "bigint"),
        ("p_name", "product_name", "string"),
    ),
    "nation": (
        ("n_nationkey", "area_id", "bigint"),
        ("n_name", "area_name", "string"),
        ("n_regionkey", "region_id", "bigint"),
    ),
    "region": (
        ("r_regionkey", "region_id", "bigint"),
        ("r_name", "region_name", "string"),
    ),
}


def read_warehouse(spark: SparkSession, source: str) -> tuple[Sales, DataFrame]:
    """Read the sales tables and areas from the warehouse, mapping each nation to an area.

    Amounts are rounded half up. Non-numeric or overflowing amounts become null, so the order line
    counts as a purchase without revenue.
    """
    tables = {name: _read_mapped_table(spark, source, name) for name in COLUMN_MAPPING}
    sales = Sales(
        tables["lineitem"], tables["orders"], tables["customer"], tables["part"]
    )
    return sales, tables["nation"].join(tables["region"], "region_id", "left").drop(
        "region_id"
    )


def _read_mapped_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    df = read_raw_table(spark, source, name)
    missing = [
        column for column, _, _ in COLUMN_MAPPING[name] if column not in df.columns
    ]
    if missing:
        raise SourceSchemaError(f"{name}: missing {', '.join(missing)}")
    return df.select(
        *(
            col(column).try_cast(dtype).alias(target)
            for column, target, dtype in COLUMN_MAPPING[name]
        )
    )
