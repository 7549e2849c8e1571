"""Reading source tables from `<source>/<name>.parquet` and validating them against their declared schemas."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextshelf.errors import SourceSchemaError
from nextshelf.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Sales:
    """The four source tables that describe customer purchases."""

    lines: DataFrame
    headers: DataFrame
    accounts: DataFrame
    products: DataFrame


def read_sales(spark: SparkSession, source: str) -> Sales:
    """Read order lines, order headers, accounts and products."""
    return Sales(
        *read_tables(
            spark, source, "order_lines", "order_headers", "accounts", "products"
        )
    )


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order of `names`."""
    return [read_table(spark, source, name) for name in names]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table's declared columns, raising `SourceSchemaError` if any is missing or has the wrong type.

    Passing the schema to the reader is not enough, because Spark fills missing columns with nulls.
    """
    df = read_raw_table(spark, source, name)
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SourceSchemaError(f"{name}: {'; '.join(mismatches)}")
    return (
        df if list(actual_types) == list(expected_types) else df.select(*expected_types)
    )


def read_raw_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table without schema validation."""
    try:
        return spark.read.parquet(f"{source}/{name}.parquet")
    except AnalysisException as error:
        raise SourceSchemaError(f"{name}: no readable table in {source}") from error
