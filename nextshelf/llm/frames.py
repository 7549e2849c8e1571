"""Column and join helpers for DataFrames with arbitrary schemas and large rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

# Row limit for broadcasting a narrow table (a few numeric columns) to avoid shuffling document text.
MAX_BROADCAST_ROWS = 250_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once per row and add its fields as columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is within `MAX_BROADCAST_ROWS`."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
