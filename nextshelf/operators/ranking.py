"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

SortOrder = Sequence[Column | str]


def top_n(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`. `order` must break all ties.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark keeps only `n` rows per group in
    each task before the shuffle, so a hot key does not produce a skewed partition.
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, not {n}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest values of `order_columns`."""
    return top_n(
        df, keys, [desc(column) for column in order_columns], 1, "_place"
    ).drop("_place")
