"""Row-by-row comparison of two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


def diff_runs(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key in either table. Both must have the same columns and unique, non-null keys.

    The output columns `old` and `new` are structs of the non-key columns, null where the key is absent.
    `change_type` is 'added', 'removed', 'changed' or 'same'; the comparison is null-safe.
    """
    value_columns = [column for column in old.columns if column not in keys]
    before = old.select(*keys, struct(*value_columns).alias("old"))
    after = new.select(*keys, struct(*value_columns).alias("new"))
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") == col("new"), "same")
        .otherwise("changed")
    )
    return before.join(after, list(keys), "full").withColumn("change_type", change_type)
