"""Handle duplicate and out-of-order records in change feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from nextshelf.operators.ranking import latest


def filter_newer_changes(
    changes: DataFrame,
    applied: DataFrame,
    keys: Sequence[str],
    sequence_cols: Sequence[str],
) -> DataFrame:
    """Return the latest change per key by `sequence_cols`, unless `applied` has one at least as recent.

    `applied` must have at most one row per key. A null sequence value there is older than any change.
    """
    applied_versions = applied.select(*keys, struct(*sequence_cols).alias("_applied"))
    return (
        latest(changes, keys, sequence_cols)
        .join(applied_versions, list(keys), "left")
        .filter(col("_applied").isNull() | (struct(*sequence_cols) > col("_applied")))
        .drop("_applied")
    )
