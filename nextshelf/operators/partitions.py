"""Repartitioning ahead of expensive per-row steps, and partition pruning for table reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Maximum number of partition values to collect to the driver for an IN filter.
MAX_LISTED_PARTITIONS = 2000

# Spark uses the second setting only when adaptive execution coalesces partitions, and the first otherwise.
PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def partition_count(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return max(int(spark.conf.get(key) or 0) for key in PARTITION_SETTINGS)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` into the session's full number of shuffle partitions.

    Adaptive execution coalesces partitions by input size. Before a step that expands each row into hundreds,
    that would leave a few tasks with all the work; an explicit partition count prevents coalescing.
    """
    return df.repartition(partition_count(df.sparkSession), *keys)


def prune_to_batch_partitions(
    stored: DataFrame, batch: DataFrame, partition_col: str
) -> DataFrame:
    """Filter `stored` to the `partition_col` values present in `batch`, without scanning other partitions."""
    batch_partitions = batch.select(partition_col).distinct()
    partition_values = [
        row[0] for row in batch_partitions.take(MAX_LISTED_PARTITIONS + 1)
    ]
    if len(partition_values) > MAX_LISTED_PARTITIONS:
        return stored.join(batch_partitions, partition_col, "semi")
    return stored.filter(col(partition_col).isin(partition_values))
