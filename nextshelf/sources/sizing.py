"""Partition sizing for writes, keeping task size bounded as the data grows.

Spark sizes tasks by compressed bytes and never creates more tasks than there are shuffle partitions. A row of IDs
and amounts takes about a dozen bytes in a shuffle but hundreds in a task's sort buffers and hash tables, so with
Spark's default limits a single task can need gigabytes of memory.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextshelf.operators.partitions import PARTITION_SETTINGS, partition_count
from nextshelf.session import tuned

ROWS_PER_PARTITION = 500_000

# Inputs smaller than this are not worth launching a job to count their rows.
MIN_COUNTED_BYTES = 16 * 2**20

MAX_TASK_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
}

# More partitions do not fix a skewed join key, and by default Spark only splits its partition above 256 MB.
SKEW_THRESHOLD_BYTES = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 * 2**20
}


@contextmanager
def sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily tune the session for computing `rows`, scaling shuffle partitions with the input row count."""
    spark = rows.sparkSession
    with tuned(spark), small_tasks(
        spark, ceil(_count_input_rows(rows) / ROWS_PER_PARTITION)
    ):
        yield


@contextmanager
def small_tasks(spark: SparkSession, partitions: int = 0) -> Iterator[None]:
    """Temporarily cap task sizes and use at least `partitions` shuffle partitions, keeping any stricter settings."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = MAX_TASK_BYTES | SKEW_THRESHOLD_BYTES
    settings = {
        key: min(limit, parse_bytes(spark.conf.get(key, str(limit))))
        for key, limit in limits.items()
    }
    if partitions > partition_count(spark):
        settings |= dict.fromkeys(PARTITION_SETTINGS, partitions)
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for repartitioning `row_count` rows. `sized_for` does not adjust explicit counts."""
    return max(partition_count(spark), ceil(row_count / ROWS_PER_PARTITION))


def _count_input_rows(rows: DataFrame) -> int:
    """Count the rows in the DataFrame's input files from their Parquet footers, or return 0 for small inputs."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    if (
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
        < MIN_COUNTED_BYTES
    ):
        return 0
    # File names do not reliably indicate the format, so try every file and skip those without a Parquet footer.
    files = rows.inputFiles()
    reader = rows.sparkSession.read.schema(StructType()).option(
        "ignoreCorruptFiles", True
    )
    return reader.parquet(*files).count() if files else 0
