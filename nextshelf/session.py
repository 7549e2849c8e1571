"""SparkSession creation and the tuning settings that jobs rely on for large, skewed data."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings never affect results. Values already set on the session take precedence.
TUNING_CONF = {
    # Split a skewed join key even if the next stage could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With one partition per area or week, listing on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Cap Arrow batch size: 10,000 long strings would be held in several copies across the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Delete a write's shuffle files when it finishes. Otherwise they remain until the JVM garbage-collects its plan.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    name: str = "nextshelf", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with `settings` overriding the cluster defaults, or return the active one."""
    settings = {"spark.ui.enabled": "false", **(settings or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


@contextmanager
def tuned(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_CONF
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set, for file listings, writes and streams started in the block."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
