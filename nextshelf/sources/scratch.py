"""Intermediate tables, materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer
accurate size statistics: Spark broadcasts it in a join only if its files are under
`spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise. The sales jobs therefore need no broadcast hints.

Aggregates that are joined back to their input rows are always materialized first. Adaptive query execution splits
a skewed join key only if both sides come directly from a shuffle, which an aggregation on the same key prevents.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from nextshelf.sources.folders import Folder, TemporaryFolder
from nextshelf.sources.sizing import sized_for

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch folder and read it back, using `spark` if given or else its own session."""
    spark = spark or df.sparkSession
    path = scratch_folder(spark).path
    with sized_for(df):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the folder for a job's tables: `output`, or a new scratch folder for a trial run without one."""
    return scratch_folder(spark) if output is None else Folder(spark, str(output))


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique folder in the checkpoint directory that lasts until the current scope or application ends."""
    return (
        Folder(spark, _scope_folder.get() or _application_folder(spark))
        / uuid.uuid4().hex
    )


def is_scratch(folder: Folder) -> bool:
    """Return whether the folder is scratch storage that is deleted when the application ends."""
    return folder.path.startswith(tuple(_application_folders.values()))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that long-running jobs do not accumulate files."""
    temp_folder = TemporaryFolder(Folder(spark, _application_folder(spark)))
    token = _scope_folder.set(temp_folder.folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        temp_folder.remove()


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(
            Folder(spark, _checkpoint_dir(spark))
        ).folder.path
    return _application_folders[app_id]


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nextshelf-"))
    return sc.getCheckpointDir()
