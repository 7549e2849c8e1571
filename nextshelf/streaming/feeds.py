"""Helpers to read source tables as streams and process all available micro-batches."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame

from nextshelf.errors import FeedChangedError
from nextshelf.session import tuned
from nextshelf.sources.folders import Folder, Journal
from nextshelf.sources.reader import read_table
from nextshelf.sources.schemas import SCHEMAS
from nextshelf.sources.scratch import materialize, scratch_scope
from nextshelf.sources.sizing import small_tasks
from nextshelf.sources.tables import Table

BATCHES = 3

# Caps the micro-batch size, and therefore the rows per hot key, regardless of the backlog.
MAX_FILES_PER_BATCH = 1000


def open_feed(
    source: str, name: str, folder: Folder, batches: int = BATCHES
) -> DataFrame:
    """Read a source table as a stream that ingests the existing data in about `batches` micro-batches.

    A directory source is read in place, and new files are picked up by subsequent runs.
    File streams consume whole files, so a single-file source is first split into several files under `folder`.
    The split happens once, and the job fails if the file changes afterwards: a growing feed must be a directory.
    """
    spark = folder.spark
    df = read_table(spark, source, name)
    path = f"{source}/{name}.parquet"
    if not Folder(spark, path).exists():
        splits = Table(
            folder / "feeds" / name, max_rows_per_file=ceil(df.count() / batches)
        )
        journal = Journal(splits.folder / "_origin")
        metadata = {"stamp": Folder(spark, source).stamp(f"{name}.parquet")}
        if not splits.exists():
            journal.add(metadata)
            splits.replace(df)
        elif journal.latest() != metadata:
            raise FeedChangedError(
                f"{path} has changed since it was taken in; start over in a new output folder"
            )
        df = splits.read()
        path = splits.live_folders()[0].path
    elif (folder / "feeds" / name).exists():
        raise FeedChangedError(
            f"{path} was taken in as a single file; start over in a new output folder"
        )
    files_per_batch = min(
        max(1, ceil(len(df.inputFiles()) / batches)), MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def process_available_batches(
    stream: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `process_batch(df, batch_number)` for each pending micro-batch, then stop.

    Progress is checkpointed in `folder`. On restart, an unfinished batch is replayed with the same number, so
    `process_batch` must be idempotent. Its input DataFrame is materialized and can be read repeatedly.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(folder.spark):
            # Read back in the job's session, because a stateful stream's session disables adaptive execution.
            process_batch(materialize(batch_df, folder.spark), batch_id + 1)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(materialize_and_process)
        .trigger(availableNow=True)
    )
    with tuned(folder.spark), small_tasks(folder.spark):
        query = writer.option(
            "checkpointLocation", (folder / "checkpoint").path
        ).start()
    query.awaitTermination()
