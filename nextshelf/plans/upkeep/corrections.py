"""Merge late-arriving corrections, inserts and deletes into the stored order lines."""

from pyspark.sql import DataFrame, SparkSession

from nextshelf.operators.changes import filter_newer_changes
from nextshelf.operators.ranking import latest
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import read_table
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table

LINE_KEYS = ["order_id", "line_no"]
VALUE_COLUMNS = ["product_id", "quantity", "price", "discount"]
RECENCY_COLUMNS = ["corrected_ts", "correction_id"]


def corrected_lines(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply each line's latest correction on read, for jobs that scan `lines` once and store no copy."""
    latest_changes = materialize(latest(corrections, LINE_KEYS, RECENCY_COLUMNS))
    return (
        _mark_uncorrected(lines)
        .join(latest_changes, LINE_KEYS, "anti")
        .unionByName(_get_replacement_lines(latest_changes))
    )


def merged_lines_table(folder: Folder) -> Table:
    """Return the table of order lines with all corrections merged so far."""
    return Table(folder / "order_lines", keys=LINE_KEYS)


def apply_corrections(corrections: DataFrame, folder: Folder) -> None:
    """Apply each line's latest correction, replacing or deleting all stored rows for that line.

    Only corrected lines are written. Applied corrections are recorded after the merge, so duplicate or
    stale corrections are ignored, and a run interrupted between the two writes is safe to retry.
    """
    applied_table = Table(folder / "applied_corrections", keys=LINE_KEYS)
    already_applied = applied_table.read_or_empty(
        corrections.select(*LINE_KEYS, *RECENCY_COLUMNS)
    )
    pending = materialize(
        filter_newer_changes(corrections, already_applied, LINE_KEYS, RECENCY_COLUMNS)
    )
    if pending.isEmpty():
        return
    merged_lines_table(folder).upsert(
        _get_replacement_lines(pending), removed=pending.filter("is_deleted")
    )
    applied_table.upsert(pending.select(*LINE_KEYS, *RECENCY_COLUMNS))


def order_lines_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving corrections, inserts and deletes into a stored copy of the order lines.

    The first run creates the copy; the source is never modified. Each line's latest correction takes precedence.

    Returns one row per remaining line, with `corrected` true for those that came from a correction.
    """
    folder = output_folder(spark, output)
    target = merged_lines_table(folder)
    if not target.exists():
        target.replace(_mark_uncorrected(read_table(spark, source, "order_lines")))
    apply_corrections(read_table(spark, source, "line_corrections"), folder)
    return target.read()


def _mark_uncorrected(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(*LINE_KEYS, *VALUE_COLUMNS, "false AS corrected")


def _get_replacement_lines(corrections: DataFrame) -> DataFrame:
    return corrections.filter("NOT is_deleted").selectExpr(
        *LINE_KEYS, *VALUE_COLUMNS, "true AS corrected"
    )
