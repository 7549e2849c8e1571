"""Skew-tolerant row numbers and running aggregates.

A window sorts all rows of a group in one task, which does not scale when one account or product holds a third
of a table. Group sizes are therefore computed first. Small groups use a plain window. Large groups are range
partitioned into slices, and each slice is seeded with an extra row that aggregates all preceding slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from nextshelf.operators.ranking import SortOrder
from nextshelf.sources.scratch import materialize
from nextshelf.sources.sizing import estimate_partition_count

# `F.sum`, `F.min` or `F.max`: an aggregate function that can also merge its own partial results.
Combine = Callable[[str], Column]

# Groups with more rows than this are split across multiple tasks.
MAX_GROUP_ROWS = 100_000


class NumberedRows(NamedTuple):
    """Numbered rows, their total count, and whether any group was too large for a single task."""

    rows: DataFrame
    total: int
    has_large_group: bool


def number_rows(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> NumberedRows:
    """Assign 1-based row numbers per group. The result is backed by materialized data, so it is cheap to reuse.

    `order` must not produce ties. If `keys` is empty, the whole table is treated as one group.
    """
    groups = _MaterializedGroups(
        df.withColumns({"_whole": lit(0), output_col: lit(1)}), keys or ["_whole"]
    )
    preceding_counts = groups.accumulate(output_col, F.sum, order).drop("_whole")
    numbered = preceding_counts.withColumn(output_col, zeroifnull(output_col) + 1)
    has_large_group = groups.large is not None
    return NumberedRows(
        materialize(numbered) if has_large_group else numbered,
        groups.total,
        has_large_group,
    )


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    agg_func: Combine,
    *,
    keys: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    """Add `output_col` with `value` aggregated over the group's preceding rows, or null if there are none."""
    return _MaterializedGroups(df.withColumn(output_col, value), keys).accumulate(
        output_col, agg_func, order
    )


def with_previous(
    df: DataFrame, output_col: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `output_col` with a struct of the previous row's `order` columns, or null for a group's first row."""
    return with_running_aggregate(
        df, output_col, struct(*order), F.max, keys=keys, order=order
    )


class _MaterializedGroups:
    """Materialized rows with their `total` count and the key hashes of any `large` groups."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.rows = materialize(df)
        self.keys = keys
        self.total = self.rows.count()
        self.slice_count = estimate_partition_count(df.sparkSession, self.total)
        self.large = self._find_large() if self.total > MAX_GROUP_ROWS else None

    def accumulate(self, column: str, agg_func: Combine, order: SortOrder) -> DataFrame:
        """Replace `column` with its running aggregate over the preceding rows of the group."""

        def aggregate_preceding(
            df: DataFrame, keys: Sequence[str], order: SortOrder
        ) -> DataFrame:
            window = (
                Window.partitionBy(*keys)
                .orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return df.withColumn(column, agg_func(column).over(window))

        if self.large is None:
            return aggregate_preceding(self.rows, self.keys, order)

        in_large_group = xxhash64(*self.keys) == col("_hash")
        small_groups = self.rows.join(self.large, in_large_group, "anti")
        sliced = self._slice(self.rows.join(self.large, in_large_group, "semi"), order)
        slice_totals = sliced.groupBy(*self.keys, "_slice").agg(
            agg_func(column).alias(column)
        )
        seed_rows = aggregate_preceding(slice_totals, self.keys, ["_slice"]).withColumn(
            "_opener", lit(True)
        )
        slices = sliced.unionByName(seed_rows, allowMissingColumns=True)
        slices = slices.repartitionById(self.slice_count, "_slice")
        slices = aggregate_preceding(
            slices, [*self.keys, "_slice"], [asc_nulls_last("_opener"), *order]
        )
        large_groups = slices.filter("_opener IS NULL").drop("_slice", "_opener")
        return aggregate_preceding(small_groups, self.keys, order).unionByName(
            large_groups
        )

    def _find_large(self) -> DataFrame | None:
        group_sizes = self.rows.groupBy(xxhash64(*self.keys).alias("_hash")).count()
        large_hashes = materialize(
            group_sizes.filter(col("count") > MAX_GROUP_ROWS).select("_hash")
        )
        return None if large_hashes.isEmpty() else large_hashes

    def _slice(self, df: DataFrame, order: SortOrder) -> DataFrame:
        """Add `_slice`, a range partition id that is non-decreasing in `order` within each group.

        Including the row hash lets a partition boundary fall between tied rows. The boundaries come from
        sampling, so the result is materialized to keep them consistent for all downstream readers.
        """
        partitioned = df.repartitionByRange(
            self.slice_count, *self.keys, *order, xxhash64(*df.columns)
        )
        return materialize(partitioned.withColumn("_slice", spark_partition_id()))
