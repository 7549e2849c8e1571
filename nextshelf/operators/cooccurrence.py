"""Exact item co-occurrence counts, computed as a blocked matrix product.

A self-join on basket would shuffle a row for every item pair in every basket. Instead, items are indexed and
the item-item matrix is split into square tiles. Each task pre-aggregates its baskets one tile at a time and
emits partial counts, which Spark then sums. Baskets are split into blocks of one tile width, so row and buffer
sizes stay bounded regardless of basket size or the number of items.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr

from nextshelf.operators.partitions import repartition_by_keys
from nextshelf.operators.windows import NumberedRows, number_rows

# Each task holds one tile of 32-bit counters (64 MB) and updates about CELLS_PER_STEP cells at a time.
TILE_WIDTH = 4096
CELLS_PER_STEP = 500_000

_TILE_KEYS = ["piece", "other_piece"]


def count_cooccurrences(basket_items: DataFrame, min_count: int = 1) -> DataFrame:
    """Return one row per pair of items that co-occur in at least `min_count` baskets.

    `basket_items` has two columns, basket and item, with no duplicates; it is read twice. The result has
    `item`, `partner`, their co-occurrence count `together`, and their basket counts `item_baskets` and
    `partner_baskets`. `item` is the less frequent of the two, with ties broken by the lower id.
    """
    basket_items = basket_items.toDF("basket", "item")
    index = _build_item_index(basket_items, min_count)
    blocks = _split_baskets_into_blocks(basket_items, index)
    if index.total <= TILE_WIDTH:
        block_pairs = blocks.selectExpr(
            "*", "piece AS other_piece", "slots AS other_slots"
        )
    else:
        block_pairs = _repartition_by_tile(
            _join_block_pairs(blocks, blocks).filter("piece <= other_piece")
        )
    counts = _multiply_tiles(block_pairs, upper_half=True).filter(
        col("together") >= min_count
    )
    return _restore_item_ids(counts, index)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand the result of `count_cooccurrences` to include each pair in both directions."""
    return pairs.selectExpr(
        "together",
        "stack(2, item, partner, item_baskets, partner_baskets, partner, item, partner_baskets, item_baskets)"
        " AS (item, partner, item_baskets, partner_baskets)",
    )


def count_cross_cooccurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the baskets shared by each `item` of `left` and `partner` of `right`, as `together`.

    Both inputs have two columns, basket and item, with no duplicates, and are read twice.
    """
    left = left.toDF("basket", "item")
    right = right.toDF("basket", "item")
    index = _build_item_index(left.unionByName(right), 1)
    block_pairs = _join_block_pairs(
        _split_baskets_into_blocks(left, index),
        _split_baskets_into_blocks(right, index),
    )
    if index.total > TILE_WIDTH:
        block_pairs = _repartition_by_tile(block_pairs)
    return _restore_item_ids(
        _multiply_tiles(block_pairs, upper_half=False), index
    ).select("item", "partner", "together")


def _build_item_index(basket_items: DataFrame, min_count: int) -> NumberedRows:
    items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )
    return number_rows(items, [], ["baskets", "item"], "number")


def _split_baskets_into_blocks(
    basket_items: DataFrame, index: NumberedRows
) -> DataFrame:
    """Group each basket's item indices into tile-width blocks (`piece`) of in-block offsets (`slots`)."""
    offsets = basket_items.join(index.rows, "item").selectExpr(
        "basket",
        f"(number - 1) div {TILE_WIDTH} AS piece",
        f"int((number - 1) % {TILE_WIDTH}) AS slot",
    )
    return offsets.groupBy("basket", "piece").agg(collect_list("slot").alias("slots"))


def _join_block_pairs(blocks: DataFrame, others: DataFrame) -> DataFrame:
    return blocks.join(others.toDF("basket", "other_piece", "other_slots"), "basket")


def _repartition_by_tile(block_pairs: DataFrame) -> DataFrame:
    """Range-partition and sort so each task processes a few tiles in order. Skewed tiles are split by basket."""
    return block_pairs.repartitionByRange(*_TILE_KEYS, "basket").sortWithinPartitions(
        *_TILE_KEYS
    )


def _multiply_tiles(block_pairs: DataFrame, upper_half: bool) -> DataFrame:
    """Count the rows of `block_pairs` in which item indices `number` and `other` co-occur, as `together`."""
    partial_counts = block_pairs.select(*_TILE_KEYS, "slots", "other_slots").mapInArrow(
        partial(_sum_tiles, upper_half=upper_half),
        "number int, others array<int>, counts array<int>",
    )
    return (
        repartition_by_keys(partial_counts, "number")
        .selectExpr("number", "counts", "posexplode(others) AS (place, other)")
        .groupBy("number", "other")
        .agg(expr("sum(counts[place]) AS together"))
    )


def _restore_item_ids(counts: DataFrame, index: NumberedRows) -> DataFrame:
    items = index.rows.selectExpr("int(number) AS number", "item", "baskets")
    return (
        counts.join(items.toDF("number", "item", "item_baskets"), "number")
        .join(items.toDF("other", "partner", "partner_baskets"), "other")
        .select("item", "partner", "together", "item_baskets", "partner_baskets")
    )


def _sum_tiles(
    batches: Iterator[pa.RecordBatch], upper_half: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial counts for each tile, as one (`number`, `others`, `counts`) row per item."""
    parts = (part for batch in batches for part in _split_by_tile(batch))
    for (row_block, column_block), tile_parts in groupby(parts, _get_tile_key):
        tile = np.zeros((TILE_WIDTH, TILE_WIDTH), np.int32)
        for part in tile_parts:
            _add_outer_products(tile, part["slots"], part["other_slots"])
        rows, columns = np.nonzero(
            np.triu(tile, 1) if upper_half and row_block == column_block else tile
        )
        nonzero_rows, starts = np.unique(rows, return_index=True)
        offsets = np.append(starts, len(rows))
        other_indices = (column_block * TILE_WIDTH + columns + 1).astype(np.int32)
        yield pa.record_batch(
            {
                "number": (row_block * TILE_WIDTH + nonzero_rows + 1).astype(np.int32),
                "others": pa.ListArray.from_arrays(offsets, other_indices),
                "counts": pa.ListArray.from_arrays(offsets, tile[rows, columns]),
            }
        )


def _get_tile_key(part: pa.RecordBatch) -> list[int]:
    return [part[column][0].as_py() for column in _TILE_KEYS]


def _split_by_tile(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    tile_keys = np.column_stack([batch[column] for column in _TILE_KEYS])
    starts = np.flatnonzero(np.diff(tile_keys, axis=0, prepend=-1).any(axis=1))
    return [batch[start:end] for start, end in pairwise([*starts, len(batch)])]


def _add_outer_products(
    tile: np.ndarray, row_lists: pa.ListArray, column_lists: pa.ListArray
) -> None:
    """For each pair of index lists, increment `tile` in place at every (row, column) combination."""
    rows = row_lists.flatten().to_numpy()
    columns = column_lists.flatten().to_numpy()
    heights = row_lists.value_lengths().to_numpy()
    widths = column_lists.value_lengths().to_numpy()
    # Pair each entry of `rows` with the slice of `columns` from the same basket.
    starts = np.repeat(np.cumsum(widths) - widths, heights)
    lengths = np.repeat(widths, heights)
    chunk_bounds = np.flatnonzero(np.diff(np.cumsum(lengths) // CELLS_PER_STEP)) + 1
    for row, start, length in zip(
        *(np.split(values, chunk_bounds) for values in (rows, starts, lengths))
    ):
        slice_indices = np.arange(length.sum()) + np.repeat(
            start + length - np.cumsum(length), length
        )
        np.add.at(
            tile.ravel(),
            np.repeat(row * TILE_WIDTH, length) + columns[slice_indices],
            np.int32(1),
        )
