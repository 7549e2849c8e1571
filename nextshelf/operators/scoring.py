"""Top-N item recommendations per owner from a factor model, computed as a blocked matrix product.

Owners and items are split into fixed-size blocks. A task multiplies one block of each and emits only each
owner's top items, so nothing is broadcast and task memory is independent of the size of either input.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, desc, expr

from nextshelf.operators.partitions import repartition_by_keys
from nextshelf.operators.ranking import top_n

# The score matrix for one pair of blocks takes 64 MB.
OWNERS_PER_BLOCK = 2048
ITEMS_PER_BLOCK = 4096

_BLOCK_KEYS = ["owner_block", "item_block"]


def recommend_top_items(
    owners: DataFrame, items: DataFrame, owned: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` items by `score` for each `owner`, with their `rank`, excluding `owned` items.

    `owners` has `owner` and `factors`, and `items` has `item` and `factors`; both have contiguous ids starting
    at 1 and should be materialized. A score is the dot product of the two factor vectors.
    """
    owner_block = _block_id("owner", OWNERS_PER_BLOCK)
    item_block = _block_id("item", ITEMS_PER_BLOCK)
    excluded = owned.groupBy("owner", item_block).agg(
        collect_list("item").alias("owned")
    )
    owner_side = owners.select(
        "owner",
        "factors",
        owner_block,
        _explode_block_ids(items, "item", ITEMS_PER_BLOCK),
    )
    owner_side = owner_side.join(excluded, ["owner", "item_block"], "left")
    item_side = repartition_by_keys(items, "item").select(
        "item",
        "factors",
        item_block,
        _explode_block_ids(owners, "owner", OWNERS_PER_BLOCK),
    )
    candidates = (
        repartition_by_keys(owner_side, *_BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS)
        .cogroup(repartition_by_keys(item_side, *_BLOCK_KEYS).groupBy(*_BLOCK_KEYS))
        .applyInArrow(
            partial(_top_items_in_block, count=count),
            "owner long, item long, score double",
        )
    )
    return top_n(candidates, ["owner"], [desc("score"), "item"], count, "rank")


def _block_id(number: str, size: int) -> Column:
    return expr(f"({number} - 1) div {size} AS {number}_block")


def _explode_block_ids(df: DataFrame, number: str, size: int) -> Column:
    return expr(
        f"explode(sequence(0L, {ceil(df.count() / size) - 1}L)) AS {number}_block"
    )


def _top_items_in_block(owners: pa.Table, items: pa.Table, count: int) -> pa.Table:
    """Return each owner's top `count` unowned items in one block, unsorted. Item ids must be contiguous."""
    items = items.sort_by("item")
    owned = owners["owned"].combine_chunks()
    item_ids = items["item"].to_numpy()
    scores = _to_factor_matrix(owners) @ _to_factor_matrix(items).T
    scores[owned.value_parent_indices(), owned.flatten().to_numpy() - item_ids[0]] = (
        -np.inf
    )
    top_indices = np.argpartition(scores, -min(count, len(items)), axis=1)[:, -count:]
    rows, positions = np.nonzero(
        np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
    )
    columns = top_indices[rows, positions]
    top_items = {
        "owner": owners["owner"].take(rows),
        "item": item_ids[columns],
        "score": scores[rows, columns],
    }
    return pa.table(top_items)


def _to_factor_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["factors"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
