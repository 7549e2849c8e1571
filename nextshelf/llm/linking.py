"""Find connected components of similar nodes within groups of any size, without materializing all pairs.

Each task compares the members of a bounded-size tile and emits at most one edge per member. A typical group fits
in one tile. An oversized group is hashed into tiles twice with different salts, which is enough to merge a large
cluster of similar members into one dominant component. Minority members, those outside that component, are pruned
if they provably cannot match any other component. Only the remainder are compared against all members, tile by
tile. No connection is missed, and the cost is linear except for that last step.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from nextshelf.llm.batches import iter_run_bounds
from nextshelf.llm.frames import broadcast_if_small
from nextshelf.operators.components import connected_components
from nextshelf.operators.partitions import repartition_by_keys
from nextshelf.sources.scratch import materialize

# Maps the values of a tile's members to a symmetric boolean matrix of pairwise similarity.
Compare = Callable[[pa.Array], np.ndarray]

# Given nodes and their `component`, returns a subset of `node`s that cannot match any node in another component.
FindSettled = Callable[[DataFrame], DataFrame]


def link_within_groups(
    members: DataFrame,
    node_values: DataFrame,
    compare: Compare,
    find_settled: FindSettled,
) -> DataFrame:
    """Return the `component` of every `node` that is similar to another node in one of its groups.

    `members` has the columns `group`, `node` and `load`, the fraction of a tile's capacity that the node uses.
    `node_values` holds the `value` of each `node`. Each component is identified by its lowest node ID.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"), ceil(F.sum("load")).alias("tiles")
    )
    members = materialize(
        members.join(
            broadcast_if_small(materialize(group_stats.filter("size > 1"))), "group"
        )
    )
    join_values = partial(node_values.join, on="node")

    salt = explode(sequence(lit(1), least(lit(2), col("tiles"))))
    salted_members = join_values(broadcast_if_small(members)).withColumn("deal", salt)
    edges = _link_tiles(
        salted_members, ["deal", _assign_tile("tiles", "deal")], compare
    )
    components = connected_components(edges)

    oversized = members.filter("tiles > 1")
    if oversized.isEmpty():
        return components
    oversized = oversized.join(components.select("node", "component"), "node", "left")
    oversized = _flag_minority_members(
        oversized.withColumn("component", coalesce("component", "node"))
    )
    prune_candidates = oversized.filter("rows > 1")
    if not prune_candidates.isEmpty():
        settled_nodes = find_settled(
            prune_candidates.select("node", "component").distinct()
        )
        oversized = _flag_minority_members(
            prune_candidates.join(settled_nodes, "node", "anti").unionByName(
                oversized.filter("rows = 1")
            )
        )

    oversized = join_values(broadcast_if_small(oversized))
    row_members = oversized.filter("straggles").withColumns(
        {"row": _assign_tile("rows"), "column": _explode_range("tiles")}
    )
    column_members = oversized.withColumns(
        {"row": _explode_range("rows"), "column": _assign_tile("tiles")}
    )
    return connected_components(
        edges.union(
            _link_tiles(
                row_members.unionByName(column_members), ["row", "column"], compare
            )
        )
    )


def _flag_minority_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component groups, setting `straggles` for those outside the largest component.

    `rows` is the number of tiles needed for a group's minority members, and `tiles` the number for all its members.
    """
    members = materialize(members.select("group", "node", "component", "load"))
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    group_stats = component_loads.groupBy("group").agg(
        max_by("component", "load").alias("core"),
        ceil(F.sum("load") - F.max("load")).alias("rows"),
        ceil(F.sum("load")).alias("tiles"),
    )
    members = members.join(materialize(group_stats.filter("rows > 0")), "group")
    return materialize(members.withColumn("straggles", col("component") != col("core")))


def _assign_tile(count: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("group", "node", *salt_cols), col(count))


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _link_tiles(
    members: DataFrame, place: list[Column | str], compare: Compare
) -> DataFrame:
    """Return edges connecting similar members of each tile. Hash collisions merge tiles, which can only add matches."""
    members = members.select(xxhash64("group", *place).alias("tile"), "node", "value")
    partitioned = repartition_by_keys(members, "tile").sortWithinPartitions(
        "tile", "node"
    )
    return materialize(
        partitioned.mapInArrow(partial(_link, compare), "a long, b long")
    )


def _link(
    compare: Compare, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for all tiles in a partition. Most have two or three members, too few to justify a UDF call each."""
    slices = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in iter_run_bounds(batch["tile"].to_numpy())
    )
    edges = set()
    for _, tile_slices in groupby(
        slices, lambda batch_slice: batch_slice["tile"][0].as_py()
    ):
        tile = pa.concat_batches(tile_slices)
        edges.update(_star_edges(tile["node"].to_numpy(), compare(tile["value"])))
        if len(edges) > 100_000:
            yield _links_to_batch(edges)
            edges = set()
    yield _links_to_batch(edges)


def _star_edges(nodes: np.ndarray, adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield edges from the first node of each connected component in `adjacency` to its other nodes."""
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(axis=0)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            yield from ((nodes[root], node) for node in nodes[frontier])


def _links_to_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a", "b"]
    )
