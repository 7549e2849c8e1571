"""Top-N items per owner from a shared ranking, excluding items already owned.

Joining every owner to every item in its group is quadratic. Instead, each owned item is mapped to its position
in the ranking, and the gaps between an owner's positions are enumerated in order. The cost is one row per
owned item plus one per result, however deep in the ranking an owner's first gap is.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit

from nextshelf.operators.ranking import SortOrder
from nextshelf.operators.windows import number_rows, with_running_aggregate
from nextshelf.sources.scratch import materialize


def top_unowned_items(
    owners: DataFrame,
    owned: DataFrame,
    items: DataFrame,
    *,
    owner: Sequence[str],
    group: Sequence[str],
    item: str,
    order: SortOrder,
    count: int,
    rank: str,
) -> DataFrame:
    """Select the top `count` unowned items in each owner's group, ranked by `order`.

    Args:
        owners: one row per `owner` and `group` to select items for.
        owned: distinct `owner`, `group` and `item` rows, restricted to those owners.
        items: one row per `group` and candidate `item`, with the columns required by `order`.

    Returns the `owner` columns, all columns of `items`, and a consecutive `rank` starting at 1.
    """
    if count < 1:
        raise ValueError(f"a list needs at least one place, not {count}")
    ranking = number_rows(items, group, order, "_position")
    keys = list(dict.fromkeys([*owner, *group]))
    owned = owned.select(*keys, item)
    owned_positions = owned.join(
        ranking.rows.select(*group, item, "_position"), [*group, item]
    ).drop(item)
    # A sentinel at position 0 marks the start of the ranking, so owners with no items still get a row.
    sentinels = owners.selectExpr(*keys, "0L AS _position")

    if ranking.has_large_group:
        positions = _prune_owned_positions(
            owned_positions, owned, keys, count
        ).unionByName(sentinels)
        positions = with_running_aggregate(
            positions, "_owned", lit(1), F.sum, keys=keys, order=["_position"]
        ).fillna(0, "_owned")
    else:
        # An owner's positions are bounded by its group's item count, so each window partition fits in a task.
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
        positions = owned_positions.unionByName(sentinels).withColumn(
            "_owned", row_number - 1
        )

    return _lookup_items_by_position(
        _free_positions(positions, keys, count, rank), ranking.rows, group
    )


def _lookup_items_by_position(
    positions: DataFrame, ranking: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Look up the item at each position, dropping positions beyond the end of the ranking.

    Spark's size estimates ignore rows added by explode, so an inner join may broadcast all of `positions`.
    A left join can broadcast only the ranking, and a null-safe filter is not optimized into an inner join.
    """
    joined = positions.join(
        ranking.withColumn("_found", col("_position")), [*group, "_position"], "left"
    )
    return joined.filter("_found <=> _position").drop("_found", "_position")


def _prune_owned_positions(
    owned_positions: DataFrame, owned: DataFrame, keys: list[str], count: int
) -> DataFrame:
    """Drop positions beyond m + `count` for an owner of m items, as they cannot affect its top `count`."""
    max_positions = owned.groupBy(*keys).agg((F.count("*") + count).alias("_reach"))
    return (
        owned_positions.join(materialize(max_positions), keys)
        .filter("_position <= _reach")
        .drop("_reach")
    )


def _free_positions(
    positions: DataFrame, keys: list[str], count: int, rank: str
) -> DataFrame:
    """Return each owner's first `count` unowned positions, given owned `positions` with running count `_owned`.

    For example, with positions 1, 2 and 5 owned, two owned positions precede the first gap and three precede
    the next. Ranks 1 and 2 are therefore offset by 2 (to positions 3 and 4), and all later ranks by 3.
    """
    offsets = (
        positions.withColumn("_free", expr("_position - _owned"))
        .filter(f"_free < {count}")
        .groupBy(*keys, "_free")
        .agg(F.max("_owned").alias("_shift"))
    )
    last_rank = lead("_free", default=count).over(
        Window.partitionBy(*keys).orderBy("_free")
    )
    return (
        offsets.withColumn("_last_rank", last_rank)
        .selectExpr(
            *keys,
            "_shift",
            f"explode(sequence(int(_free) + 1, int(_last_rank))) AS {rank}",
        )
        .selectExpr(*keys, rank, f"bigint({rank} + _shift) AS _position")
    )
