"""Resolve chains of references, such as parent or successor links, to their roots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from nextshelf.sources.scratch import materialize


def resolve_roots(
    df: DataFrame, key_col: str, parent_col: str, root_col: str
) -> DataFrame:
    """Map each unique `key_col` to `root_col`: the first row on its path whose `parent_col` is null or dangling.

    A row whose path enters a cycle is its own root. Pointer jumping doubles the distance covered per iteration,
    so a chain of n rows takes about log2(n) iterations. While acyclic paths remain unresolved, each iteration
    resolves at least one, so an iteration without progress means that only cyclic paths remain.
    """
    edges = df.select(col(key_col).alias("node"), col(parent_col).alias("pointer"))
    paths = edges.join(df.select(col(key_col).alias("pointer")), "pointer", "semi")
    paths = materialize(paths.selectExpr("node", "pointer", "false AS finished"))
    previous_count = None
    while (unresolved_count := paths.filter("NOT finished").count()) not in (
        0,
        previous_count,
    ):
        next_hops = paths.selectExpr(
            "node AS pointer", "pointer AS beyond", "finished AS ends_there"
        )
        updated_paths = (
            paths.filter("NOT finished")
            .join(next_hops, "pointer", "left")
            .selectExpr(
                "node",
                "coalesce(beyond, pointer) AS pointer",
                "ends_there IS NOT FALSE AS finished",
            )
        )
        paths = materialize(paths.filter("finished").unionByName(updated_paths))
        previous_count = unresolved_count
    roots = paths.filter("finished").select(col("node").alias(key_col), "pointer")
    return (
        df.select(key_col)
        .join(roots, key_col, "left")
        .select(key_col, coalesce("pointer", key_col).alias(root_col))
    )
