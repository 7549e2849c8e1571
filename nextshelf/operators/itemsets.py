"""Level-wise mining of frequent itemsets of any size, adding one item per pass.

Itemsets are extended in ascending order of item frequency, and only with items that form a frequent pair with
every item already in the set. Rare items have few such partners, which limits the branching factor even for
very large baskets, and the most frequent item never starts an itemset.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    sort_array,
)

from nextshelf.operators.cooccurrence import count_cooccurrences
from nextshelf.sources.scratch import materialize


def frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return every sorted set of two or more `items` whose support count (`baskets`) is at least `min_count`.

    `basket_items` has two columns, basket and item, with no duplicates; it is read several times. Baskets are
    pruned to their frequent items, so basket size is bounded by the input row count divided by `min_count`.
    """
    basket_items = basket_items.toDF("basket", "item")
    pairs = materialize(count_cooccurrences(basket_items, min_count))
    partners = materialize(
        pairs.groupBy("item").agg(collect_list("partner").alias("partners"))
    )
    paired_items = pairs.select(explode(array("item", "partner")).alias("item"))
    baskets = (
        basket_items.join(paired_items, "item", "semi")
        .groupBy("basket")
        .agg(collect_list("item").alias("rest"))
    )

    def extend_prefixes(prefixes: DataFrame) -> DataFrame:
        """Extend each prefix by one item from `rest`, keeping only results that can be extended further."""
        return (
            prefixes.withColumn("item", explode("rest"))
            .join(partners, "item")
            .withColumn("rest", array_intersect("partners", "rest"))
            .filter("size(rest) > 0")
            .selectExpr("array_append(items, item) AS items", "rest", "copies")
        )

    levels = [pairs.selectExpr("array(item, partner) AS items", "together AS baskets")]
    # Each row represents `copies` baskets that contain the prefix `items` and the candidate extensions `rest`.
    prefixes = extend_prefixes(
        baskets.selectExpr("slice(rest, 1, 0) AS items", "rest", "1L AS copies")
    )
    itemset_size = 2
    # Apriori property: a set of n + 1 items can be frequent only if all n + 1 of its n-item subsets are.
    while levels[-1].count() > itemset_size:
        prefixes = extend_prefixes(prefixes.filter("size(rest) > 1")).join(
            levels[-1], "items", "semi"
        )
        prefixes = materialize(
            prefixes.groupBy("items", "rest").agg(F.sum("copies").alias("copies"))
        )
        level = materialize(
            prefixes.withColumn("item", explode("rest"))
            .groupBy(expr("array_append(items, item) AS items"))
            .agg(F.sum("copies").alias("baskets"))
            .filter(col("baskets") >= min_count)
        )
        levels.append(level)
        itemset_size += 1
    return reduce(DataFrame.unionByName, levels).withColumn(
        "items", sort_array("items")
    )
