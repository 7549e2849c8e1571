"""Score products per area with a random walk on the bipartite customer-product graph."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from nextshelf.operators.partitions import repartition_by_keys
from nextshelf.operators.windows import number_rows
from nextshelf.plans.refresh.prepare import PAIR_KEYS, stage_pairs
from nextshelf.plans.refresh.process import count_purchasing_accounts
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize

# Number of areas batched into a row, one column (lane) each, so their walks share one pass over the purchases.
AREAS_PER_ROW = 64


def compute_random_walk_scores(
    staging: DataFrame, stop_chance: float, max_visits: int
) -> DataFrame:
    """Compute the exact probability that each area's random walk stops at each reachable product.

    The walk starts at one of the area's purchasing accounts and moves to one of its products. It then stops
    with probability `stop_chance`, or continues through any buyer of the product to one of that buyer's products.
    It always stops at visit `max_visits`. `sold_here` indicates whether the product was sold in the area.
    """
    areas = number_rows(count_purchasing_accounts(staging), [], ["area_id"], "number")
    num_lanes = max(1, min(areas.total, AREAS_PER_ROW))
    lane_cols = [f"lane_{lane}" for lane in range(num_lanes)]
    areas = areas.rows.selectExpr(
        "area_id",
        "purchasers",
        f"(number - 1) div {num_lanes} AS block",
        f"int((number - 1) % {num_lanes}) AS lane",
    )

    edges = _build_transition_edges(staging).persist()
    try:
        initial_probs = materialize(
            edges.groupBy("area_id", "product_id")
            .agg(F.sum("to_product").alias("starts"))
            .join(areas, "area_id")
            .selectExpr("block", "lane", "product_id", "starts / purchasers AS chance")
        )
        lane_aggs = (
            expr(f"sum(if(lane = {lane}, chance, 0)) AS {name}")
            for lane, name in enumerate(lane_cols)
        )
        visit_probs = [
            materialize(initial_probs.groupBy("block", "product_id").agg(*lane_aggs))
        ]
        while len(visit_probs) < max_visits:
            visit_probs.append(
                materialize(_propagate_probabilities(visit_probs[-1], edges, lane_cols))
            )
    finally:
        edges.unpersist()

    return (
        _sum_stop_probabilities(visit_probs, stop_chance, lane_cols)
        .join(initial_probs, ["block", "lane", "product_id"], "left")
        .join(areas, ["block", "lane"])
        .selectExpr("area_id", "product_id", "score", "chance IS NOT NULL AS sold_here")
    )


def area_product_walk(
    spark: SparkSession, source: str, stop_chance: float = 0.5, max_visits: int = 10
) -> DataFrame:
    """Score products for every area, so that areas with sparse data get candidates not yet sold there.

    The score is the probability that a random walk from the area's buyers, through shared products to buyers
    elsewhere, stops at the product. It is computed exactly, and each area's scores sum to 1.

    Returns one row per area and reachable product, with the score and whether it has been sold in the area.
    """
    return compute_random_walk_scores(
        stage_pairs(read_sales(spark, source)), stop_chance, max_visits
    )


def _build_transition_edges(staging: DataFrame) -> DataFrame:
    """Build customer-product edges with the transition probabilities `to_product` and `to_buyer`.

    The edges are partitioned by customer once to avoid reshuffling them in each iteration.
    """
    edges = repartition_by_keys(staging.select("area_id", *PAIR_KEYS), "customer_id")
    buyer_weights = edges.groupBy("customer_id").agg(
        (1 / count("*")).alias("to_product")
    )
    product_weights = staging.groupBy("product_id").agg(
        (1 / count("*")).alias("to_buyer")
    )
    return edges.join(buyer_weights, "customer_id").join(
        materialize(product_weights), "product_id"
    )


def _propagate_probabilities(
    product_probs: DataFrame, edges: DataFrame, lane_cols: list[str]
) -> DataFrame:
    """Propagate `product_probs` to buyers and back to products to get the next visit's probabilities."""

    def propagate(
        probs: DataFrame, src_col: str, dst_col: str, weight_col: str
    ) -> DataFrame:
        messages = edges.join(probs, src_col)
        messages = messages.selectExpr(
            "block",
            dst_col,
            *(f"{lane} * {weight_col} AS {lane}" for lane in lane_cols),
        )
        return (
            messages.groupBy("block", dst_col)
            .sum(*lane_cols)
            .toDF("block", dst_col, *lane_cols)
        )

    buyer_probs = propagate(product_probs, "product_id", "customer_id", "to_buyer")
    return propagate(buyer_probs, "customer_id", "product_id", "to_product")


def _sum_stop_probabilities(
    visit_probs: list[DataFrame], stop_chance: float, lane_cols: list[str]
) -> DataFrame:
    """Sum the stop probabilities over all visits into a `score` per block, lane and product."""

    def with_stop_weight(visit_number: int, probs: DataFrame) -> DataFrame:
        stop_prob = stop_chance if visit_number < len(visit_probs) else 1.0
        return probs.withColumn(
            "share", lit((1 - stop_chance) ** (visit_number - 1) * stop_prob)
        )

    weighted_sums = ", ".join(f"sum({lane} * share)" for lane in lane_cols)
    return (
        reduce(
            DataFrame.unionByName,
            (with_stop_weight(*visit) for visit in enumerate(visit_probs, start=1)),
        )
        .groupBy("block", "product_id")
        .agg(expr(f"array({weighted_sums}) AS scores"))
        .selectExpr("block", "product_id", "posexplode(scores) AS (lane, score)")
        .filter("score > 0")
    )
