"""Suggestions based on shops in the same segment, falling back to area and then national popularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from nextshelf.functions.text import normalize_text
from nextshelf.operators.ranking import SortOrder
from nextshelf.operators.unowned import top_unowned_items
from nextshelf.plans.refresh.prepare import filter_accounts_with_area, stage_pairs
from nextshelf.plans.refresh.process import LIST_LENGTH, build_suggestion_lists
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize

PEER_LEVELS = ("segment", "area", "national")

# Sentinel for accounts that fall back to the area ranking. Real segment names are never empty.
_NO_SEGMENT = ""


def assign_peer_segments(
    staging: DataFrame, accounts: DataFrame, min_peers: int
) -> DataFrame:
    """Return each account's area and `segment`. A segment requires `min_peers` purchasing accounts in the area."""
    members = filter_accounts_with_area(accounts).select(
        "customer_id", "area_id", normalize_text("segment").alias("segment")
    )
    segment_eligibility = materialize(
        members.join(staging.select("customer_id").distinct(), "customer_id")
        .groupBy("area_id", "segment")
        .agg((F.count("*") >= min_peers).alias("usable"))
    )
    segment = (
        when(col("usable"), col("segment")).otherwise(_NO_SEGMENT).alias("segment")
    )
    members = members.join(segment_eligibility, ["area_id", "segment"], "left")
    return members.select("customer_id", "area_id", segment)


def segment_lists(
    staging: DataFrame,
    accounts: DataFrame,
    min_peers: int = 5,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Build each account's list from its segment ranking within the area, then the area and national rankings.

    An account's purchases all appear in its own group's ranking, so accounts in a group share the same fallback
    products. These are appended to the group's ranking once, and all lists are built in a single pass.
    """
    members = materialize(assign_peer_segments(staging, accounts, min_peers))
    purchases = staging.join(members.drop("area_id"), "customer_id")
    segment_counts = materialize(
        purchases.groupBy("area_id", "segment", "product_id").count()
    )

    def count_buyers(level: str, *group_cols: str) -> DataFrame:
        buyer_counts = segment_counts.groupBy(*group_cols, "product_id").agg(
            F.sum("count").alias("buyers")
        )
        return buyer_counts.withColumn("level", lit(PEER_LEVELS.index(level)))

    areas = members.select("area_id")
    area_candidates = materialize(
        _backfill_ranking(
            areas,
            count_buyers("area", "area_id"),
            count_buyers("national"),
            list_length,
        )
    )
    segment_ranking = count_buyers("segment", "area_id", "segment").filter(
        col("segment") != _NO_SEGMENT
    )
    segment_candidates = _backfill_ranking(
        segment_ranking.select("area_id", "segment"),
        segment_ranking,
        area_candidates,
        list_length,
    )
    candidates = segment_candidates.unionByName(
        area_candidates.withColumn("segment", lit(_NO_SEGMENT))
    )

    lists = build_suggestion_lists(
        members,
        purchases,
        candidates,
        ["area_id", "segment"],
        _peer_ranking_order(),
        list_length,
    )
    peer_level = lit(list(PEER_LEVELS))[col("level")].alias("peer_level")
    return lists.select(
        "customer_id", "suggest_rank", "product_id", peer_level, "buyers"
    )


def suggest_by_segment(
    spark: SparkSession, source: str, min_peers: int = 5
) -> DataFrame:
    """Suggest products popular in the same segment and area, falling back to area and national popularity.

    Segment matching ignores case and surrounding spaces. Segments with fewer than `min_peers` purchasing
    accounts in the area are skipped because the sample is too small.

    Returns one row per customer and rank, with the product, its source peer level and its buyer count at that level.
    """
    sales = read_sales(spark, source)
    return segment_lists(stage_pairs(sales), sales.accounts, min_peers)


def _peer_ranking_order() -> SortOrder:
    return ["level", desc("buyers"), "product_id"]


def _backfill_ranking(
    groups: DataFrame, ranking: DataFrame, fallback_ranking: DataFrame, count: int
) -> DataFrame:
    """Extend each group's `ranking` with the top `count` other products from its parent's `fallback_ranking`."""
    fallback_products = top_unowned_items(
        groups.distinct(),
        ranking,
        fallback_ranking,
        owner=groups.columns,
        group=groups.columns[:-1],
        item="product_id",
        order=_peer_ranking_order(),
        count=count,
        rank="filler_no",
    )
    return ranking.unionByName(fallback_products.drop("filler_no"))
