"""Backtest suggestions generated at a past date against subsequent purchases."""

from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, element_at, expr, least, lit

from nextshelf.functions.dates import DateLike
from nextshelf.plans.refresh.prepare import PAIR_KEYS, split_staging_at_cutoff
from nextshelf.plans.refresh.process import LIST_LENGTH, suggest
from nextshelf.sources.reader import read_sales


def compute_ranking_metrics(suggestions: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute hits, hit rate, precision, recall and NDCG at 10 per area, over accounts with `targets`."""
    account_stats = (
        targets.join(suggestions.select(*PAIR_KEYS, "suggest_rank"), PAIR_KEYS, "left")
        .groupBy("area_id", "customer_id")
        .agg(
            count("*").alias("targets"),
            count("suggest_rank").alias("hits"),
            expr("coalesce(sum(1 / log2(suggest_rank + 1)), 0) AS gain"),
        )
    )
    ideal_dcg_values = list(
        accumulate(1 / log2(rank + 1) for rank in range(1, LIST_LENGTH + 1))
    )
    ideal_dcg = element_at(
        lit(ideal_dcg_values), least("targets", lit(LIST_LENGTH)).cast("int")
    )
    hits = col("hits")
    return account_stats.groupBy("area_id").agg(
        count("*").alias("customers"),
        F.sum(hits).alias("hits"),
        avg((hits > 0).cast("int")).alias("hit_rate"),
        avg(hits / LIST_LENGTH).alias("precision_at_10"),
        avg(hits / col("targets")).alias("recall_at_10"),
        avg(col("gain") / ideal_dcg).alias("ndcg_at_10"),
    )


def suggest_backtest(
    spark: SparkSession, source: str, cutoff: DateLike = "2024-10-01"
) -> DataFrame:
    """Evaluate the suggestions as of `cutoff` against first-time purchases made on or after that date.

    Orders without a timestamp are ignored. Accounts with a first-time purchase count even if they had no list.

    Returns one row per area with the account count, total hits, and mean hit rate, precision, recall and NDCG.
    """
    sales = read_sales(spark, source)
    split = split_staging_at_cutoff(sales, cutoff)
    return compute_ranking_metrics(
        suggest(split.before, sales.accounts), split.first_bought_since
    )
