"""Find lookalike customers: shops across all areas that buy nearly the same set of products."""

from pyspark.sql import DataFrame, SparkSession

from nextshelf.operators.lookalikes import HASHES_PER_BAND, find_similar_owners
from nextshelf.plans.refresh.prepare import PAIR_KEYS, prepare
from nextshelf.sources.reader import read_sales


def approx_similar_customers(
    spark: SparkSession,
    source: str,
    min_similarity: float = 0.6,
    min_products: int = 10,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Find similar customers across all areas to use as peers for suggestions.

    Two accounts match if each bought at least `min_products` products and the Jaccard similarity of their
    product sets is at least `min_similarity`. The false negative rate is 1% at the threshold and much lower
    for more similar pairs. Increase `hashes_per_band` by one for every tenfold increase in accounts above
    100,000 to keep the search fast at the same false negative rate.

    Returns one row per pair found, lower id first, with the exact shared product count and similarity.
    """
    customer_products = prepare(read_sales(spark, source)).select(*PAIR_KEYS)
    pairs = find_similar_owners(
        customer_products, min_similarity, min_products, hashes_per_band
    )
    return pairs.toDF("customer_a", "customer_b", "shared_products", "similarity")
