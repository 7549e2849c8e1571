"""Similarity search over owners' item sets, using MinHash LSH followed by exact verification.

There are no false positives. A pair exactly at the threshold is missed with probability `MISS_RATE`, and more
similar pairs far less often. The hashes are seeded, so results are deterministic.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from nextshelf.operators.partitions import repartition_by_keys
from nextshelf.sources.scratch import materialize

MISS_RATE = 0.01
HASHES_PER_BAND = 5

# Maximum number of members of one bucket that a task compares pairwise.
MAX_BUCKET = 256


def find_similar_owners(
    owner_items: DataFrame,
    threshold: float,
    min_items: int = 1,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Return owners `a` < `b` with at least `min_items` items each and Jaccard `similarity` >= `threshold`.

    `owner_items` has two long columns, owner and item, with no duplicates; the items must come from a
    catalogue that fits in one row. `shared` is the intersection size. Owners with identical items are
    deduplicated into one set before the search.

    Each increment of `hashes_per_band` reduces collisions between unrelated sets about tenfold, at the cost of
    more bands to maintain the miss rate. A good value is the number of digits in the owner count.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    exact_threshold = Fraction(str(threshold))
    owner_sets = materialize(
        owner_items.toDF("owner", "item")
        .groupBy("owner")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(size("items") >= min_items)
    )
    sets = materialize(
        owner_sets.groupBy("items").agg(
            F.min("owner").alias("set"), count("*").alias("owners")
        )
    )
    self_pairs = sets.filter("owners > 1").selectExpr("set", "set AS other_set")
    matches = _verify_candidates(
        _generate_candidate_pairs(sets, exact_threshold, hashes_per_band).unionByName(
            self_pairs
        ),
        sets,
        exact_threshold,
    )

    owners = owner_sets.join(sets, "items").select("set", "owner")
    return (
        repartition_by_keys(matches.join(owners, "set"), "owner")
        .join(owners.toDF("other_set", "other"), "other_set")
        .filter("set <> other_set OR owner < other")
        .selectExpr(
            "least(owner, other) AS a",
            "greatest(owner, other) AS b",
            "shared",
            "similarity",
        )
    )


def _meets_threshold(part: Column, total: Column, threshold: Fraction) -> Column:
    """Check `part / total >= threshold` using integer arithmetic."""
    return (
        part.cast("long") * threshold.denominator
        >= total.cast("long") * threshold.numerator
    )


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate `pairs` whose exact Jaccard `similarity` is at least `threshold`."""
    intersection_size = col("shared")
    union_size = size("items") + size("other_items") - intersection_size
    return (
        pairs.join(sets.select("set", "items"), "set")
        .join(sets.selectExpr("set AS other_set", "items AS other_items"), "other_set")
        .withColumn(
            "shared", size(array_intersect("items", "other_items")).cast("long")
        )
        .filter(_meets_threshold(intersection_size, union_size, threshold))
        .select(
            "set",
            "other_set",
            "shared",
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, hashes_per_band: int
) -> DataFrame:
    """Return pairs of sets that share an LSH bucket and whose size ratio is at least `threshold`."""
    banded = materialize(_band_buckets(sets, float(threshold), hashes_per_band))
    members = materialize(_drop_singleton_buckets(banded))
    oversized = members.filter(col("members") > MAX_BUCKET)
    if not oversized.isEmpty():
        split = oversized.join(_prefix_filter_items(sets, threshold), "set")
        split = _drop_singleton_buckets(
            split.select("set", "size", xxhash64("bucket", "item").alias("bucket"))
        )
        members = materialize(
            members.filter(col("members") <= MAX_BUCKET).unionByName(split)
        )

    # Shard buckets that are still oversized, giving each pair of shards its own join key.
    num_shards = F.ceil(col("members") / MAX_BUCKET)
    shard = pmod(xxhash64("set"), num_shards).alias("shard")
    other_shard = explode(sequence(lit(0), num_shards - 1)).alias("other_shard")
    left = members.select("bucket", shard, other_shard, "set", "size")
    right = left.toDF("bucket", "other_shard", "shard", "other_set", "other_size")
    return (
        left.join(right, ["bucket", "shard", "other_shard"])
        .filter("set < other_set")
        .filter(
            _meets_threshold(
                least("size", "other_size"), greatest("size", "other_size"), threshold
            )
        )
        .select("set", "other_set")
        .distinct()
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop buckets with only one member and add the bucket size as `members`."""
    sizes = members.groupBy("bucket").agg(count("*").alias("members"))
    return members.join(materialize(sizes.filter("members > 1")), "bucket")


def _prefix_filter_items(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: enough of its rarest items that any pair meeting `threshold` shares one.

    Popular items make unrelated sets collide in one bucket. Splitting the bucket by prefix item separates
    them without losing any qualifying pair.
    """
    set_items = sets.select("set", explode("items").alias("item"))
    prefix_length = f"(bigint(size(ranked)) * {threshold.denominator - threshold.numerator}) div {threshold.denominator} + 1"
    return (
        set_items.join(
            materialize(set_items.groupBy("item").agg(count("*").alias("holders"))),
            "item",
        )
        .groupBy("set")
        .agg(expr("sort_array(collect_list(struct(holders, item))) AS ranked"))
        .selectExpr(
            "set", f"explode(slice(ranked.item, 1, int({prefix_length}))) AS item"
        )
    )


def _band_buckets(sets: DataFrame, threshold: float, hashes_per_band: int) -> DataFrame:
    """Assign one `bucket` per set and band. Per-band collision probability is `similarity ** hashes_per_band`."""
    num_bands = ceil(log(MISS_RATE) / log(1 - threshold**hashes_per_band))
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, hashes_per_band), dtype=np.uint64
        )
        | 1
    )
    hashed = sets.selectExpr(
        "set", "transform(items, item -> xxhash64(item)) AS hashes"
    )
    return hashed.mapInArrow(
        partial(_min_hashes, multipliers=multipliers), "set long, size int, bucket long"
    )


def _min_hashes(
    batches: Iterator[pa.RecordBatch], multipliers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each band's bucket as the sum of its MinHashes. Each odd multiplier permutes the 64-bit hashes."""
    for batch in batches:
        hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
        sizes = batch["hashes"].value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        for band in multipliers:
            bucket = sum(
                np.minimum.reduceat(hashes * multiplier, starts) for multiplier in band
            )
            yield pa.record_batch(
                {"set": batch["set"], "size": sizes, "bucket": bucket.view(np.int64)}
            )
