"""Near-duplicate document clustering by weighted Jaccard similarity of word shingles.

1. Deduplicate identical texts, keeping one representative of each.
2. Bucket the representatives by the LSH bands of their BagMinHash signatures.
3. Within each bucket, select candidate pairs using one byte of each signature component. The connected
   components of these pairs form candidate clusters.
4. Shuffle each text once to its candidate cluster and verify matches by exact multiset overlap.

Steps 3 and 4 use `linking`, so buckets and candidate clusters have no size cap and pairs are never materialized.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline_outer,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from nextshelf.llm.bags import Bags
from nextshelf.llm.batches import (
    batch_udf,
    combine,
    sizes_to_offsets,
    to_binaries,
    to_struct,
)
from nextshelf.llm.expressions import null_to_empty
from nextshelf.llm.frames import broadcast_if_small
from nextshelf.llm.linking import link_within_groups
from nextshelf.sources.scratch import materialize


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents whose similarity is at least `threshold`.

    Pairs below the threshold never match. With the defaults, the false negative rate is 1 in 15,000 at the
    threshold and negligible at a similarity of 0.9. A task compares about `tile_docs` documents or `tile_words`
    words at a time, and up to twice as many in large groups.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    tile_docs: int = 1024
    tile_words: int = 250_000

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count (`shingles`), signature `sketch` and LSH band hashes (`bands`)."""
        bags = Bags.of(texts, self.shingle_words)
        signatures = bags.signatures(self.bands * self.rows_per_band)
        band_ids = np.arange(self.bands, dtype=np.uint64)
        band_hashes = reduce(
            combine, np.hsplit(signatures, self.rows_per_band), band_ids
        ).view(np.int64)
        return to_struct(
            shingles=bags.total,
            sketch=to_binaries(
                signatures.astype(np.uint8).ravel(),
                np.full(len(texts), signatures.shape[1]),
            ),
            bands=pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * self.bands, band_hashes.ravel()
            ),
        )

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles with their weights."""
        bags = Bags.of(texts, self.shingle_words)
        entries = to_struct(
            shingle=bags.shingle.view(np.int64), weight=bags.weight
        ).take(np.argsort(bags.text))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(bags.text)), entries
        )

    def plausible(self, sketches: pa.Array) -> np.ndarray:
        """Flag sketch pairs whose agreement is at most 4.5 standard deviations below that expected at the threshold."""
        size = self.bands * self.rows_per_band
        sketches = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
            -1, size
        )
        min_matches = size * self.threshold - 4.5 * math.sqrt(
            size * self.threshold * (1 - self.threshold)
        )
        blocks = (
            sketches[start : start + 32, None] for start in range(0, len(sketches), 32)
        )
        return np.concatenate(
            [(block == sketches).sum(2, np.uint16) >= min_matches for block in blocks]
        )

    def similar(self, texts: pa.Array) -> np.ndarray:
        """Flag text pairs whose exact similarity meets the threshold."""
        return Bags.of(texts, self.shingle_words).similarities() >= self.threshold


def find_duplicate_clusters(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per `doc_id` with its row count (`rows`) and the lowest id in its cluster (`class_id`).

    Matching ignores case and whitespace type. Texts shorter than a shingle match only equal texts; null, empty
    and blank texts are all equal. Rows that share an id count as one document, represented by the text with the
    lowest digest. Rows with a null id are excluded.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), null_to_empty("text").alias("text")
    )
    texts = texts.filter("node IS NOT NULL").withColumn("digest", _text_digest())
    signature = batch_udf(
        config.sign, "shingles long, sketch binary, bands array<long>"
    )(col("text"))
    hashed_docs = materialize(
        texts.select("node", "digest", signature.alias("signature"))
    )

    doc_digests = hashed_docs.groupBy(col("node").alias("doc_id"))
    doc_digests = materialize(
        doc_digests.agg(F.min("digest").alias("digest"), count("*").alias("rows"))
    )
    representatives = materialize(
        doc_digests.groupBy("digest").agg(F.min("doc_id").alias("node"))
    )
    signatures = hashed_docs.join(
        representatives, ["node", "digest"], "semi"
    ).dropDuplicates(["node", "digest"])
    signatures = materialize(signatures.select("node", "digest", "signature.*"))

    search = _DuplicateSearch(signatures, texts, config)
    components = search.verify(search.neighbourhoods())
    clusters = representatives.join(components, "node", "left").withColumn(
        "class_id", coalesce("component", "node")
    )
    return doc_digests.join(materialize(clusters), "digest").select(
        "doc_id", "class_id", "rows"
    )


def keep_one_per_class(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the lowest id per duplicate cluster and all rows with a null id."""
    duplicates = materialize(
        find_duplicate_clusters(docs, config).filter("doc_id <> class_id OR rows > 1")
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    repeated_docs = docs.join(
        broadcast_if_small(duplicates.filter("doc_id = class_id")), "doc_id", "semi"
    )
    deduped = (
        repeated_docs.groupBy("doc_id")
        .agg(min_by(struct("*"), _text_digest()).alias("row"))
        .select("row.*")
    )
    return docs.limit(0).unionByName(unique_docs).unionByName(deduped)


def _text_digest() -> Column:
    return unhex(sha2(null_to_empty("text"), 256))


@dataclass(frozen=True)
class _DuplicateSearch:
    """Candidate generation and exact verification of near-duplicates.

    `signatures` has one row per distinct text, with its lowest document id as `node`. `texts` holds all texts.
    """

    signatures: DataFrame
    texts: DataFrame
    matching: MatchConfig

    def neighbourhoods(self) -> DataFrame:
        """Return the connected components of the candidate pairs that share an LSH band."""
        load = lit(1 / self.matching.tile_docs).alias("load")
        buckets = self.signatures.select(explode("bands").alias("group"), "node", load)
        sketches = self.signatures.selectExpr("node", "sketch AS value")
        return link_within_groups(
            buckets, sketches, self.matching.plausible, self._settled
        )

    def verify(self, candidate_clusters: DataFrame) -> DataFrame:
        """Return the connected components of the pairs that meet the threshold within each candidate cluster."""
        load = greatest(
            col("shingles") / self.matching.tile_words, lit(1 / self.matching.tile_docs)
        )
        texts = materialize(
            self._with_texts(candidate_clusters.select("node", "component"))
        )
        members = texts.select(
            col("component").alias("group"), "node", load.alias("load")
        )
        values = texts.selectExpr("node", "text AS value")
        return link_within_groups(members, values, self.matching.similar, self._settled)

    def _settled(self, nodes: DataFrame) -> DataFrame:
        """Return nodes whose fraction of weight shared with all other components combined is below the threshold.

        This separates pages that have only boilerplate in common, at the cost of one aggregation by shingle.
        """
        bag = batch_udf(
            self.matching.weigh, "array<struct<shingle: long, weight: long>>"
        )(col("text"))
        entries = materialize(
            self._with_texts(materialize(nodes)).select(
                "node", "component", inline_outer(bag)
            )
        )
        shingle_flags = entries.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("shared")
        )
        entries = entries.join(
            materialize(shingle_flags.filter("shared")), "shingle", "left"
        )
        overlap = F.sum(when(col("shared"), col("weight")).otherwise(0)) / F.sum(
            "weight"
        )
        return (
            entries.groupBy("node")
            .agg(overlap.alias("share"))
            .filter(col("share") < self.matching.threshold)
        )

    def _with_texts(self, materialized_nodes: DataFrame) -> DataFrame:
        lookup = self.signatures.select("node", "digest", "shingles").join(
            broadcast_if_small(materialized_nodes), "node"
        )
        return (
            self.texts.join(broadcast_if_small(materialize(lookup)), ["node", "digest"])
            .drop("digest")
            .distinct()
        )
