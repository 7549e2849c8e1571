"""An n-gram language model that stores its counts in log-frequency Bloom filters.

Text is tokenized into words, with A-Z lowercased, followed by an end token that also serves as the start token.
N-grams are keyed by hash. Each task pre-aggregates its counts and range-partitions them by hash into shards, with
one filter per shard. No n-grams are pruned, so the number of shards grows with the corpus.

Models within a size threshold are broadcast, so scoring needs no shuffle. Larger models use a distributed lookup:
blocks of encoded texts request their distinct n-grams from the shards. Both strategies produce the same scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
)

from nextshelf.llm.batches import (
    batch_udf,
    parent_indices,
    run_starts,
    iter_run_bounds,
    iter_slices,
    to_binaries,
    to_struct,
)
from nextshelf.llm.bloom import LogFrequencyFilter, levels_to_counts
from nextshelf.llm.expressions import null_to_empty
from nextshelf.llm.frames import unique_column_name, with_struct_fields
from nextshelf.llm.ngrams import Sharding, Tokens, encode_varints, decode_varints
from nextshelf.operators.partitions import repartition_by_keys
from nextshelf.session import SHUFFLE_CLEANUP_CONF, tuned
from nextshelf.sources.scratch import materialize

_SCORES_SCHEMA = (
    "struct<n_tokens: long, n_known: long, base_score: double, score: double>"
)

# Scoring uses roughly 40x the input text size in memory, in addition to the model.
_SCORE_SLICE_BYTES = 1 << 20

# The Bloom filter level of each n-gram, and the exact counts of the unigrams.
_LookupResult = tuple[np.ndarray, np.ndarray]


class ModelStats(NamedTuple):
    """The model's n-gram order, number of shards, and total and distinct training token counts."""

    order: int
    shards: int
    tokens: int
    distinct: int


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model backed by a materialized table of shards totaling `size` bytes."""

    table: DataFrame
    size: int
    statistics: ModelStats

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 2, text_per_shard: int = 16 << 20
    ) -> "LanguageModel":
        """Count all n-grams up to `order` in `text`. Nulls are treated as empty, and rows are not deduplicated."""
        text_bytes = (
            docs.agg(F.sum(octet_length(null_to_empty("text")) + 1)).first()[0] or 0
        )
        sharding = Sharding(2 * (text_bytes // text_per_shard + 1))
        count_ngrams = partial(_count_ngrams, order, sharding)
        ngram_counts = docs.select("text").mapInArrow(
            count_ngrams, "shard long, keys binary, counts binary"
        )
        ngram_counts = repartition_by_keys(ngram_counts, "shard").groupBy("shard")

        def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _build_shard(sharding, batches)

        schema = "shard long, bits binary, words binary, counts binary, tokens long"
        table = _materialize_and_free_shuffles(
            ngram_counts.applyInArrow(build_shard, schema)
        )
        agg_exprs = (
            "sum(length(bits) + length(words) + length(counts))",
            "sum(tokens)",
            "sum(length(words) div 8)",
        )
        size_bytes, num_tokens, vocab_size = (
            value or 0 for value in table.selectExpr(*agg_exprs).first()
        )
        return cls(
            table,
            size_bytes,
            ModelStats(order, sharding.shards, num_tokens, vocab_size),
        )

    def score(self, docs: DataFrame, max_broadcast_bytes: int = 192 << 20) -> DataFrame:
        """Add `score` (the log10 probability of the full text), `n_tokens`, `n_known` and `base_score` columns.

        `n_known` counts the tokens seen in training. `base_score` is the log10 probability under exact unigram
        counts with add-0.5 smoothing, a baseline for measuring the gain from the filter and the context. Null or
        empty text is scored as a single end token. A model trained on no text scores every text as 0. Duplicate
        rows are preserved.
        """
        if self.size > max_broadcast_bytes:
            return self._score_by_shuffle(docs)
        statistics = self.statistics
        sc = docs.sparkSession.sparkContext
        shards = {
            row.shard: sc.broadcast(_Shard(row.bits, row.words, row.counts))
            for row in self.table.toLocalIterator()
        }

        def look_up(keys: np.ndarray) -> _LookupResult:
            keys_by_shard = Sharding(statistics.shards).deal(keys)
            results = [
                (shards[i].value if i in shards else _EMPTY_SHARD).look_up(shard_keys)
                for i, shard_keys in keys_by_shard
            ]
            return tuple(map(np.concatenate, zip(*results)))

        score_udf = batch_udf(
            lambda texts: _score_texts(Tokens.of(texts), statistics, look_up),
            _SCORES_SCHEMA,
            _SCORE_SLICE_BYTES,
        )
        return with_struct_fields(docs, score_udf(col("text")))

    def _score_by_shuffle(self, docs: DataFrame) -> DataFrame:
        """Score by distributed lookup, joining on the text digest so text is only shuffled if the caller selects it."""
        statistics = self.statistics
        digest = unhex(sha2(null_to_empty("text"), 256))
        blocks = docs.select(digest.alias("digest"), "text").mapInArrow(
            _encode_texts, f"{Tokens.COLUMNS}, texts array<binary>"
        )
        blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))

        requests = blocks.mapInArrow(
            partial(_build_lookup_requests, statistics),
            "shard long, keys binary, block long",
        )
        # A shard row has a null `block`, so it sorts first and its requests can be streamed against it.
        shards_and_requests = repartition_by_keys(
            self.table.unionByName(requests, allowMissingColumns=True), "shard"
        )
        responses = shards_and_requests.sortWithinPartitions(
            "shard", "block"
        ).mapInArrow(
            partial(_serve_lookup_requests, Sharding(statistics.shards)),
            "block long, shard long, levels binary, counts binary",
        )

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            (row,), responses = block.to_pylist(), responses.sort_by("shard")
            result = _concat_binaries(responses["levels"], np.uint8), decode_varints(
                _concat_binaries(responses["counts"], np.uint8)
            )
            return pa.table(
                {
                    "digest": row["texts"],
                    "scores": _score_texts(
                        Tokens.load(row), statistics, lambda _: result
                    ),
                }
            )

        scored = blocks.groupBy("block").cogroup(
            _materialize_and_free_shuffles(responses).groupBy("block")
        )
        scored = scored.applyInArrow(
            score_block, f"digest binary, scores {_SCORES_SCHEMA}"
        ).dropDuplicates(["digest"])
        join_key = unique_column_name(docs, "digest")
        scores_col = unique_column_name(docs, "scores")
        docs = docs.withColumn(join_key, digest).join(
            _materialize_and_free_shuffles(scored).toDF(join_key, scores_col),
            join_key,
            "left",
        )
        return with_struct_fields(docs, col(scores_col)).drop(join_key, scores_col)


class _Shard(NamedTuple):
    """A shard's Bloom filter `bits` and, for unigram shards, its sorted keys (`words`) and exact `counts`."""

    bits: bytes
    words: bytes
    counts: bytes

    def look_up(self, keys: np.ndarray) -> _LookupResult:
        """Return filter levels and exact unigram counts for keys partitioned by `Sharding.deal`."""
        exact_counts = np.zeros(
            len(keys) if keys.dtype == Sharding.TOKEN_KEY else 0, np.int64
        )
        if self.words:
            unigram_keys = np.frombuffer(self.words, np.uint64)
            counts = np.frombuffer(
                self.counts, f"<u{len(self.counts) // len(unigram_keys)}"
            )
            idx = unigram_keys.searchsorted(keys) % len(unigram_keys)
            exact_counts[:] = counts[idx] * (unigram_keys[idx] == keys)
        return (
            LogFrequencyFilter(self.bits).levels(keys.astype(np.uint64)),
            exact_counts,
        )


_EMPTY_SHARD = _Shard(bytes(1), b"", b"")


def _materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` and clean up its corpus-sized shuffle files to free disk space for the next step."""
    with tuned(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def _score_texts(
    tokens: Tokens,
    statistics: ModelStats,
    look_up: Callable[[np.ndarray], _LookupResult],
) -> pa.Array:
    """Score tokenized texts, calling `look_up` with their distinct n-gram keys in ascending order."""
    ngrams, is_complete = tokens.ngrams(statistics.order)
    keys, inverse = np.unique(ngrams, return_inverse=True)
    (levels, exact_counts), inverse = look_up(keys), inverse.reshape(ngrams.shape)
    exact_counts = exact_counts[inverse[0]]
    counts = levels_to_counts(levels)[inverse]

    smoothed_total = statistics.tokens + 0.5 * (statistics.distinct + 1)
    probability = np.minimum((counts[0] + 0.5) / smoothed_total, 1)
    for n in range(1, statistics.order):
        context_counts = np.roll(counts[n - 1], 1) * is_complete[n]
        # An n-gram cannot be more frequent than its prefix or suffix, which rules out some false positives.
        counts[n] = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
        # Witten-Bell interpolation, estimating the number of distinct successors per context with Heaps' law.
        num_successors = 8 * (context_counts + 1) ** 0.75
        probability = (counts[n] + num_successors * probability) / (
            context_counts + num_successors
        )

    sum_per_text = partial(np.bincount, parent_indices(tokens.sizes))
    return to_struct(
        n_tokens=tokens.sizes,
        n_known=sum_per_text(exact_counts > 0).astype(np.int64),
        base_score=sum_per_text(np.log10((exact_counts + 0.5) / smoothed_total)),
        score=sum_per_text(np.log10(probability)),
    )


def _count_ngrams(
    order: int, sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            ngrams, is_complete = Tokens.of(texts).ngrams(order)
            keys, counts = np.unique(ngrams[is_complete], return_counts=True)
            sharded_keys, sizes = sharding.parcels(keys)
            yield sharded_keys.append_column("counts", encode_varints(counts, sizes))


def _build_shard(
    sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        key_type = sharding.key_type(batch["shard"][0].as_py())
        keys = np.concatenate([keys, _concat_binaries(batch["keys"], key_type)])
        counts = np.concatenate(
            [counts, decode_varints(_concat_binaries(batch["counts"], np.uint8))]
        )
        sort_idx = np.argsort(keys)
        starts = run_starts(keys[sort_idx])
        keys = keys[sort_idx[starts]]
        counts = np.add.reduceat(counts[sort_idx], starts)
    unigram_slice = slice(None if key_type == Sharding.TOKEN_KEY else 0)
    return pa.record_batch(
        {
            "shard": batch["shard"][:1],
            "bits": [LogFrequencyFilter.of(keys, counts).bits],
            "words": [keys[unigram_slice].tobytes()],
            "counts": [
                counts[unigram_slice].astype(np.min_scalar_type(counts.max())).tobytes()
            ],
            "tokens": [counts[unigram_slice].sum()],
        }
    )


def _encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice of texts, containing its encoded tokens and, in `texts`, the text digests."""
    for batch in batches:
        digests = batch["digest"]
        for texts in iter_slices(batch["text"]):
            slice_digests = digests[: len(texts)]
            digests = digests[len(texts) :]
            yield pa.RecordBatch.from_pylist(
                [Tokens.of(texts).stored() | {"texts": slice_digests.to_pylist()}]
            )


def _build_lookup_requests(
    statistics: ModelStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        keys = np.sort(Tokens.load(row).ngrams(statistics.order)[0], axis=None)
        requests, _ = Sharding(statistics.shards).parcels(keys[run_starts(keys)])
        yield requests.append_column("block", pa.repeat(row["block"], len(requests)))


def _serve_lookup_requests(
    sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serve the requests that follow each shard row, holding only one shard and one request batch in memory."""
    shard_cache = {}
    for rows in (
        batch[start:stop]
        for batch in batches
        for start, stop in iter_run_bounds(batch["shard"].to_numpy())
    ):
        shard_id = rows["shard"][0].as_py()
        if rows["bits"][0].is_valid:
            shard_cache, rows = {
                shard_id: _Shard(*(rows[name][0].as_py() for name in _Shard._fields))
            }, rows[1:]
        keys = _concat_binaries(rows["keys"], sharding.key_type(shard_id))
        results = map(
            shard_cache.get(shard_id, _EMPTY_SHARD).look_up,
            np.array_split(keys, len(keys) // 65536 + 1),
        )
        levels, exact_counts = map(np.concatenate, zip(*results))
        sizes = pc.binary_length(rows["keys"]).to_numpy() // keys.itemsize
        responses = rows.select(["block", "shard"]).append_column(
            "levels", to_binaries(levels, sizes)
        )
        yield responses.append_column(
            "counts",
            encode_varints(exact_counts, sizes * (keys.dtype == Sharding.TOKEN_KEY)),
        )


def _concat_binaries(binaries: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(binaries.to_pylist()), dtype)
