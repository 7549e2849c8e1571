"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Chunks that fill a whole sequence skip the search. The rest are distributed round-robin by length into shards of
bounded size, so every shard has the length distribution of the corpus. An island-model genetic algorithm
bin-packs each shard, migrating each island's best packing to the next island after every epoch. The search
shuffles only lengths, never tokens.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from nextshelf.llm.batches import (
    batch_udf,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    to_binaries,
    to_struct,
)
from nextshelf.llm.bpe import Vocabulary
from nextshelf.llm.frames import unique_column_name, with_struct_fields
from nextshelf.llm.genetic import Island
from nextshelf.operators.partitions import repartition_by_keys
from nextshelf.sources.scratch import materialize

_PACKINGS_SCHEMA = (
    "shard long, island int, keys binary, lengths binary, packing binary, bins long"
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Each island generates `children` packings per epoch and retains `population`."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 2
    children: int = 30
    seed: int = 0


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and split into chunks of `capacity` tokens; only the first may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`.
    A null or empty text yields one chunk containing only `end_id`. Each row is treated as a separate document,
    regardless of its id.
    """

    def chunk_texts(texts: pa.Array) -> pa.Array:
        ids, sizes = vocabulary.encode(texts)
        ids = np.insert(ids, np.cumsum(sizes), end_id)
        chunk_counts = sizes // capacity + 1
        chunk_idx = local_indices(chunk_counts)
        first_length = (sizes % capacity + 1)[parent_indices(chunk_counts)]
        length = np.where(chunk_idx == 0, first_length, capacity).astype(np.int64)
        start = first_length + chunk_idx * capacity - length
        fields = to_struct(
            piece=chunk_idx.astype(np.int32),
            start=start,
            length=length,
            ids=to_binaries(ids, length),
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(chunk_counts), fields)

    chunk_udf = batch_udf(
        chunk_texts, "array<struct<piece: int, start: long, length: long, ids: binary>>"
    )
    return docs.select("doc_id", inline_outer(chunk_udf(col("text"))))


def pack_sequences(
    chunks: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Bin-pack rows by `length` into as few sequences as the search finds, adding `sequence_id` and a gapless `offset`.

    No shard uses more sequences than best-fit decreasing would. Duplicate rows are all packed. Rows whose length
    is null, below 1 or above `capacity` get nulls in both columns. Which rows share a sequence depends on the
    input partitioning.
    """
    key_col = unique_column_name(chunks, "key")
    slot_col = unique_column_name(chunks, "place")
    chunks = materialize(
        chunks.sortWithinPartitions("length").withColumn(
            key_col, monotonically_increasing_id()
        )
    )
    short_chunks = chunks.filter(col("length").between(1, capacity - 1)).select(
        col(key_col).alias("key"), "length"
    )
    slots = (
        _run_genetic_search(short_chunks, capacity, config)
        .select("key", struct("sequence_id", "offset"))
        .toDF(key_col, slot_col)
    )
    full_chunk_slot = struct(
        col(key_col).alias("sequence_id"), lit(0).cast("long").alias("offset")
    )
    assigned_slot = when(col("length") == capacity, full_chunk_slot).otherwise(
        col(slot_col)
    )
    return with_struct_fields(chunks.join(slots, key_col, "left"), assigned_slot).drop(
        key_col, slot_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and the `offsets` where attention should reset."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )


def _run_genetic_search(
    chunks: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    """Assign chunks to sequences.

    `key` must increment in length order within each partition, so that modulo sharding spreads lengths evenly.
    """
    num_shards = max(1, -(-chunks.count() // config.shard_pieces))
    # The upper bits of a key are its partition id; hash them to give each partition its own starting shard.
    first_shard = pmod(xxhash64(shiftright("key", 33)), lit(num_shards))
    chunks = chunks.withColumn("shard", (col("key") + first_shard) % num_shards)
    state = chunks.withColumn(
        "island", explode(sequence(lit(0), lit(config.islands - 1)))
    )
    for epoch in range(config.epochs):
        epoch_fn = _make_epoch_fn(epoch, capacity, config)
        state = (
            repartition_by_keys(state, "shard", "island")
            .groupBy("shard", "island")
            .applyInArrow(epoch_fn, _PACKINGS_SCHEMA)
        )
    return state.groupBy("shard").applyInArrow(
        _assign_sequence_offsets, "key long, sequence_id long, offset long"
    )


def _make_epoch_fn(
    epoch: int, capacity: int, config: SearchConfig
) -> Callable[[pa.Table], pa.Table]:
    def run_epoch(rows: pa.Table) -> pa.Table:
        return _evolve_island(rows, epoch, capacity, config)

    return run_epoch


def _evolve_island(
    rows: pa.Table, epoch: int, capacity: int, config: SearchConfig
) -> pa.Table:
    """Evolve an island for one epoch, returning its survivors and one migrant for the next island.

    `rows` holds the island's chunks in the first epoch and its packings in later epochs.
    """
    shard = rows["shard"][0].as_py()
    island_id = rows["island"][0].as_py()
    rng = np.random.default_rng([config.seed, shard, island_id, epoch])
    # Sort the rows so that task retries produce the same packings.
    if epoch == 0:
        keys, lengths = (
            rows.sort_by("key")[name].to_numpy().astype(np.int64)
            for name in ("key", "length")
        )
        island = Island(lengths, capacity, rng)
        packings = island.founders(config.population)
    else:
        keys = _decode_int64_array(rows["keys"][0])
        lengths = _decode_int64_array(rows["lengths"][0])
        island = Island(lengths, capacity, rng)
        packings = [
            _decode_int64_array(packing)
            for packing in rows.sort_by("packing")["packing"]
        ]

    survivors = island.evolve(packings, config.population, config.children)
    packings = [*survivors, survivors[0]]
    return pa.table(
        {
            "shard": [shard] * len(packings),
            "island": pa.array(
                [island_id] * len(survivors) + [(island_id + 1) % config.islands],
                pa.int32(),
            ),
            "keys": [keys.tobytes()] * len(packings),
            "lengths": [lengths.tobytes()] * len(packings),
            "packing": [packing.tobytes() for packing in packings],
            "bins": [packing.max() + 1 for packing in packings],
        }
    )


def _assign_sequence_offsets(packings: pa.Table) -> pa.Table:
    """Assign sequence ids and offsets from a shard's best packing. A sequence's id is the key of its first chunk."""
    ranked = packings.sort_by([("bins", "ascending"), ("packing", "ascending")])
    keys, lengths, packing = (
        _decode_int64_array(ranked[name][0]) for name in ("keys", "lengths", "packing")
    )
    order = np.argsort(packing, kind="stable")
    keys = keys[order]
    starts = sizes_to_offsets(lengths[order])[:-1]
    first_chunk_idx = sizes_to_offsets(np.bincount(packing))[packing[order]]
    return pa.table(
        {
            "key": keys,
            "sequence_id": keys[first_chunk_idx],
            "offset": starts - starts[first_chunk_idx],
        }
    )


def _decode_int64_array(binary: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(binary.as_py(), np.int64)
