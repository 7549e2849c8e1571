"""Compact encodings for storing and shuffling texts and their n-grams."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextshelf.llm.batches import (
    combine,
    hash_strings,
    sizes_to_offsets,
    local_indices,
    run_starts,
    iter_run_bounds,
    split_words,
    to_binaries,
)

_END_TOKEN = np.uint64(0)

# The top bit of a key is set for higher-order n-grams (n > 1).
_HIGHER_ORDER_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of concatenated texts: `codes` index into `keys`; `sizes` counts tokens per text."""

    COLUMNS: ClassVar = "keys binary, codes binary, sizes binary"

    keys: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Lowercase ASCII letters, split each text into words and append an end-of-text token."""
        words = split_words(pc.ascii_lower(texts))
        keys = combine(np.append(hash_strings(words.distinct), _END_TOKEN), 1) >> 1
        return cls(
            keys,
            np.insert(words.codes, np.cumsum(words.sizes), len(keys) - 1),
            words.sizes + 1,
        )

    def stored(self) -> dict[str, bytes]:
        """Serialize to a row with the `COLUMNS` schema. Codes are byte-shuffled so their high bytes compress well."""
        codes = pa.compress(
            self.codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
            "zstd",
            asbytes=True,
        )
        return {
            "keys": self.keys.tobytes(),
            "codes": codes,
            "sizes": self.sizes.astype("<i8").tobytes(),
        }

    @classmethod
    def load(cls, row: Mapping[str, bytes]) -> "Tokens":
        """Deserialize a row produced by `stored`."""
        sizes = np.frombuffer(row["sizes"], "<i8")
        codes = np.frombuffer(
            pa.decompress(row["codes"], 4 * sizes.sum(), "zstd"), np.uint8
        )
        return cls(
            np.frombuffer(row["keys"], np.uint64),
            codes.reshape(4, -1).T.flatten().view("<u4"),
            sizes,
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of the n-grams ending at each token, and a mask of those that lie within their text.

        Row n - 1 of each array corresponds to order n.
        """
        keys = [self.keys[self.codes]]
        while len(keys) < order:
            keys.append(combine(np.roll(keys[-1], 1), keys[0]) | _HIGHER_ORDER_BIT)
        return (
            np.stack(keys),
            local_indices(self.sizes) + 1 >= np.arange(order)[:, None],
        )


@dataclass(frozen=True)
class Sharding:
    """Range partitioning of keys into an even number of equal-width shards.

    The first half holds unigrams, which keep their full keys because their counts are exact. The second half
    holds higher-order n-grams, whose keys are truncated to 32 bits. With a few million keys per shard, the
    collision rate stays below a Bloom filter's false positive rate.
    """

    TOKEN_KEY: ClassVar = np.uint64
    LONGER_KEY: ClassVar = np.uint32

    shards: int

    def key_type(self, shard: int) -> type:
        """Return the dtype of a shard's keys."""
        return self.TOKEN_KEY if 2 * shard < self.shards else self.LONGER_KEY

    def deal(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Partition ascending `keys`, yielding each non-empty shard's id and its keys cast to the shard's dtype."""
        shard_ids = self._shard_of(keys)
        for start, stop in iter_run_bounds(shard_ids):
            shard = int(shard_ids[start])
            yield shard, keys[start:stop].astype(self.key_type(shard))

    def parcels(self, keys: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        """Partition like `deal` without per-shard overhead, returning (`shard`, `keys`) rows and their key counts."""
        shard_ids = self._shard_of(keys)
        num_unigrams = keys.searchsorted(_HIGHER_ORDER_BIT)
        starts = run_starts(shard_ids)
        sizes = np.diff(starts, append=len(keys))
        unigrams = keys[:num_unigrams].astype(self.TOKEN_KEY)
        ngrams = keys[num_unigrams:].astype(self.LONGER_KEY)
        parts = to_binaries(unigrams, sizes[starts < num_unigrams]), to_binaries(
            ngrams, sizes[starts >= num_unigrams]
        )
        return (
            pa.record_batch(
                {"shard": shard_ids[starts], "keys": pa.concat_arrays(parts)}
            ),
            sizes,
        )

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * self.shards >> 32).view(np.int64)


def encode_varints(counts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Varint-encode `counts` into binary values, the i-th of which holds `sizes[i]` counts.

    Each byte holds seven bits, least significant group first. Its top bit is set if it continues the previous
    byte's count. Most counts are small and take one byte.
    """
    lengths = np.maximum(1, (np.frexp(counts)[1] + 6) // 7)
    byte_index = local_indices(lengths)
    encoded = (counts.repeat(lengths) >> 7 * byte_index & 127) + 128 * (byte_index > 0)
    return to_binaries(
        encoded.astype(np.uint8),
        np.diff(sizes_to_offsets(lengths)[sizes_to_offsets(sizes)]),
    )


def decode_varints(encoded: np.ndarray) -> np.ndarray:
    """Decode counts from the concatenated bytes of any number of `encode_varints` values."""
    starts = np.flatnonzero(encoded < 128)
    byte_index = local_indices(np.diff(starts, append=len(encoded)))
    return np.add.reduceat((encoded & 127).astype(np.int64) << 7 * byte_index, starts)
