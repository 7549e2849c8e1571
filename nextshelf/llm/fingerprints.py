"""Compact MinHash fingerprints for estimating text similarity, built with native Spark expressions.

Each shingle is hashed once and assigned to a bin by the top bits of its hash (Li, Owen and Zhang, "One permutation
hashing", 2012). Each empty bin copies the first non-empty bin in its own random probe sequence (Shrivastava,
"Optimal densification for fast and accurate minwise hashing", 2017). Only the lowest bits of each bin's minimum
are kept (Li and König, "b-bit minwise hashing", 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    bit_count,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from nextshelf.llm.expressions import let, total, window_hashes, extract_words

_HASH_BITS = 62
_BLOCK_BITS = 32
_BLOCK_DIGITS = _BLOCK_BITS // 4

# Number of independent probes for an empty bin before falling back to a scan of all bins in random order.
_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins` values, each `bits` wide, over shingles of `shingle_words` words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins < _BLOCK_BITS
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits a power of two up to 16"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the hex-encoded fingerprint of the full text's shingle set.

        Case and whitespace differences are ignored. A text shorter than a shingle is treated as a single shingle,
        so null, empty and blank texts share one fingerprint that is dissimilar to that of any other text.
        """
        minima = self._minima(let(extract_words(lower(text)), self._shingle_hashes))
        return let(let(minima, self._densify), self._pack)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _BLOCK_BITS, self.bits))

        def count_mismatches(block_idx: Column) -> Column:
            a, b = (
                substring(side, block_idx * _BLOCK_DIGITS + 1, _BLOCK_DIGITS)
                for side in (left, right)
            )
            return let(
                conv(a, 16, 10).cast("long").bitwiseXOR(conv(b, 16, 10).cast("long")),
                count_nonzero,
            )

        def count_nonzero(block: Column) -> Column:
            folded = reduce(
                lambda acc, shift: acc.bitwiseOR(shiftright(block, shift)),
                range(self.bits),
                block,
            )
            return bit_count(folded.bitwiseAND(low_bit_mask))

        match_rate = 1 - total(transform(self._blocks(), count_mismatches)) / self.bins
        collision_prob = 2.0**-self.bits
        return let(
            (match_rate - collision_prob) / (1 - collision_prob),
            lambda x: when(x < 0, 0.0).otherwise(x),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        """Hash each shingle to an odd integer of `_HASH_BITS` bits."""
        hashes = window_hashes(words, self.shingle_words)
        return transform(
            hashes,
            lambda value: shiftrightunsigned(value, 64 - _HASH_BITS).bitwiseOR(1),
        )

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for an empty bin.

        Bin edges are even and hashes are odd. Once they are sorted together, a bin's minimum follows its lower edge.
        """
        bin_edges = sequence(
            lit(0).cast("long"), lit(2**_HASH_BITS), lit(2**_HASH_BITS // self.bins)
        )
        edge_successors = let(
            sort_array(concat(bin_edges, hashes)),
            lambda values: F.filter(
                values, lambda _, i: get(values, i - 1).bitwiseAND(1) == 0
            ),
        )
        return transform(
            edge_successors, lambda value: when(value.bitwiseAND(1) == 1, value)
        )

    def _densify(self, minima: Column) -> Column:
        """Fill empty bins, then rehash each value with its bin index so copies do not have correlated collisions."""

        def fill_empty_bin(target: Column, nonempty_bins: Column) -> Column:
            probes = (
                xxhash64(target, lit(-n - 1)).bitwiseAND(self.bins - 1)
                for n in range(_PROBES)
            )
            fallbacks = transform(
                nonempty_bins,
                lambda source: struct(xxhash64(target, source), source.alias("bin")),
            )
            return coalesce(
                *(minima[source] for source in (*probes, array_min(fallbacks)["bin"]))
            )

        def fill_and_rehash(nonempty_bins: Column) -> Column:
            return transform(
                minima,
                lambda value, i: xxhash64(
                    coalesce(value, fill_empty_bin(i, nonempty_bins)), i
                ),
            )

        return let(
            F.filter(
                sequence(lit(0), lit(self.bins - 1)), lambda i: minima[i].isNotNull()
            ),
            fill_and_rehash,
        )

    def _pack(self, values: Column) -> Column:
        values_per_block = _BLOCK_BITS // self.bits

        def encode_block(block_idx: Column) -> Column:
            packed = aggregate(
                F.slice(values, block_idx * values_per_block + 1, values_per_block),
                lit(0).cast("long"),
                lambda acc, value: shiftleft(acc, self.bits)
                + value.bitwiseAND(2**self.bits - 1),
            )
            return lpad(F.hex(packed), _BLOCK_DIGITS, "0")

        return lower(concat_ws("", transform(self._blocks(), encode_block)))

    def _blocks(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // _BLOCK_BITS - 1))
