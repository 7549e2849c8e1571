"""BagMinHash signatures and exact weighted Jaccard similarity for texts as multisets (bags) of word shingles.

The weighted Jaccard similarity of two bags is the sum of their per-shingle minimum counts divided by the sum of
their maximum counts. See Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", 2018.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextshelf.llm.batches import (
    combine,
    hash_strings,
    mix64,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    split_words,
)


class Bags(NamedTuple):
    """Sparse counts: a `weight` per distinct (`text` index, `shingle` hash) pair and a `total` weight per text."""

    text: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build bags of lowercased word shingles. A text that is too short or empty yields a single shingle."""
        words = split_words(texts)
        hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
        padding = np.maximum(shingle_size - words.sizes, 0)
        hashes = np.insert(hashes, np.repeat(np.cumsum(words.sizes), padding), 0)
        totals = words.sizes + padding - shingle_size + 1
        text_idx = parent_indices(totals)
        starts = np.arange(len(text_idx)) + text_idx * (shingle_size - 1)
        shingle_hashes = hashes[starts]
        for offset in range(1, shingle_size):
            shingle_hashes = combine(shingle_hashes, hashes[starts + offset])

        pair_hashes = combine(shingle_hashes, text_idx.astype(np.uint64))
        order = np.argsort(pair_hashes)
        weights = np.unique(pair_hashes[order], return_counts=True)[1]
        unique_idx = order[sizes_to_offsets(weights)[:-1]]
        return cls(text_idx[unique_idx], shingle_hashes[unique_idx], weights, totals)

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Compute `num_hashes` hashes per text. Two texts match on each with probability equal to their similarity.

        Each shingle has a rate-1 Poisson process per weight level 1, 2, 3, ..., whose points are assigned to
        random signature components. A component keeps the earliest point among the levels up to the shingle's
        weight in the text. Levels are grouped hierarchically: each range 1, 2, 3-4, 5-8, ... is sampled as one
        process, and random bits bisect the range to assign each point a level. A weight of w therefore needs
        log w processes, and each is sampled only while it can still lower a component's minimum.
        """
        num_ranges = np.frexp(self.weight - 1)[1] + 1
        entry_idx = parent_indices(num_ranges)
        depth = local_indices(num_ranges)
        range_start = (1 << depth) >> 1
        range_width = (1 << depth) - range_start
        text_idx = self.text[entry_idx]
        remaining_weight = self.weight[entry_idx] - range_start
        rng_state = combine(self.shingle[entry_idx], depth.astype(np.uint64) + 1)
        arrival_times = _to_exponential(rng_state) / range_width

        min_times = np.full((len(self.total), num_hashes), np.inf)
        # Most texts have a point in every component by this horizon. It is extended for those that don't.
        horizon = num_hashes * (np.log(num_hashes) + 2) / self.total
        while horizon.any():
            active = np.flatnonzero(arrival_times < horizon[text_idx])
            while active.size:
                random_bits = (mix64(rng_state[active]) >> 1).view(np.int64)
                is_accepted = (
                    random_bits & (range_width[active] - 1)
                ) < remaining_weight[active]
                flat_idx = (
                    text_idx[active] * num_hashes + (random_bits >> 32) % num_hashes
                )
                np.minimum.at(
                    min_times.reshape(-1),
                    flat_idx[is_accepted],
                    arrival_times[active[is_accepted]],
                )
                rng_state[active] = combine(rng_state[active], 1)
                arrival_times[active] += (
                    _to_exponential(rng_state[active]) / range_width[active]
                )
                active = active[arrival_times[active] < horizon[text_idx[active]]]
            horizon = 1.5 * horizon * np.isinf(min_times).any(axis=1)
        # Use single precision so signatures match across machines whose logarithms differ in the last bit.
        return mix64(min_times.astype(np.float32).view(np.uint32).astype(np.uint64))

    def similarities(self) -> np.ndarray:
        """Return the matrix of exact pairwise weighted Jaccard similarities.

        Treating the n-th occurrence of a shingle as a distinct element turns the sum of minimum counts into
        the size of a set intersection, which can be computed as a matrix product.
        """
        entry_idx = parent_indices(self.weight)
        elements = combine(
            self.shingle[entry_idx], local_indices(self.weight).astype(np.uint64)
        )
        _, element_idx, doc_freq = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[element_idx] > 1
        text_idx = self.text[entry_idx[is_shared]]
        column_idx = (np.cumsum(doc_freq > 1) - 1)[element_idx[is_shared]]

        intersection = np.zeros((len(self.total),) * 2)
        block_size = 2048
        for block_start in range(0, column_idx.max(initial=-1) + 1, block_size):
            in_block = (column_idx >= block_start) & (
                column_idx < block_start + block_size
            )
            incidence = np.zeros((len(self.total), block_size), np.float32)
            incidence[text_idx[in_block], column_idx[in_block] - block_start] = 1
            intersection += incidence @ incidence.T
        np.fill_diagonal(intersection, self.total)
        return intersection / (self.total[:, None] + self.total - intersection)


def _to_exponential(rng_state: np.ndarray) -> np.ndarray:
    return -np.log1p(-((rng_state >> 11) + 0.5) / (2**53 + 2))
