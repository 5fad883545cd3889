"""Weighted sets of word shingles and their DartMinHash signatures (Christiani, 2020).

Each element's hash seeds a unit-rate Poisson process of points (*darts*) in the weight-rank plane.
A dart hits a set if its weight is below the element's weight in that set. Every dart is hashed to
one coordinate, and a signature holds the minimum rank of the hits in each coordinate. Two sets
agree in a coordinate with probability equal to their weighted Jaccard similarity. A signature of
k coordinates needs about k log k darts plus one per element, instead of k per element.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gantryflow.llm.arrays import (
    dictionary_encode_words,
    hash_words,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_run_bounds,
)

# Poisson(1) CDF scaled to 32 bits. A unit-area cell gets one dart per threshold below its hash.
_POISSON_LIMITS = np.array(
    list(accumulate(2**32 / math.e / math.factorial(k) for k in range(12))), np.uint32
)


@dataclass(frozen=True)
class WeightedSets:
    """A batch of ``count`` sets of hashed elements with positive weights.

    The arrays are sorted by ``owner``, the index of the set that each element belongs to.
    """

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owner, self.weight, self.count)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build each text's set of shingles of ``shingle_size`` lowercase words, weighted by count.

    A shorter text produces one shingle, and a text without words produces none.
    """
    vocabulary, word_ids, lengths = dictionary_encode_words(pc.utf8_lower(texts))
    offsets = lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = hash_words(vocabulary)[word_ids]
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * 0x9E3779B97F4A7C15
            + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = rolling_hashes[concat_ranges(offsets[:-1], counts)]
    set_idx = owners(counts)
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    starts, ends = find_run_bounds(set_idx, shingles)
    return WeightedSets(len(texts), set_idx[starts], shingles[starts], ends - starts)


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return the minimum rank per set (row) and coordinate (column), or infinity for empty sets."""
    # Region r covers the weights from 2^r - 1 up to 2^(r+1) - 1 and is split into unit-area cells.
    region_counts = np.ceil(np.log2(sets.weight + 1.0)).astype(np.int64)
    element_idx = owners(region_counts)
    region = concat_ranges(0, region_counts)
    set_idx, width = sets.owner[element_idx], (1 << region).astype(float)
    coverage = (sets.weight[element_idx] - (width - 1)) / width
    seed = mix64(mix64(sets.element)[element_idx] + region.view(np.uint64))

    min_ranks = np.full((sets.count, num_hashes), np.inf)
    totals = sets.totals()
    prev_budget = 0.0
    dart_budget = num_hashes * (math.log(num_hashes) + 1)
    while len(set_idx):
        # A rank limit of dart_budget / total weight gives a set dart_budget hits on average.
        cells_per_dart = width / totals[set_idx]
        first_cell = (prev_budget * cells_per_dart).astype(np.int64)
        cell_counts = (
            np.ceil(dart_budget * cells_per_dart).astype(np.int64) - first_cell
        )
        region_idx = owners(cell_counts)
        cell = concat_ranges(first_cell, cell_counts)
        cell_hash = mix64(seed[region_idx] + cell.view(np.uint64))
        dart_counts = np.searchsorted(_POISSON_LIMITS, cell_hash.astype(np.uint32))
        cell_idx = owners(dart_counts)
        dart_hash = mix64(
            cell_hash[cell_idx] + concat_ranges(0, dart_counts).view(np.uint64)
        )
        region_idx = region_idx[cell_idx]
        second_hash = mix64(dart_hash)
        rank = (cell[cell_idx] + (dart_hash >> 11) * 2.0**-53) / width[region_idx]
        rank[second_hash.astype(np.uint32) * 2.0**-32 >= coverage[region_idx]] = np.inf
        coordinate = ((second_hash >> 32) * num_hashes >> 32).view(np.int64)
        np.minimum.at(
            min_ranks.ravel(), set_idx[region_idx] * num_hashes + coordinate, rank
        )

        unfinished = min_ranks.max(1)[set_idx] * totals[set_idx] >= dart_budget
        set_idx, width, coverage, seed = (
            v[unfinished] for v in (set_idx, width, coverage, seed)
        )
        prev_budget = dart_budget
        dart_budget = dart_budget + 3 * num_hashes
    return min_ranks


def compute_intersection_weights(
    sets: WeightedSets, is_probe: np.ndarray
) -> np.ndarray:
    """Sum the element-wise minimum weights of each probe (row) and non-probe set (column)."""
    # Expand an element of integer weight w into w units, so the sum of minima is a dot product.
    set_idx = np.repeat(sets.owner, sets.weight)
    unit_hashes = mix64(np.repeat(sets.element, sets.weight)) + concat_ranges(
        0, sets.weight
    ).view(np.uint64)
    unit_ids = pa.array(unit_hashes).dictionary_encode().indices.to_numpy()
    present_by_side = np.zeros((2, len(unit_ids)), bool)
    present_by_side[is_probe[set_idx].astype(int), unit_ids] = True
    is_shared = present_by_side.all(0)
    set_idx = set_idx[is_shared[unit_ids]]
    col_idx = (np.cumsum(is_shared) - 1)[unit_ids[is_shared[unit_ids]]]

    intersections = np.zeros((is_probe.sum(), (~is_probe).sum()))
    num_cols = is_shared.sum()
    chunk_size = max((4 << 20) // sets.count, 1)
    for start in range(0, num_cols, chunk_size):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_size)
        membership = np.zeros(
            (sets.count, min(chunk_size, num_cols - start)), np.float32
        )
        membership[set_idx[in_chunk], col_idx[in_chunk] - start] = 1
        intersections += membership[is_probe] @ membership[~is_probe].T
    return intersections
