"""Maximal repeat detection across many short strings, using an enhanced suffix array.

Suffixes that share a prefix form a longest common prefix (LCP) interval of the suffix array, and
these intervals nest like the nodes of a suffix tree. A single stack-based scan traverses them
bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004). An interval's prefix cannot be extended to the
right; it is a maximal repeat if the bytes preceding its suffixes also differ (left diversity).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from gantryflow.llm.arrays import owners, concat_ranges

# Sentinel for the preceding byte at the start of a string, or when preceding bytes differ.
DIVERSE = -1


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes, each with its preceding byte and its LCP length with the next suffix."""

    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    before: np.ndarray
    common: np.ndarray


def sort_suffixes(strings: pa.Array, suffix_counts: np.ndarray) -> SuffixArray:
    """Build the enhanced suffix array of each byte string's ``suffix_counts`` longest suffixes."""
    sizes = pc.binary_length(strings).to_numpy()
    width = int(sizes.max())
    padded = np.array(strings.to_pylist(), f"S{2 * width + 2}").view(np.uint8)
    padded = padded.reshape(len(strings), -1)
    string_idx = owners(suffix_counts)
    offsets = concat_ranges(0, suffix_counts)
    lengths = sizes[string_idx] - offsets
    keys = sliding_window_view(padded, width + 2, axis=1)[string_idx, offsets]
    # End the sort key with the length to distinguish padding from zero bytes in the text.
    keys[:, -2], keys[:, -1] = np.divmod(lengths, 256)
    order = np.argsort(keys.view(f"S{width + 2}").ravel(), kind="stable")
    keys = keys[order]
    string_idx = string_idx[order]
    offsets = offsets[order]
    lengths = lengths[order]

    mismatches = keys[1:] != keys[:-1]
    mismatches[:, width] = True
    lcp = np.minimum(mismatches.argmax(1), np.minimum(lengths[1:], lengths[:-1]))
    prev_bytes = np.where(
        offsets > 0, padded[string_idx, offsets - 1].astype(np.int16), DIVERSE
    )
    return SuffixArray(string_idx, offsets, lengths, prev_bytes, np.append(lcp, 0))


def find_left_diverse_intervals(
    lcp_lengths: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length, start index and size of each left-diverse LCP interval."""
    stack = [(0, 0, DIVERSE)]
    for i, (lcp, prev_byte) in enumerate(zip(lcp_lengths, prev_bytes)):
        start = i
        while lcp < stack[-1][0]:
            length, start, top_prev_byte = stack.pop()
            if top_prev_byte != prev_byte:
                prev_byte = DIVERSE
            if prev_byte == DIVERSE:
                yield length, start, i + 1 - start
        length, top_start, top_prev_byte = stack[-1]
        if lcp > length:
            stack.append((lcp, start, prev_byte))
        elif top_prev_byte != prev_byte:
            stack[-1] = (length, top_start, DIVERSE)


def find_maximal_repeats(
    suffixes: SuffixArray, string_counts: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each maximal repeat's length, start index in the suffix array and suffix count.

    A string whose ``string_counts`` entry exceeds 1 is itself a repeat, even if no other string
    contains it.
    """
    lcp = np.where(suffixes.common >= min_length, suffixes.common, 0)
    prev_bytes = suffixes.before
    prev_lcp = np.roll(lcp, 1)

    # Skip subtrees in which all suffixes have the same preceding byte.
    subtree_ids = np.cumsum(prev_lcp == 0)
    is_diverse = (lcp > 0) & (
        (prev_bytes == DIVERSE) | (prev_bytes != np.roll(prev_bytes, -1))
    )
    scan_idx = np.flatnonzero(
        np.isin(subtree_ids, subtree_ids[is_diverse], kind="table")
    )
    intervals = find_left_diverse_intervals(
        lcp[scan_idx].tolist(), prev_bytes[scan_idx].tolist()
    )
    lengths, starts, sizes = np.fromiter(intervals, (np.int64, 3)).T

    is_leaf = suffixes.length > np.maximum(lcp, prev_lcp)
    duplicate_idx = np.flatnonzero(
        is_leaf & (suffixes.offset == 0) & (string_counts[suffixes.string] > 1)
    )
    return (
        np.concatenate([lengths, suffixes.length[duplicate_idx]]),
        np.concatenate([scan_idx[starts], duplicate_idx]),
        np.concatenate([sizes, np.ones_like(duplicate_idx)]),
    )
