"""Vectorised steps on the texts of one task, which lie end to end in flat arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# What a row counts towards a chunk besides its text, so that chunks of tiny texts stay small too.
ROW_BYTES = 256


def chunk_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The rows in runs that end with the ``text`` that reaches ``most_bytes``; none is cut."""
    waiting, room = [], most_bytes
    for batch in batches:
        ends = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        first = 0
        while first < len(batch):
            last = min(int(np.searchsorted(ends, ends[first] + room)), len(batch))
            waiting.append(batch[first:last])
            room = room - (ends[last] - ends[first])
            first = last
            if room <= 0:
                yield pa.concat_batches(waiting)
                waiting, room = [], most_bytes
    if waiting:
        yield pa.concat_batches(waiting)


def slice_by_size(loads: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive items in slices whose loads, apart from the last item's, stay under ``most``."""
    firsts = np.flatnonzero(mark_run_starts(lengths_to_offsets(loads)[:-1] // most))
    return (slice(first, end) for first, end in pairwise([*firsts, len(loads)]))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """For every item of runs with these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether an item differs from the one before it in any of the columns."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for values in columns:
        differs[1:] |= values[1:] != values[:-1]
    return differs


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of equal items begin and end."""
    bounds = np.append(np.flatnonzero(mark_run_starts(*columns)), len(columns[0]))
    return bounds[:-1], bounds[1:]


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Iterable[int]
) -> pa.ListArray:
    """Flat values as one list per run."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number (the finaliser of SplitMix64)."""
    values = values.astype(np.uint64, copy=False) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ values >> 31


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every task."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words between ASCII blanks, each word's place among them, and words per text."""
    pieces = pc.ascii_split_whitespace(texts)
    filled = pc.not_equal(pieces.flatten(), "")
    coded = pieces.flatten().filter(filled).dictionary_encode()
    text_of = pc.list_parent_indices(pieces).filter(filled).to_numpy()
    return (
        coded.dictionary,
        coded.indices.to_numpy(),
        np.bincount(text_of, minlength=len(texts)),
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, with a line break after each text, and the texts' offsets."""
    lines = texts.to_pylist()
    characters = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le"), np.uint32)
    return characters, lengths_to_offsets([len(line) + 1 for line in lines])


def all_characters() -> np.ndarray:
    """Every code point as a string of one character, to build lookup tables from."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")
