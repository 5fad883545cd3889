"""Exact substring deduplication across a corpus, using sharded suffix arrays.

Every window of ``min_bytes`` has an *anchor* (a minimizer): its substring of about half that length
with the smallest hash. Equal windows have equal anchors, so the suffix array can be partitioned by
anchor without losing a match. Consecutive windows that share an anchor form a *context*.

1. Document blocks send their anchors to the shards, which report those that occur more than once.
2. The blocks send the distinct contexts of those anchors to the anchors' shards. To avoid skew, the
   contexts of a hot (``CROWDED``) anchor are split into single windows and spread over all shards.
3. Each shard sorts the suffixes of its contexts and scans their interval tree for maximal repeats.
4. The blocks map the repeats in their contexts back to positions in their documents.

In these steps no task holds all occurrences of a repeat, and no pairs of occurrences are formed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    lead,
    lit,
    pandas_udf,
    pmod,
    row_number,
    substr,
    substring,
    when,
    xxhash64,
)

from gantryflow.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_run_bounds,
    slice_by_size,
)
from gantryflow.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    get_group_key,
    encode_messages,
    decode_messages,
)
from gantryflow.llm.suffix_array import (
    DIVERSE,
    find_left_diverse_intervals,
    find_maximal_repeats,
    sort_suffixes,
)
from gantryflow.llm.texts import select_with_doc_id, estimate_partition_count
from gantryflow.sources.scratch import Workspace

ALONE, SHARED, CROWDED = range(3)

# Number of windows, suffixes or occurrences that a task processes per batch.
BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning and skew settings. They do not affect which bytes are removed."""

    block_bytes: int = 4 << 20
    blocks_per_shard: int = 4
    crowded_above: int = 10_000


class _TextBlock:
    """The texts of one block, concatenated in the same order on every pass."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = get_group_key(rows, "block")
        self.doc_ids = rows["doc_id"].to_numpy()
        self.offsets = lengths_to_offsets(pc.binary_length(rows["text"]).to_numpy())
        self.data = b"".join(rows["text"].to_pylist())

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, positions: np.ndarray | slice, size: int) -> np.ndarray:
        """Hash the ``size`` bytes at each position, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        hashed = np.uint64(size)
        for offset in (*range(0, size - 8, 8), size - 8):
            hashed = (
                hashed ^ hashed >> 32 ^ uint64_view[offset:][positions]
            ) * 0x9E3779B97F4A7C15
        return hashed

    def contexts(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, window count and anchor hash of each context."""
        anchor_size = max(8, width // 16 * 8)
        n_candidates = width - anchor_size + 1
        n_windows = len(self.data) - width + 1
        anchors = np.full(len(self.data), -1, np.int32)
        for batch_start in range(0, n_windows, BATCH_SIZE):
            batch_end = min(batch_start + BATCH_SIZE, n_windows) + n_candidates - 1
            positions = np.arange(batch_start, batch_end, dtype=np.uint64)
            minima = (
                self.hashes(slice(batch_start, batch_end), anchor_size) >> 32 << 32
                | positions
            )
            n_covered = 1
            while step := min(n_covered, n_candidates - n_covered):
                minima = np.minimum(minima[:-step], minima[step:])
                n_covered = n_covered + step
            anchors[batch_start : batch_start + len(minima)] = minima.astype(np.int32)
        tail_lengths = np.minimum(np.diff(self.offsets), width - 1)
        anchors[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = -1
        starts, ends = find_run_bounds(anchors)
        is_valid = anchors[starts] >= 0
        return (
            starts[is_valid],
            (ends - starts)[is_valid],
            self.hashes(anchors[starts[is_valid]], anchor_size),
        )


def _iter_key_matches(
    keys: np.ndarray, probe_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equi-join two arrays of small integer keys, yielding the matching row indices in batches."""
    order = np.argsort(keys, kind="stable")
    counts = np.bincount(keys, minlength=probe_keys.max(initial=0) + 1)
    starts = lengths_to_offsets(counts)[probe_keys]
    counts = counts[probe_keys]
    for batch in slice_by_size(counts, BATCH_SIZE):
        yield order[concat_ranges(starts[batch], counts[batch])], owners(
            counts[batch]
        ) + batch.start


@dataclass(frozen=True)
class _RepeatSearch:
    """The alternating block and shard stages. ``fact`` names the column returned per repeat."""

    width: int
    shards: int
    crowded_above: int
    fact: str

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return keys with the shard in the upper 32 bits and a fingerprint in the lower 32.

        Collisions affect only performance.
        """
        return mix64(hashes) % (self.shards << 32)

    def send_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit a block's distinct anchors, each with its context count in that block."""
        block = _TextBlock(rows)
        keys, counts = np.unique(
            self._keys(block.contexts(self.width)[2]), return_counts=True
        )
        columns = {"anchor": keys.astype(np.int32), "copies": counts.astype(np.int32)}
        return encode_messages(columns, block.number, keys >> 32)

    def count_anchors(self, mail: pa.Table) -> pa.Table:
        """Classify each anchor in a shard as ALONE, SHARED or CROWDED by its total count."""
        requests = decode_messages(mail)
        anchor_idx = np.unique(requests["anchor"], return_inverse=True)[1]
        counts = np.bincount(anchor_idx, requests["copies"])
        state = np.select(
            [counts > self.crowded_above, counts > 1], [CROWDED, SHARED], ALONE
        )
        responses = {"state": state.astype(np.int8)[anchor_idx]}
        return encode_messages(
            responses, requests["block"], get_group_key(mail, "shard")
        )

    def send_contexts(self, rows: pa.Table, mail: pa.Table) -> pa.Table:
        """Emit a block's distinct candidate contexts and their positions in the block."""
        block = _TextBlock(rows)
        starts, window_counts, hashes = block.contexts(self.width)
        state = decode_messages(mail)["state"][
            np.unique(self._keys(hashes), return_inverse=True)[1]
        ]
        is_shared = state == SHARED
        hot_starts = concat_ranges(
            starts[state == CROWDED], window_counts[state == CROWDED]
        )
        ends = (
            np.concatenate([(starts + window_counts - 1)[is_shared], hot_starts])
            + self.width
        )
        starts = np.concatenate([starts[is_shared], hot_starts])
        hashes = np.concatenate(
            [hashes[is_shared], block.hashes(hot_starts, self.width)]
        )

        id_by_text = {}
        context_texts = (
            block.data[start:end] for start, end in zip(starts.data, ends.data)
        )
        context_ids = np.fromiter(
            (id_by_text.setdefault(text, len(id_by_text)) for text in context_texts),
            np.int32,
        )
        _, first_idx, counts = np.unique(
            context_ids, return_index=True, return_counts=True
        )
        keys = self._keys(hashes[first_idx])
        order = np.argsort(keys, kind="stable")
        requests = {
            "context": np.arange(len(order), dtype=np.int32),
            "anchor": keys[order].astype(np.int32),
            "text": pa.array(list(id_by_text), pa.binary()).take(order),
            "copies": counts[order],
            "first_doc_id": block.doc_ids[block.text_at(starts[first_idx[order]])],
        }
        positions = {
            "context": np.argsort(order).astype(np.int32)[context_ids],
            "start": starts,
        }
        # Positions use a negative shard id unique to this block and pass through unchanged.
        passthrough = encode_messages(positions, block.number, -1 - block.number)
        return pa.concat_tables(
            [encode_messages(requests, block.number, keys[order] >> 32), passthrough]
        )

    def find_repeats(self, mail: pa.Table) -> pa.Table:
        """Return the offset and length of every maximal repeat in each of a shard's contexts."""
        if (shard := get_group_key(mail, "shard")) < 0:
            return mail
        requests = decode_messages(mail)
        order = np.argsort(requests["anchor"], kind="stable")
        starts, ends = find_run_bounds(requests["anchor"][order])
        col_names = ("context", "offset", "length", self.fact)
        responses = []
        next_id = shard << 32
        for batch in slice_by_size(ends - starts, BATCH_SIZE // 8):
            row_idx = order[starts[batch][0] : ends[batch][-1]]
            repeats = self._repeats_among(
                {name: values.take(row_idx) for name, values in requests.items()}
            )
            repeats["repeat_id"] += next_id
            next_id = repeats["repeat_id"].max(initial=next_id) + 1
            responses.append(
                pa.table({name: repeats[name] for name in ("block", *col_names)})
            )
        table = pa.concat_tables(responses).sort_by("block")
        return encode_messages(
            {name: table[name] for name in col_names}, table["block"].to_numpy(), shard
        )

    def _repeats_among(self, requests: Columns) -> dict[str, np.ndarray]:
        encoded = requests["text"].dictionary_encode()
        texts = encoded.dictionary
        text_codes = encoded.indices.to_numpy()
        first_doc_ids = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(first_doc_ids, text_codes, requests["first_doc_id"])
        anchors = np.empty(len(texts), np.int32)
        anchors[text_codes] = requests["anchor"]
        starts, ends = find_run_bounds(anchors)
        # If an anchor has one distinct context, it can only repeat whole, so skip its other suffixes.
        shares_anchor = np.repeat(ends - starts > 1, ends - starts)
        window_counts = pc.binary_length(texts).to_numpy() - self.width + 1
        suffixes = sort_suffixes(texts, np.where(shares_anchor, window_counts, 1))

        text_counts = np.bincount(text_codes, requests["copies"])
        lengths, interval_starts, interval_sizes = find_maximal_repeats(
            suffixes, text_counts, self.width
        )
        suffix_idx = concat_ranges(interval_starts, interval_sizes)
        text_idx = suffixes.string[suffix_idx]
        request_idx, match_idx = np.hstack(
            [np.empty((2, 0), np.int64), *_iter_key_matches(text_codes, text_idx)]
        )
        repeat_ids = owners(interval_sizes)[match_idx]
        return {
            "block": requests["block"][request_idx],
            "context": requests["context"][request_idx],
            "offset": suffixes.offset[suffix_idx].astype(np.int32)[match_idx],
            "length": lengths.astype(np.int32)[repeat_ids],
            "first_doc_id": np.minimum.reduceat(
                first_doc_ids[text_idx], lengths_to_offsets(interval_sizes)[:-1]
            )[repeat_ids],
            "repeat_id": repeat_ids,
        }


def _iter_occurrences(
    block: _TextBlock, mail: pa.Table
) -> Iterator[dict[str, np.ndarray]]:
    """Yield batches of repeat occurrences with their ``start`` in the block and ``text`` index."""
    is_passthrough = pc.less(mail["shard"], 0)
    positions = decode_messages(mail.filter(is_passthrough))
    repeats = decode_messages(mail.filter(pc.invert(is_passthrough)))
    text_idx = block.text_at(positions["start"])
    for repeat_idx, position_idx in _iter_key_matches(
        repeats["context"], positions["context"]
    ):
        if len(repeat_idx):
            matched = {name: values[repeat_idx] for name, values in repeats.items()}
            yield matched | {
                "start": positions["start"][position_idx] + matched["offset"],
                "text": text_idx[position_idx],
            }


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return select_with_doc_id(
        docs, coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    )


def _cogroup_with_repeats(
    docs: DataFrame, min_bytes: int, layout: PartitionConfig, output_col: str
) -> PandasCogroupedOps:
    """Cogroup each block's rows with the messages that describe its repeats."""
    if not 8 <= min_bytes <= 4096:
        raise ValueError("min_bytes must lie between 8 and 4096")
    texts = _select_text_bytes(docs)
    n_blocks = estimate_partition_count(texts, layout.block_bytes)
    search = _RepeatSearch(
        min_bytes,
        -(-n_blocks // layout.blocks_per_shard),
        layout.crowded_above,
        output_col,
    )
    # All three passes over the blocks reuse the same shuffle files.
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks))).groupBy(
        "block"
    )

    def run_shard_stage(
        requests: DataFrame, handler: Callable[[pa.Table], pa.Table]
    ) -> PandasCogroupedOps:
        responses = requests.groupBy("shard").applyInArrow(
            lambda mail: handler(mail), MESSAGE_SCHEMA
        )
        return blocks.cogroup(responses.groupBy("block"))

    anchors = blocks.applyInArrow(
        lambda rows: search.send_anchors(rows), MESSAGE_SCHEMA
    )
    contexts = run_shard_stage(anchors, search.count_anchors).applyInArrow(
        lambda rows, mail: search.send_contexts(rows, mail), MESSAGE_SCHEMA
    )
    return run_shard_stage(contexts, search.find_repeats)


def _remove_repeated_spans(rows: pa.Table, mail: pa.Table) -> pa.Table:
    block = _TextBlock(rows)
    max_ends = np.zeros(len(block.data), np.int32)
    for occurrences in _iter_occurrences(block, mail):
        is_duplicate = block.doc_ids[occurrences["text"]] > occurrences["first_doc_id"]
        ends = (occurrences["start"] + occurrences["length"]).astype(np.int32)
        np.maximum.at(max_ends, occurrences["start"][is_duplicate], ends[is_duplicate])
    is_removed = np.maximum.accumulate(max_ends) > np.arange(
        len(max_ends), dtype=np.int32
    )

    bounds = np.union1d(find_run_bounds(is_removed)[0], block.offsets)
    starts = bounds[:-1][is_removed[bounds[:-1]]]
    ends = bounds[1:][is_removed[bounds[:-1]]]
    text_idx = block.text_at(starts)
    sizes = np.diff(block.offsets)
    spans = pa.StructArray.from_arrays(
        [starts - block.offsets[text_idx], ends - block.offsets[text_idx]],
        ["start", "end"],
    )
    kept_bytes = np.frombuffer(block.data, np.uint8)[~is_removed].tobytes()
    kept_offsets = lengths_to_offsets(
        sizes - np.bincount(text_idx, ends - starts, len(sizes)).astype(np.int64)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": sizes,
            "spans": to_list_array(spans, np.bincount(text_idx, minlength=len(sizes))),
            "kept": pa.array(
                [kept_bytes[a:b] for a, b in zip(kept_offsets, kept_offsets[1:])],
                pa.binary(),
            ),
        }
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, layout: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove every ``min_bytes`` substring that also occurs in a document with a smaller id.

    Returns, per row, ``doc_id``, ``n_bytes``, the removed ``spans`` (zero-based, end-exclusive) and
    the ``kept`` bytes, which may contain partial UTF-8 characters. Substrings are matched against
    the original input and never cross document boundaries. Repeats within a document or between
    rows with the same id are preserved, as are null, empty and short texts. Each text is processed
    by a single task regardless of length, using about 20 bytes of memory per input byte.
    """
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return _cogroup_with_repeats(docs, min_bytes, layout, "first_doc_id").applyInArrow(
        _remove_repeated_spans, schema
    )


def _list_occurrences(rows: pa.Table, mail: pa.Table) -> pa.Table:
    block = _TextBlock(rows)
    chunks = [np.empty((4, 0), np.int64)]
    data = np.frombuffer(block.data, np.uint8)
    for occurrences in _iter_occurrences(block, mail):
        text_idx = occurrences["text"]
        starts = occurrences["start"] - block.offsets[text_idx]
        prev_bytes = np.where(
            starts > 0, data[occurrences["start"] - 1].astype(np.int64), DIVERSE
        )
        chunks.append(
            (occurrences["repeat_id"], prev_bytes, block.doc_ids[text_idx], starts)
        )
    return pa.table(list(np.hstack(chunks)), ["repeat_id", "before", "doc_id", "start"])


def _find_left_maximal_starts(
    workspace: Workspace, occurrences: DataFrame
) -> DataFrame:
    """Return the start positions of repeat fragments that are left-maximal in the full texts."""
    is_diverse = (F.min("before") == DIVERSE) | (F.min("before") < F.max("before"))
    left_maximal = workspace.store(
        occurrences.groupBy("repeat_id").agg(is_diverse.alias("begins")).where("begins")
    )
    return (
        occurrences.join(left_maximal, "repeat_id", "semi")
        .select("doc_id", "start")
        .distinct()
    )


def _common_prefix_length(one: pd.Series, other: pd.Series) -> pd.Series:
    return one.combine(other, lambda *pair: len(commonprefix(pair)))


def _build_full_suffix_arrays(
    positions: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Build an enhanced suffix array over ``positions`` per ``min_bytes`` prefix (``head``)."""
    start = col("start")
    head_window = Window.partitionBy("head").orderBy("suffix", "doc_id", "start")
    byte = conv(F.hex(substr("text", start, lit(1))), 16, 10).cast("int")
    prev_byte = when(start > 0, byte).otherwise(DIVERSE).alias("before")
    return (
        positions.join(texts, "doc_id")
        .select("doc_id", "start", prev_byte, substr("text", start + 1).alias("suffix"))
        .withColumn("head", substring("suffix", 1, min_bytes))
        .distinct()
        .withColumns(
            {
                "rank": row_number().over(head_window),
                "next": lead("suffix").over(head_window),
            }
        )
        .withColumn("next", coalesce("next", lit(b"")))
        .withColumn(
            "common", pandas_udf(_common_prefix_length, "long")("suffix", "next")
        )
        .drop("suffix", "next")
    )


def _list_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    suffixes = pa.Table.from_batches(batches).sort_by("rank")
    doc_ids, starts = (suffixes[name].to_numpy() for name in ("doc_id", "start"))
    lcp_lengths, prev_bytes = (
        suffixes[name].to_pylist() for name in ("common", "before")
    )
    for length, left, size in find_left_diverse_intervals(lcp_lengths, prev_bytes):
        group_doc_ids = doc_ids[left : left + size]
        group_starts = starts[left : left + size]
        first_idx = np.lexsort((group_starts, group_doc_ids))[0]
        group_fields = {
            "first_doc_id": group_doc_ids[first_idx],
            "first_start": group_starts[first_idx],
            "length": length,
            "n_occurrences": size,
        }
        columns = {name: np.full(size, value) for name, value in group_fields.items()}
        yield pa.record_batch(
            columns | {"doc_id": group_doc_ids, "start": group_starts}
        )


def repeat_groups(
    docs: DataFrame, min_bytes: int = 50, layout: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Return every occurrence (``doc_id``, ``start``) of maximal repeats of at least ``min_bytes``.

    A repeat is identified by ``first_doc_id``, ``first_start`` and ``length``. Its
    ``n_occurrences`` includes occurrences within the same document. Shards see only fragments of a
    long repeat, which identify where maximal repeats start. The full suffixes at those positions
    are then sorted and scanned; suffixes that share their first ``min_bytes`` go to a single task.
    """
    position_schema = "doc_id long, start long"
    fragment_schema = f"repeat_id long, before long, {position_schema}"
    group_schema = f"first_doc_id long, first_start long, length long, n_occurrences long, {position_schema}"
    cogrouped = _cogroup_with_repeats(docs, min_bytes, layout, "repeat_id")
    with Workspace() as workspace:
        occurrences = workspace.store(
            cogrouped.applyInArrow(_list_occurrences, fragment_schema)
        )
        suffixes = _build_full_suffix_arrays(
            _find_left_maximal_starts(workspace, occurrences),
            _select_text_bytes(docs),
            min_bytes,
        )
        return workspace.result(
            suffixes.groupBy("head").applyInArrow(_list_groups, group_schema)
        )
