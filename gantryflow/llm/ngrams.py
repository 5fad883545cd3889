"""Exact n-gram counting and per-token n-gram lookups using hash-partitioned tables.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with one boundary token, which
also serves as the history of the first word. A unigram is keyed by its word. A longer n-gram is
keyed by the id of its ``context`` (all but its last word) and the id of its last ``word``, where
an id is ``row_in_shard * shards + shard``. N-grams are sharded by the hash of the full key, so the
continuations of a frequent word are spread across all shards, which avoids skew.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gantryflow.llm.arrays import (
    chunk_batches,
    dictionary_encode_words,
    hash_words,
    mix64,
    concat_ranges,
)
from gantryflow.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    get_group_key,
    encode_messages,
    decode_messages,
)

# Words are never empty, so this token cannot collide with one.
BOUNDARY = ""

# Sentinel shard ids for the messages that hold a block's own tokens and documents.
TOKENS, DOCUMENTS = -1, -2

# Last bin of each shard's count-of-counts histogram; it also includes all larger counts.
MAX_TALLIED_COUNT = 16


def tokenise(texts: DataFrame, shards: int, block_bytes: int) -> DataFrame:
    """Tokenise texts in blocks, emitting token, document and per-shard unigram messages."""

    def tokenise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, chunk in enumerate(chunk_batches(batches, block_bytes), first_block):
            vocabulary, word_indices, lengths = dictionary_encode_words(
                pc.ascii_lower(chunk["text"])
            )
            tokens = np.insert(word_indices, np.cumsum(lengths), len(vocabulary))
            vocabulary = pa.concat_arrays(
                [vocabulary, pa.array([BOUNDARY], vocabulary.type)]
            )
            shard = hash_words(vocabulary) % shards
            sort_indices = np.argsort(shard, kind="stable")
            tokens = np.argsort(sort_indices).astype(np.int32)[tokens]
            unigrams = {
                "word": vocabulary.take(sort_indices),
                "count": np.bincount(tokens),
            }
            documents = {"doc_id": chunk["doc_id"], "n_tokens": lengths + 1}
            yield from encode_messages(
                unigrams, block, shard[sort_indices]
            ).to_batches()
            yield from encode_messages({"entry": tokens}, block, TOKENS).to_batches()
            yield from encode_messages(documents, block, DOCUMENTS).to_batches()

    return texts.mapInArrow(tokenise_partition, MESSAGE_SCHEMA)


def get_block_messages(tokenised_df: DataFrame) -> DataFrame:
    """Return the initial ``TokenBlock`` messages, to extend with ``look_up_ngrams`` per order."""
    return tokenised_df.where(col("shard") < 0).withColumn("order", lit(0))


def get_unigram_messages(tokenised_df: DataFrame) -> DataFrame:
    """Return the messages containing each block's distinct words and their counts."""
    return tokenised_df.where(col("shard") >= 0)


def _encode_pair_keys(context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Encode each pair of ids as one integer key, preserving equality and sort order."""
    if (
        int(context_ids.max(initial=0) + 1) * int(word_ids.max(initial=0) + 1)
        >= 1 << 63
    ):
        context_ids, word_ids = (
            np.unique(ids, return_inverse=True)[1] for ids in (context_ids, word_ids)
        )
    return context_ids * (word_ids.max(initial=0) + 1) + word_ids


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row index per distinct key, in key order, and each row's code."""
    unique_keys, codes = np.unique(keys, return_inverse=True)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[codes] = np.arange(len(keys))
    return unique_indices, codes


class TokenBlock:
    """A block of tokenised documents and the n-gram lookup responses received so far."""

    def __init__(self, mail: pa.Table, shards: int) -> None:
        self.number = get_group_key(mail, "block")
        self._mail = mail
        self._shards = shards
        documents = self._part("shard", DOCUMENTS)
        self.doc_ids = documents["doc_id"]
        self.lengths = documents["n_tokens"]
        self._earlier_words = concat_ranges(0, self.lengths).astype(np.int32)
        self._levels = [(self._part("order", 1), self._part("shard", TOKENS)["entry"])]

    def _part(self, column: str, value: int) -> Columns:
        return decode_messages(self._mail.filter(pc.equal(self._mail[column], value)))

    def value(self, order: int, column: str) -> np.ndarray:
        """Return ``column`` for the n-gram ending at each token, or 0 if the n-gram is unseen."""
        for missing_order in range(len(self._levels) + 1, order + 1):
            self._levels.append(
                (self._part("order", missing_order), self._entries(missing_order)[0])
            )
        responses, request_indices = self._levels[order - 1]
        return np.append(responses[column], 0)[request_indices]

    def history(self, order: int, column: str) -> np.ndarray:
        """Like ``value``, but for the n-gram ending just before each token in the same text."""
        return np.roll(self.value(order, column), 1) * (
            self._earlier_words >= order - 1
        )

    def _entries(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's request index (-1 if none), and a token and shard per request."""
        parts_seen = (self.history(order - 1, "count") > 0) & (
            self.value(order - 1, "count") > 0
        )
        token_indices = np.flatnonzero(parts_seen)
        context_ids = self.history(order - 1, "id")[token_indices]
        word_ids = self.value(1, "id")[token_indices]
        unique_indices, codes = _factorize_keys(
            _encode_pair_keys(context_ids, word_ids)
        )
        shard = (
            mix64(
                mix64(context_ids[unique_indices])
                + word_ids[unique_indices].view(np.uint64)
            )
            % self._shards
        )
        sort_indices = np.argsort(
            shard.astype(np.min_scalar_type(self._shards)), kind="stable"
        )
        sorted_positions = np.empty(len(unique_indices), np.int32)
        sorted_positions[sort_indices] = np.arange(len(unique_indices))
        request_indices = np.full(len(parts_seen), -1, np.int32)
        request_indices[token_indices] = sorted_positions[codes]
        return (
            request_indices,
            token_indices[unique_indices[sort_indices]],
            shard[sort_indices],
        )

    def ngrams(self, order: int, with_counts: bool) -> pa.Table:
        """Build per-shard messages for the distinct n-grams whose prefix and suffix were seen."""
        request_indices, token_indices, shard = self._entries(order)
        columns = {
            "context": self.history(order - 1, "id")[token_indices],
            "word": self.value(1, "id")[token_indices],
        }
        if with_counts:
            columns["count"] = np.bincount(request_indices[request_indices >= 0])
            columns["suffix_count"] = self.value(order - 1, "count")[token_indices]
        return encode_messages(columns, self.number, shard)


def build_ngram_messages(
    block_messages: DataFrame, order: int, shards: int, with_counts: bool
) -> DataFrame:
    """Apply ``TokenBlock.ngrams`` to every block. Requires the lower orders' ids and counts."""
    return block_messages.groupBy("block").applyInArrow(
        lambda mail: TokenBlock(mail, shards).ngrams(order, with_counts), MESSAGE_SCHEMA
    )


def _count(mail: pa.Table) -> pa.Table:
    records = decode_messages(mail)
    if "context" in records:
        unique_indices, codes = _factorize_keys(
            _encode_pair_keys(records["context"], records["word"])
        )
        columns = {
            name: records[name][unique_indices]
            for name in ("context", "word", "suffix_count")
        }
        counts = np.bincount(codes, records["count"]).astype(np.int64)
    else:
        encoded_words = records["word"].dictionary_encode()
        counts = np.bincount(encoded_words.indices, records["count"]).astype(np.int64)
        # Sort frequent words first so that they get small ids, which compress well.
        sort_indices = np.argsort(-counts, kind="stable")
        columns = {"word": encoded_words.dictionary.take(sort_indices)}
        counts = counts[sort_indices]
    count_of_counts = np.bincount(
        np.minimum(counts, MAX_TALLIED_COUNT), minlength=MAX_TALLIED_COUNT + 1
    )
    row = encode_messages(columns | {"count": counts}, 0, get_group_key(mail, "shard"))
    return row.append_column("tally", pa.array([count_of_counts])).append_column(
        "total", [[counts.sum()]]
    )


def count_ngrams(messages: DataFrame) -> DataFrame:
    """Aggregate n-grams of one order into a row per shard, with its ``tally`` and ``total``."""
    schema = f"{MESSAGE_SCHEMA}, tally array<long>, total long"
    return messages.groupBy("shard").applyInArrow(_count, schema)


def _find_ngram_indices(requested: Columns, stored: Columns) -> np.ndarray:
    """Return each requested n-gram's row index in the shard, or -1 if not found."""
    if not len(stored["word"]):
        return np.full(len(requested["word"]), -1)
    if "context" not in requested:
        return pc.index_in(requested["word"], stored["word"]).fill_null(-1).to_numpy()
    keys = _encode_pair_keys(
        *(
            np.concatenate([stored[name], requested[name]])
            for name in ("context", "word")
        )
    )
    stored_keys, requested_keys = np.split(keys, [len(stored["word"])])
    row_indices = np.searchsorted(stored_keys, requested_keys, "right") - 1
    return np.where(stored_keys[row_indices] == requested_keys, row_indices, -1)


def look_up_ngrams(
    requests: DataFrame,
    table: DataFrame,
    order: int,
    shards: int,
    column_names: Sequence[str],
) -> DataFrame:
    """Look up each block's n-grams in ``table`` and return their ``id`` or other named columns."""

    def look_up_in_shard(mail: pa.Table, shard_rows: pa.Table) -> pa.Table:
        if not len(mail):
            return mail
        requested = decode_messages(mail)
        stored = decode_messages(shard_rows)
        shard = get_group_key(mail, "shard")
        stored["id"] = np.arange(len(stored["word"])) * shards + shard
        row_indices = _find_ngram_indices(requested, stored)
        return encode_messages(
            {name: np.append(stored[name], 0)[row_indices] for name in column_names},
            requested["block"],
            shard,
        )

    cogrouped = requests.groupBy("shard").cogroup(table.groupBy("shard"))
    return cogrouped.applyInArrow(look_up_in_shard, MESSAGE_SCHEMA).withColumn(
        "order", lit(order)
    )
