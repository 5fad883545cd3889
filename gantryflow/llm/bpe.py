"""Byte-level BPE encoding and decoding, with long texts encoded in parallel.

A long text is split into fixed-size segments (the leaves of a merge tree), so it need not contain
word boundaries. The leaves are encoded by different tasks. Adjacent halves are then merged by
re-encoding a window around their boundary, doubling its width until both ends of the window match
the tokens already in the halves.
"""

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    xxhash64,
)

from gantryflow.llm.arrays import to_list_array, chunk_batches, lengths_to_offsets
from gantryflow.llm.texts import select_with_doc_id, select_texts

# Splits text into pre-tokens, which BPE merges never cross. Consuming whitespace in blocks of 256
# gives the same matches, but avoids a regex stack overflow on runs of millions of characters.
PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"

LEAF_CHARS = 1 << 15

# Number of tokens that must match at each end of a window, in addition to the length of the longest
# special token. Pre-token boundaries depend on fewer characters of context than this.
MIN_MATCHING_TOKENS = 32


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a ``tokenizers`` file as text; defaults to ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return file.read_text(encoding="utf-8")


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or definition[
        "normalizer"
    ]:
        return False
    merges = (
        pair.split() if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merged_ids = [model["vocab"]["".join(pair)] for pair in merges]
    flags = ("single_word", "lstrip", "rstrip")
    has_token_flags = any(
        token[flag] for token in definition["added_tokens"] for flag in flags
    )
    is_standard_split = (
        pre_tokenizer.get("use_regex", True) and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_standard_split and not has_token_flags and merged_ids == sorted(merged_ids)
    )


@dataclass(frozen=True)
class Codec:
    """A byte-level BPE tokenizer whose token ids follow merge order."""

    ranks: dict[bytes, int]
    special_tokens: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``tokenizers`` file; raise ``ValueError`` if its encoding cannot be reproduced."""
        definition = json.loads(read_tokenizer_definition(path))
        if not _is_plain_byte_level(definition):
            raise ValueError(
                "only plain byte-level BPE with ids in merge order is supported"
            )
        # The file stores visible Latin-1 bytes as is and maps the rest to code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in definition["model"]["vocab"].items()
            if token not in special_tokens
        }
        return cls(ranks, special_tokens)

    def with_special_tokens(self, tokens: Iterable[str]) -> Self:
        """Return a copy with any missing special tokens added under the next available ids."""
        missing = dict.fromkeys(
            token for token in tokens if token not in self.special_tokens
        )
        added = {
            token: token_id
            for token_id, token in enumerate(missing, len(self._token_bytes))
        }
        return replace(self, special_tokens=self.special_tokens | added)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = self.ranks | {
            token.encode(): n for token, n in self.special_tokens.items()
        }
        sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        sizes[list(vocab.values())] = list(map(len, vocab))
        return sizes

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text in a single pass, mapping special token strings to their ids."""
        return self._merger.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their byte offsets; the last offset is the text's byte length."""
        ids = self.encode(text)
        return ids, lengths_to_offsets(self._token_bytes[ids])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text; invalid UTF-8 bytes become replacement characters."""
        return self._merger.decode(ids.tolist())

    def _continues_character(self, token: int) -> bool:
        return self._merger.decode_single_token_bytes(token)[0] & 0xC0 == 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the encoding of their concatenation.

        A token sequence is a valid BPE encoding if and only if every adjacent pair is. Once both
        ends of the re-encoded window match the original tokens, nothing outside it can change.
        """
        margin = MIN_MATCHING_TOKENS + max(
            (len(s.encode()) for s in self.special_tokens), default=0
        )
        radius = 2 * margin
        while True:
            start = max(len(left) - radius, 0)
            end = min(radius, len(right))
            while start > 0 and self._continues_character(left[start]):
                start -= 1
            while end < len(right) and self._continues_character(right[end]):
                end += 1
            original = np.concatenate([left[start:], right[:end]])
            window = self.encode(self.decode(original))
            left_matches = start == 0 or np.array_equal(
                window[:margin], original[:margin]
            )
            right_matches = end == len(right) or np.array_equal(
                window[-margin:], original[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[end:]])
            radius *= 2

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive texts by recursively joining the two halves."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self.join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )


def _to_id_lists(encoded: Sequence[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(encoded), [len(ids) for ids in encoded])


def encode_texts(
    docs: DataFrame,
    codec: Codec,
    leaf_chars: int = LEAF_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, matching a single-pass encoding of its text.

    With ``round_trip``, ``decoded`` holds the text decoded from those ids. Null or empty text
    yields no ids, and duplicate rows are preserved. Only texts longer than ``leaf_chars`` are
    shuffled.
    """
    schema = "doc_id long, ids array<int>" + ", decoded string" * round_trip

    def build_columns(
        doc_ids: pa.Array, encoded: list[np.ndarray]
    ) -> dict[str, pa.Array]:
        columns = {"doc_id": doc_ids, "ids": _to_id_lists(encoded)}
        if round_trip:
            columns["decoded"] = pa.array(map(codec.decode, encoded), pa.string())
        return columns

    def encode_short_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, 1 << 20):
            encoded = list(map(codec.encode, chunk["text"].to_pylist()))
            yield pa.record_batch(build_columns(chunk["doc_id"], encoded))

    def encode_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, 1 << 20):
            encoded = list(map(codec.encode, chunk["text"].to_pylist()))
            yield chunk.drop_columns("text").append_column("ids", _to_id_lists(encoded))

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        _, indices, counts = np.unique(
            leaves["leaf"], return_index=True, return_counts=True
        )
        ids = codec.concatenate(
            [leaf.values.to_numpy() for leaf in leaves["ids"].take(indices)]
        )
        return pa.table(build_columns(leaves["doc_id"][: counts[0]], [ids] * counts[0]))

    texts = select_texts(docs)
    is_long = length("text") > leaf_chars
    leaf_texts = regexp_extract_all("text", lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    long_encoded = (
        texts.where(is_long)
        .withColumn("version", xxhash64("text"))
        .select("doc_id", "version", posexplode(leaf_texts).alias("leaf", "text"))
        .repartition("doc_id", "leaf")
        .mapInArrow(
            encode_leaves, "doc_id long, version long, leaf int, ids array<int>"
        )
        .groupBy("doc_id", "version")
        .applyInArrow(merge_leaves, schema)
    )
    return (
        texts.where(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .unionByName(long_encoded)
    )


def decode_ids(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``. Nulls are skipped; unknown ids raise."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                codec.decode(ids.values.drop_null().to_numpy()) for ids in batch["ids"]
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    return select_with_doc_id(encoded, ids).mapInArrow(
        decode, "doc_id long, text string"
    )
