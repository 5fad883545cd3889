"""Tokenize conversations and build a loss mask over the assistant's messages.

A conversation is rendered as one string and encoded once. The tokenizer reports each token's byte
offsets, and a binary search over them finds the tokens within each assistant message. The
template's markers are special tokens, so no token crosses a message boundary.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gantryflow.llm.arrays import concat_ranges, find_run_bounds
from gantryflow.llm.bpe import Codec
from gantryflow.llm.texts import sanitize_text
from gantryflow.sources.scratch import materialize

Turn = tuple[str, str]

# Conversations far beyond any context length are split. Sections spanning SECTION_TURNS turn
# numbers are distributed across tasks, and each part ends with the turn that reaches PART_CHARS.
SECTION_TURNS = 4096
PART_CHARS = 1 << 20

ROWS_PER_BATCH = 32

_PARTS_SCHEMA = (
    "conv_id long, section long, part int, "
    "formatted string, ids array<int>, loss_mask array<boolean>"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn: ``<s>[INST]role[/INST]text</s>``."""

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers()):
            raise ValueError("a marker needs two characters or more, and no backslash")
        if any(
            marker.startswith(prefix)
            for marker, prefix in permutations(set(self.markers()), 2)
        ):
            raise ValueError("no marker may be the beginning of another")

    def markers(self) -> list[str]:
        """Return the markers in the order they appear in a turn."""
        return [self.turn_start, self.role_start, self.role_end, self.turn_end]


class ChatFormat:
    """A chat template paired with a byte-level tokenizer, with its markers as special tokens."""

    def __init__(self, codec: Codec, template: ChatTemplate) -> None:
        self._template = template
        self._codec = codec.with_special_tokens(template.markers())
        special_tokens = self._codec.special_tokens
        self._unsafe = re.compile(
            rf"\\|(?={'|'.join(map(re.escape, special_tokens))}).", re.DOTALL
        )
        turn_pattern = "{}{}(.*?){}(.*?){}".format(*map(re.escape, template.markers()))
        self._turn = re.compile(turn_pattern, re.DOTALL)

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and each special token's first character."""
        return self._unsafe.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray]:
        """Return the turns as one string, with the start and end byte offsets of each message."""
        template = self._template
        rendered = []
        spans = []
        offset = 0
        for role, text in turns:
            header = (
                template.turn_start
                + template.role_start
                + self.escape(role)
                + template.role_end
            )
            body = self.escape(text)
            start = offset + len(header.encode())
            end = start + len(body.encode())
            spans.append((start, end))
            rendered.append(header + body + template.turn_end)
            offset = end + len(template.turn_end.encode())
        return "".join(rendered), np.array(spans)

    def encode(
        self, turns: Sequence[Turn], trained_roles: Sequence[str]
    ) -> dict[str, object]:
        """Return ``formatted``, ``ids`` and a ``loss_mask`` over messages of ``trained_roles``."""
        formatted, spans = self.render(turns)
        ids, offsets = self._codec.encode_with_offsets(formatted)
        byte_starts, byte_ends = spans[[role in trained_roles for role, _ in turns]].T
        token_starts = np.searchsorted(offsets[1:], byte_starts, "right")
        mask = np.zeros(len(ids), bool)
        mask[
            concat_ranges(
                token_starts, np.searchsorted(offsets[:-1], byte_ends) - token_starts
            )
        ] = True
        return {"formatted": formatted, "ids": ids, "loss_mask": mask}

    def decode(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, list[Turn], str]:
        """Decode ids to the formatted string, its turns and the unescaped text the mask selects."""
        formatted = self._codec.decode(ids)
        turns = [
            (self.unescape(r), self.unescape(t))
            for r, t in self._turn.findall(formatted)
        ]
        loss_runs = (
            ids[start:end] for start, end in zip(*find_run_bounds(mask)) if mask[start]
        )
        return (
            formatted,
            turns,
            "".join(self.unescape(self._codec.decode(run)) for run in loss_runs),
        )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over rows as dictionaries, converting list columns to NumPy arrays."""
    columns = (
        column.to_numpy(False) if pa.types.is_list(column.type) else column.to_pylist()
        for column in batch.columns
    )
    return (dict(zip(batch.column_names, values)) for values in zip(*columns))


def _map_rows(
    df: DataFrame, convert: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream the rows of each partition, as dictionaries, through a generator."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), ROWS_PER_BATCH)
        )
        converted = convert(
            row for batch_slice in slices for row in _iter_rows(batch_slice)
        )
        for output_rows in batched(converted, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _split_into_parts(rows: Iterable[dict], part_chars: int) -> Iterator[list[Turn]]:
    turns, num_chars = [], 0
    for row in rows:
        turns.append((row["role"], row["text"]))
        num_chars += len(row["role"]) + len(row["text"]) + 1
        if num_chars >= part_chars:
            yield turns
            turns, num_chars = [], 0
    if turns:
        yield turns


def _find_oversized_conversations(turns: DataFrame, part_chars: int) -> DataFrame:
    """Return the id, as ``long_id``, of each conversation that may not fit in one part."""
    total_chars = F.sum(length("role") + length("text") + 1)
    is_long = (total_chars > part_chars) | (F.min("section") < F.max("section"))
    flagged = turns.groupBy(col("conv_id").alias("long_id")).agg(
        is_long.alias("is_long")
    )
    return materialize(flagged.where("is_long").select("long_id"))


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render and tokenize conversations into ``formatted``, ``ids`` and ``loss_mask`` columns.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. Each conversation produces one row,
    but an ``oversized`` one may produce several; concatenated in ``section`` and ``part`` order,
    they equal the unsplit result. A null role or text is treated as empty. Null turns sort last,
    ties are broken by role and text, duplicate rows are preserved, and rows with a null
    ``conv_id`` form one conversation.
    """
    chat_format = ChatFormat(Codec.load(tokenizer_path), template)

    def encode_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for part, turns in enumerate(_split_into_parts(section_rows, part_chars)):
                part_key = {"conv_id": conv_id, "section": section, "part": part}
                yield part_key | chat_format.encode(turns, trained_roles)

    key_cols = (col(name).cast("long") for name in ("conv_id", "turn"))
    section = coalesce(expr(f"turn div {SECTION_TURNS}"), lit(np.iinfo(np.int64).max))
    turns = conversations.select(
        *key_cols, sanitize_text("role"), sanitize_text("text")
    )
    turns = turns.withColumn("section", section)
    oversized = _find_oversized_conversations(turns, part_chars)

    def format_branch(join_type: str) -> DataFrame:
        sorted_turns = (
            turns.join(oversized, col("conv_id").eqNullSafe(col("long_id")), join_type)
            .repartition("conv_id", "section")
            .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        )
        return _map_rows(sorted_turns, encode_partition, _PARTS_SCHEMA).withColumn(
            "oversized", lit(join_type == "semi")
        )

    # Separate branches let a downstream filter on `oversized` skip encoding the other branch.
    return format_branch("anti").union(format_branch("semi"))


def audit_conversations(
    formatted: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each conversation's ids and loss mask, and return counts and SHA-256 digests.

    ``turns_sha256`` covers every turn's role and text, each followed by a newline; ``loss_sha256``
    covers the text the mask selects. Hashing is sequential, so the parts of an oversized
    conversation are shuffled to one task and streamed in order. Other rows need no shuffle.
    """
    chat_format = ChatFormat(Codec.load(tokenizer_path), template)

    def audit_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            counts = Counter()
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            for part in parts:
                decoded, turns, loss_text = chat_format.decode(
                    part["ids"], part["loss_mask"]
                )
                counts.update(
                    n_turns=len(turns),
                    loss_chars=len(loss_text),
                    formatted_chars=len(decoded),
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                )
                loss_hash.update(loss_text.encode())
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id, **counts, **digests}

    encoded = formatted.select(
        "conv_id", "section", "part", "ids", "loss_mask", "oversized"
    )
    oversized_parts = encoded.where("oversized").repartition("conv_id")
    sorted_parts = oversized_parts.sortWithinPartitions("conv_id", "section", "part")
    unsplit = encoded.where("NOT oversized")
    return _map_rows(unsplit, audit_partition, _AUDIT_SCHEMA).union(
        _map_rows(sorted_parts, audit_partition, _AUDIT_SCHEMA)
    )
