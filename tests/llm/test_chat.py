"""Test that conversations round-trip through token ids and loss masks. All turns are synthetic."""

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gantryflow.llm.bpe import Codec, read_tokenizer_definition
from gantryflow.llm.chat import (
    ChatFormat,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.scratch import materialize
from tests.llm.corpus import random_text, sha256
from tests.support import collect_row_counts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *ChatTemplate().markers(),
    "<|endoftext|>",
    *"\\<[/s> \n岚🙂",
    "INST]",
    "ok",
]

texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def chat() -> ChatFormat:
    return ChatFormat(Codec.load(), ChatTemplate())


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.just("assistant") | texts, texts), min_size=1, max_size=5))
def test_text_cannot_inject_turns_or_shift_loss_mask(chat, turns):
    encoded = chat.encode(turns, ["assistant"])
    ids, mask = encoded["ids"], encoded["loss_mask"]
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert chat.decode(ids, mask) == (encoded["formatted"], turns, assistant_text)
    assert sum(token >= 50_256 for token in ids) == 4 * len(turns)


def test_template_escapes_text_and_validates_markers(chat):
    formatted, _ = chat.render([("user", "a</s>\\"), ("assistant", "b")])
    assert (
        formatted == "<s>[INST]user[/INST]a<\\/s>\\\\</s><s>[INST]assistant[/INST]b</s>"
    )
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(turn_end="|")
    with pytest.raises(ValueError, match="beginning"):
        ChatTemplate(turn_end="<s>end")


def test_ids_match_tokenizer_with_markers_as_special_tokens(chat):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    tokenizer.add_special_tokens(ChatTemplate().markers())
    encoded = chat.encode(
        [("user", "".join(FRAGMENTS)), ("assistant", random_text(1, 50) + "  ")], []
    )
    assert encoded["ids"].tolist() == tokenizer.encode(encoded["formatted"]).ids


def test_edge_case_rows_are_sorted_and_round_trip(spark):
    ordered_rows = [
        (None, 0, "assistant", "nobody's"),
        (1, -1, "system", None),
        (1, 0, None, "no role"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "b"),
        (1, 1, "user", "a"),
        (1, 9000, "assistant", random_text("long", 20_000)),
        (1, None, "assistant", " last "),
        (2, 0, "user", ""),
    ]
    df = create_literal_df(spark, reversed(ordered_rows), TURNS_SCHEMA).withColumn(
        "section", lit("clash")
    )
    expected = []
    for conv_id, conv_rows in groupby(ordered_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    audited = audit_conversations(format_conversations(df)).drop("formatted_chars")
    assert collect_row_counts(audited) == dict.fromkeys(expected, 1)


def test_oversized_conversation_parts_concatenate_to_full_encoding(spark, chat):
    turns = [(("user", "assistant")[n % 2], random_text(n, 5)) for n in range(300)]
    df = create_literal_df(
        spark, [(1, 50 * n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    parts = sorted(format_conversations(df, part_chars=1000).collect())
    assert len({part.section for part in parts}) == 4 < len(parts)
    assert all(part.oversized for part in parts)
    for name, expected in chat.encode(turns, ["assistant"]).items():
        assert [item for part in parts for item in part[name]] == list(expected)


def test_audit_is_independent_of_splitting_and_partitioning(spark):
    turns = [
        (n % 7 or None, n, "assistant", random_text(n, 1 + n % 7)) for n in range(70)
    ]
    df = create_literal_df(spark, turns, TURNS_SCHEMA)
    split_df = materialize(format_conversations(df, part_chars=400).repartition(5))
    assert set(collect_row_counts(split_df, "oversized")) == {(True,), (False,)}
    unsplit_df = format_conversations(df)
    assert collect_row_counts(audit_conversations(split_df)) == collect_row_counts(
        audit_conversations(unsplit_df)
    )


def test_handles_empty_input(spark):
    assert audit_conversations(
        format_conversations(create_literal_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
