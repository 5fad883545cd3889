"""Test chunked BPE encoding against whole-text encoding by the tokenizers library."""

import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gantryflow.llm.bpe import (
    Codec,
    decode_ids,
    encode_texts,
    read_tokenizer_definition,
)
from gantryflow.llm.queries import token_round_trip
from gantryflow.sources.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    empty_documents_df,
    random_text,
    sha256,
    read_rows,
)
from tests.support import sorted_rows

FRAGMENTS = [
    *"aes1.' \n\té岚🙂\u00a0\x85",
    "'ll",
    "'s",
    "the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def codec() -> Codec:
    return Codec.load()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition())


@settings(deadline=None, database=None, max_examples=60)
@given(st.integers(), st.integers(1, 400))
def test_concatenated_chunks_match_whole_text_encoding(
    codec, library, seed, chunk_size
):
    rng = random.Random(seed)
    text = "".join(
        rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 2, 99]) for _ in range(60)
    )
    chunks = [
        codec.encode(text[i : i + chunk_size]) for i in range(0, len(text), chunk_size)
    ]
    assert codec.concatenate(chunks).tolist() == library.encode(text).ids


def test_merge_window_expands_over_long_whitespace_runs(codec, library):
    halves = ["\n" * 600_001, "\n" * 600_002 + "a"]
    merged_ids = codec.concatenate([codec.encode(half) for half in halves])
    assert np.array_equal(merged_ids, library.encode("".join(halves)).ids)


@pytest.mark.parametrize("leaf_chars", [101, 1 << 15])
def test_edge_case_rows_round_trip_exactly(spark, codec, library, leaf_chars):
    unspaced = random_text("unsplit", 9000).replace(" ", "")
    rows = [
        (1, unspaced),
        (2, "a🙂" * 40_000),
        (3, "".join(FRAGMENTS) * 9),
        *EDGE_CASE_ROWS,
    ]
    encoded = encode_texts(documents(spark, rows), codec, leaf_chars, round_trip=True)
    texts = sorted((doc_id, text or "") for doc_id, text in rows)
    assert sorted(encoded.collect()) == [
        (n, library.encode(text).ids, text) for n, text in texts
    ]


def test_decoding_replaces_invalid_utf8_and_skips_nulls(spark, codec, library):
    truncated_ids = library.encode("a岚<|endoftext|>岚").ids[:-1]
    rows = [(1, truncated_ids), (2, None), (3, [None, 64]), (None, [64])]
    decoded = decode_ids(
        create_literal_df(spark, rows, "doc_id long, ids array<int>"), codec
    )
    expected = library.decode(truncated_ids, skip_special_tokens=False)
    assert sorted_rows(decoded) == [(1, expected), (2, ""), (3, "a")]


def test_rejects_unsupported_tokenizer(tmp_path):
    definition = json.loads(read_tokenizer_definition()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte-level"):
        Codec.load(str(tmp_path / "other.json"))


def test_handles_empty_input(spark, codec):
    assert encode_texts(empty_documents_df(spark), codec).isEmpty()


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir, library):
    doc_ids, texts = zip(*sorted(read_rows(sample_dir, "documents", "doc_id", "text")))
    assert sorted_rows(token_round_trip(spark, sample_dir)) == [
        (doc_id, len(encoding), sha256(",".join(map(str, encoding.ids))), sha256(text))
        for doc_id, text, encoding in zip(doc_ids, texts, library.encode_batch(texts))
    ]
