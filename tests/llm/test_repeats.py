"""Tests for suffix-array deduplication against brute force."""

import random
from collections import defaultdict
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gantryflow.llm.queries import repeated_passage_removal
from gantryflow.llm.repeats import PartitionConfig, remove_repeats, repeat_groups
from gantryflow.llm.suffix_array import find_maximal_repeats, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    perturb_words,
    empty_documents_df,
    random_text,
    sha256,
    read_rows,
)
from tests.support import sorted_rows


def removed_by_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    first_seen, results = {}, []
    for doc_id, text in sorted(rows):
        data, removed_offsets = (text or "").encode(), set()
        for start in range(len(data) - width + 1):
            if first_seen.setdefault(data[start : start + width], doc_id) < doc_id:
                removed_offsets.update(range(start, start + width))
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed_offsets.__contains__
            )
            if is_removed
        ]
        deduplicated = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], deduplicated)
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("a\0", min_size=3, max_size=9), st.integers(1, 2), min_size=1
    )
)
def test_finds_exactly_the_maximal_repeats_with_all_occurrences(copies):
    strings = [text.encode() for text in copies]
    occurrences_by_substring = defaultdict(list)
    for string_id, (data, num_copies) in enumerate(zip(strings, copies.values())):
        for start, end, copy_id in np.ndindex(len(data), len(data) + 1, num_copies):
            if end - start >= 3:
                contexts = (data[start - 1 : start], data[end : end + 1])
                occurrences_by_substring[data[start:end]].append(
                    (
                        (string_id, start),
                        *(context or (string_id, copy_id) for context in contexts),
                    )
                )
    expected = [
        (len(substring), sorted({position for position, _, _ in occurrences}))
        for substring, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (1, 2)
        )
    ]
    suffixes = sort_suffixes(
        pa.array(strings), np.array([len(data) - 2 for data in strings])
    )
    positions = list(zip(suffixes.string, suffixes.offset))
    repeats = zip(*find_maximal_repeats(suffixes, np.array(list(copies.values())), 3))
    assert sorted(
        (length, sorted(positions[i : i + size])) for length, i, size in repeats
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("width", "layout"),
    [
        (50, PartitionConfig()),
        (50, PartitionConfig(20_000, 2, 3)),
        (11, PartitionConfig(50_000, 1, 40)),
    ],
)
def test_removal_matches_brute_force_across_partition_configs(spark, width, layout):
    rng = random.Random(3)
    passage = random_text("passage", 60, "abcdé岚")
    rows = [
        (n, random_text(n, n % 9) + perturb_words(passage, n)[n % 7 : 40 + 5 * n])
        for n in range(70)
    ]
    rows += [(n, "".join(rng.choices("a\0", [30, 1], k=n))) for n in range(100, 130)]
    base_text = random_text("exact", 30)
    rows += enumerate(
        [base_text, base_text[:49], base_text[:50], base_text[:30], base_text[30:60]],
        200,
    )
    rows += [(205, random_text("own", 20) * 3), *EDGE_CASE_ROWS]
    actual = remove_repeats(documents(spark, rows), width, layout).collect()
    assert sorted(actual) == removed_by_brute_force(rows, width)


def test_groups_contain_full_passages_with_all_occurrences(spark):
    passage = random_text("passage", 200)
    repeated_text = random_text("chorus", 15)
    rows = [(n, f"{'#' * n}{n}{passage}{n}") for n in range(3)] + [
        (5, f"{repeated_text}+{repeated_text}")
    ] * 2
    groups_df = repeat_groups(
        documents(spark, [*rows, (4, passage[400:600])]),
        layout=PartitionConfig(1000, 1),
    )
    columns = (
        "first_doc_id",
        "first_start",
        "length",
        "n_occurrences",
        "doc_id",
        "start",
    )
    assert sorted_rows(groups_df, *columns) == [
        *((0, 1, len(passage), 3, n, n + 1) for n in range(3)),
        *(
            (0, 401, 200, 4, n, start)
            for n, start in [(0, 401), (1, 402), (2, 403), (4, 0)]
        ),
        *(
            (5, 0, len(repeated_text), 2, 5, start)
            for start in (0, len(repeated_text) + 1)
        ),
    ]


def groups_by_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    occurrences_by_substring = defaultdict(list)
    results = []
    for doc_id, text in rows:
        data = text.encode()
        for start, end in combinations(range(len(data) + 1), 2):
            if end - start >= width:
                contexts = (
                    data[start - 1 : start] or doc_id,
                    data[end : end + 1] or doc_id,
                )
                occurrences_by_substring[data[start:end]].append(
                    ((doc_id, start), *contexts)
                )
    for substring, occurrences in occurrences_by_substring.items():
        positions, left_contexts, right_contexts = zip(*occurrences)
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1:
            results += [
                (*min(positions), len(substring), len(positions), *position)
                for position in positions
            ]
    return sorted(results)


@pytest.mark.parametrize(
    ("width", "layout"), [(50, PartitionConfig()), (11, PartitionConfig(2000, 2, 3))]
)
def test_groups_match_brute_force_on_near_duplicates(spark, width, layout):
    # The passage and its near-duplicates are synthetic test data.
    rng = random.Random(4)
    passage = random_text("family", 50, "abcdefghé")
    rows = [
        (n, perturb_words(passage, *rng.sample(range(5, 50, 9), 2))) for n in range(12)
    ]
    rows += [(20, "ab" * 60), (21, "\0" * 70), (22, passage[30:150] * 2)]
    groups_df = repeat_groups(documents(spark, rows), width, layout)
    assert sorted_rows(groups_df) == groups_by_brute_force(rows, width)


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeats(empty_documents_df(spark)).isEmpty()
    assert remove_repeats(documents(spark, [(1, None)])).collect() == [(1, 0, [], b"")]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = removed_by_brute_force(
        read_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    assert sorted_rows(repeated_passage_removal(spark, sample_dir)) == [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in expected
    ]
