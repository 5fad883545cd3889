"""Tests for phrase search and decontamination against a brute-force scan."""

import random
import re
from collections import defaultdict

from pyspark.sql.functions import lit

from gantryflow.llm.phrase_index import (
    find_contamination,
    find_phrases,
    build_inverted_index,
    extract_terms,
)
from gantryflow.llm.queries import benchmark_contamination
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.scratch import materialize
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

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def contamination_by_brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    items_by_ngram, results = defaultdict(set), []
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[words[start : start + 13]].add(item_id)
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text in sorted(set(rows)):
        words, matched_positions, matched_ids = tokenize_words(text), set(), set()
        for start, size in (
            (i, size) for size in ngram_sizes for i in range(len(words) - size + 1)
        ):
            if item_ids := items_by_ngram.get(words[start : start + size]):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        sorted_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (doc_id, len(words), len(matched_positions), sorted_ids, is_contaminated)
        )
    return results


def test_contamination_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(6)
    item = random_text("item", 30)
    repetitive_texts = [
        " ".join(rng.choices(["la", "di"], [5, 1], k=40)) for _ in range(12)
    ]
    items = [
        (9, item),
        (10, item),
        (10, item),
        (2, "Émile, İSTANBUL"),
        (3, "émile"),
        (4, "solo"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "no name"),
        (7, repetitive_texts[0]),
        (8, random_text("twice", 13)),
    ]
    rows = [
        (1, item.upper().replace(" ", "_\n")),
        (2, perturb_words(item, 12)),
        (3, perturb_words(item, 12, 25)),
    ]
    rows += [
        (4, f"Solo {random_text(4, 19)}"),
        (5, f"Solo {random_text(5, 20)}"),
        (6, "no name"),
    ]
    rows += [*enumerate(repetitive_texts, 20), *EDGE_CASE_ROWS]
    benchmark_df = create_literal_df(spark, items, ITEMS_SCHEMA).withColumn(
        "terms", lit("clash")
    )
    result_df = find_contamination(documents(spark, rows), benchmark_df)
    assert sorted(result_df.collect()) == contamination_by_brute_force(rows, items)


def test_proximity_search_reports_match_distance(spark):
    texts = [
        "x rare b c",
        "rare x b c",
        "rare c b",
        "rare b x x c",
        "rare x x x b c",
        "b c b c",
    ]
    index_df = materialize(build_inverted_index(documents(spark, enumerate(texts))))
    phrase_df = (
        spark.range(1)
        .toDF("phrase_id")
        .withColumn("terms", extract_terms(lit("Rare b, c")))
    )
    matches = sorted_rows(
        find_phrases(index_df, phrase_df, slop=2), "doc_id", "start", "distance"
    )
    assert matches == [(0, 1, 0), (1, 0, 1), (2, 0, 1), (3, 0, 2)]


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        empty_documents_df(spark), create_literal_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, "a")]), create_literal_df(spark, [], ITEMS_SCHEMA)
    )
    assert result_df.collect() == [(1, 1, 0, [], False)]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = contamination_by_brute_force(
        read_rows(sample_dir, "documents", "doc_id", "text"),
        read_rows(sample_dir, "benchmark", "item_id", "text"),
    )
    assert any(is_contaminated for *_, is_contaminated in expected)
    assert sorted_rows(benchmark_contamination(spark, sample_dir)) == [
        (*counts, len(item_ids), sha256(",".join(item_ids)), is_contaminated)
        for *counts, item_ids, is_contaminated in expected
    ]
