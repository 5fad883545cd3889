"""Tests for DartMinHash similarity estimates and near-duplicate clustering against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from gantryflow.llm import near_duplicates
from gantryflow.llm.darts import WeightedSets, compute_signatures
from gantryflow.llm.near_duplicates import group_near_duplicates
from gantryflow.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    perturb_words,
    empty_documents_df,
    random_text,
    find_connected_components,
    read_rows,
)
from tests.support import sorted_rows


def classes_by_brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_counts = {}
    inverted_index = defaultdict(set)
    for doc_id, text in rows:
        words = (text or "").lower().encode().split()
        shingle_counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].add(doc_id)
    posting_sets = {frozenset(ids) for ids in inverted_index.values()}
    candidate_pairs = {
        pair for ids in posting_sets for pair in combinations(sorted(ids), 2)
    }

    def is_similar(left: Counter, right: Counter) -> bool:
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        return 5 * overlap >= 4 * (left.total() + right.total() - overlap)

    cluster_ids = find_connected_components(
        shingle_counts,
        (
            (a, b)
            for a, b in candidate_pairs
            if is_similar(shingle_counts[a], shingle_counts[b])
        ),
    )
    return sorted((doc_id, cluster_ids[doc_id]) for doc_id, _ in rows)


@pytest.mark.parametrize(
    ("elements", "heaviest"), [(1, 9), (20, 0.5), (50, 1000), (30_000, 3)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, heaviest):
    weights = np.random.default_rng(elements).uniform(0.01, heaviest, (2, elements))
    element_ids = np.arange(elements, dtype=np.uint64)
    both_sets = WeightedSets(
        2, np.repeat([0, 1], elements), np.tile(element_ids, 2), weights.ravel()
    )
    signature_a, signature_b = compute_signatures(both_sets, 4000)
    similarity = weights.min(0).sum() / weights.max(0).sum()
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.03)
    single_set = WeightedSets(1, np.zeros(elements, int), element_ids, weights[1])
    assert np.array_equal(compute_signatures(single_set, 4000)[0], signature_b)


def test_clusters_match_brute_force_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 16)
    rng = random.Random(8)
    original = random_text("original", 120)
    chain_base = random_text("drifting", 100)
    rows = [
        (n, perturb_words(original, *rng.sample(range(0, 120, 9), n % 6)))
        for n in range(150)
    ]
    rows += [
        (200 + n, perturb_words(chain_base, *range(0, 6 * n, 6))) for n in range(15)
    ]
    rows += [
        (300, random_text("edge", 104)),
        (301, random_text("edge", 84)),
        (302, random_text("edge", 67)),
    ]
    rows += [
        (310, "go " * 100),
        (311, "GO\n" * 90),
        (312, "go " * 50),
        (313, "go"),
        (314, "Go "),
    ]
    rows += [
        (320, perturb_words(dict(EDGE_CASE_ROWS)[905], 5, 20_000)),
        *EDGE_CASE_ROWS,
    ]
    expected = classes_by_brute_force(rows)
    assert {
        (214, 200),
        (301, 300),
        (302, 302),
        (311, 310),
        (312, 312),
        (905, 320),
    } < set(expected)
    assert sorted_rows(group_near_duplicates(documents(spark, rows))) == expected


def test_empty_input_returns_no_clusters(spark):
    assert group_near_duplicates(empty_documents_df(spark)).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = classes_by_brute_force(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert sorted_rows(near_duplicate_classes(spark, sample_dir)) == [
        (doc_id, cluster_id, doc_id == cluster_id) for doc_id, cluster_id in expected
    ]
