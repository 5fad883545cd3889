"""Test language identification with brute force, synthetic code-switching and held-out data."""

from itertools import pairwise, product

import numpy as np
import pytest

from gantryflow.llm.language import viterbi_decode, fit_languages, identify_languages
from gantryflow.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    assign_fold,
    empty_documents_df,
    random_text,
    read_rows,
)

ALPHABETS = {
    "aa": "abcdefghijklm",
    "bb": "hijklmnopqrst",
    "cy": "абвгдежзик",
    "hi": "कखगािु",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 3000, alphabet), lang)
        for n, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]
    rows += [
        (7, random_text(7, 3000, "xyz"), None),
        (8, None, "empty"),
        (9, "123", "digits"),
    ]
    return fit_languages(
        documents(spark, rows, "doc_id long, text string, lang string")
    )


def test_viterbi_finds_optimal_path():
    lengths = np.array([5, 0, 1, 7, 3, 7])
    penalty = 1.5
    scores = np.random.default_rng(1).normal(size=(lengths.sum(), 3)) * 2
    scores[::4, 0] = -np.inf
    offsets = np.cumsum(lengths)[:-1]
    labels = np.split(viterbi_decode(scores, lengths, penalty), offsets)
    for sequence_scores, decoded_path in zip(np.split(scores, offsets), labels):
        path_scores = {
            path: sum(row[label] for row, label in zip(sequence_scores, path))
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(sequence_scores))
        }
        assert path_scores[tuple(decoded_path)] == pytest.approx(
            max(path_scores.values())
        )


def test_spans_track_language_switches_and_ignore_single_outlier_word(spark, model):
    parts = [
        random_text(1, 30, "abcdefg"),
        random_text(2, 60, "nopqrst"),
        random_text(3, 5, ALPHABETS["hi"]),
    ]
    rows = [(1, ". ".join(parts).upper()), (2, f"{parts[0]} to {parts[0]}"), (3, "щ")]
    actual = collect_by_doc_id(identify_languages(documents(spark, rows), model))
    spans = [
        (rows[0][1][s["start"] : s["end"]].lower(), s["lang"])
        for s in actual[1]["spans"]
    ]
    assert spans == list(zip(parts, ["aa", "bb", "hi"]))
    assert actual[1]["lang_pred"] == "bb" and 0.5 < actual[1]["score"] < 0.75
    assert [span["lang"] for span in actual[2]["spans"]] == ["aa"]
    assert (actual[3]["lang_pred"], actual[3]["score"]) == ("cy", 1.0)


def test_handles_edge_case_rows(spark, model):
    assert model.languages == tuple(ALPHABETS)
    result = identify_languages(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert sorted(row.doc_id for row in result) == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    for row in result:
        assert (row.lang_pred == "und") == (row.score == 0) == (row.doc_id < 904)
        assert 0 <= row.score <= 1


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(empty_documents_df(spark), model).isEmpty()
    result = identify_languages(
        documents(spark, [(1, "abc")]), fit_languages(empty_documents_df(spark))
    )
    assert result.collect() == [(1, "und", 0.0, [])]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_by_doc_id(document_languages(spark, sample_dir))
    assert {n: row["held_out"] for n, row in predictions.items()} == {
        n: assign_fold(n, 4) == 2 for n in labels
    }
    is_correct = [
        row["lang_pred"] == labels[n]
        for n, row in predictions.items()
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.97
