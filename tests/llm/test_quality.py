"""Tests for the additive quality model: shape functions, interactions and held-out accuracy."""

import numpy as np

from gantryflow.llm import quality
from gantryflow.llm.additive_model import BoostingConfig, fit_additive_model
from gantryflow.llm.quality import fit_quality, score_quality, extract_text_features
from gantryflow.llm.queries import quality_scores
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    assign_fold,
    empty_documents_df,
    random_text,
    read_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(9).uniform(-1, 1, (6000, 5))
    features[:, 4] = 7
    labels = (
        (features[:, 1] * features[:, 3] > 0) & (abs(features[:, 0]) < 0.8)
    ).astype(float)

    def accuracy(model) -> float:
        return np.mean((model.predict(features[4000:]) > 0.5) == labels[4000:])

    main_effects_model = fit_additive_model(
        features[:4000], labels[:4000], BoostingConfig(pairs=0)
    )
    interaction_model = fit_additive_model(
        features[:4000], labels[:4000], BoostingConfig(pairs=1)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        0.55 < accuracy(main_effects_model) < 0.7 and accuracy(interaction_model) > 0.95
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (n, random_text(n, 40) if n % 2 else random_text(n, 40).upper())
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(40)] + [(1, 1), (3, None), (None, 0), (5000, 0)]
    features_df = materialize(
        extract_text_features(documents(spark, rows + EDGE_CASE_ROWS))
    )
    model = fit_quality(features_df, create_literal_df(spark, labels, LABELS_SCHEMA))
    scored_rows = score_quality(features_df, model).collect()
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores = dict(scored_rows)
    assert [round(scores[n]) for n in range(40, 60)] == [0, 1] * 10
    assert scores[906] == scores[907]


def test_training_set_is_capped_at_max_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_additive_model", lambda rows, *_: len(rows))
    features_df = extract_text_features(
        documents(spark, [(n, "a") for n in range(500)])
    )
    labels_df = create_literal_df(spark, [(n, 1) for n in range(500)], LABELS_SCHEMA)
    assert fit_quality(features_df, labels_df, max_rows=50) == 50


def test_handles_empty_documents_or_labels(spark):
    features_df = extract_text_features(documents(spark, [(1, "")]))
    model = fit_quality(features_df, create_literal_df(spark, [], LABELS_SCHEMA))
    assert score_quality(features_df, model).collect() == [(1, 0.5)]
    assert score_quality(
        extract_text_features(empty_documents_df(spark)), model
    ).isEmpty()


def test_held_out_recall_meets_threshold_for_each_class(spark, sample_dir):
    predictions = collect_by_doc_id(quality_scores(spark, sample_dir))
    assert len(predictions) == len(read_rows(sample_dir, "documents", "doc_id"))
    for doc_id, row in predictions.items():
        assert (row["held_out"], row["predicted"]) == (
            assign_fold(doc_id, 5) == 0,
            row["score"] >= 0.3,
        )
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    for expected_label in (0, 1):
        held_out_ids = [
            n
            for n, label in labels
            if label == expected_label and predictions[n]["held_out"]
        ]
        assert (
            np.mean(
                [predictions[n]["predicted"] == expected_label for n in held_out_ids]
            )
            >= 0.85
        )
