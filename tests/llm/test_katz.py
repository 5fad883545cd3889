"""Test Katz scores against a recursive reference model that is verified to be normalised."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest

from gantryflow.llm.katz import (
    MIN_DISCOUNT,
    KatzModel,
    fit_katz,
    compute_good_turing_discounts,
    score_texts,
)
from gantryflow.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    assign_fold,
    empty_documents_df,
    read_rows,
)

START, END, UNKNOWN = "start", "end", "unknown"


def tokens_of(text: str | None) -> tuple:
    return (START, *(text or "").encode().lower().split(), END)


class ReferenceKatz:
    """In-memory Katz backoff model, implemented directly from the definition."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        counts_of_counts = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for i in range(1, len(tokens)):
                for size in range(min(order, i + 1)):
                    self.followers[tokens[i - size : i]][tokens[i]] += 1
        for history, counts in self.followers.items():
            counts_of_counts[len(history)].update(counts.values())
        self.shares = [
            compute_good_turing_discounts([counts_of_counts[n][c] for c in range(9)])
            for n in range(order)
        ]
        self.seen, self.backoff = cache(self._seen), cache(self._backoff)

    def _seen(self, history: tuple) -> dict:
        counts = self.followers[history]
        discounts = self.shares[len(history)]
        total = counts.total()
        return {
            word: count * discounts[min(count, 6)] / total
            for word, count in counts.items()
        }

    def _backoff(self, history: tuple) -> float:
        seen = self.seen(history)
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in seen) if history else 0
        )
        return (1 - sum(seen.values())) / (1 - lower_order_mass)

    def probability(self, history: tuple, word: object) -> float:
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.backoff(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def score(self, text: str | None) -> float:
        tokens = tokens_of(text)
        histories = (
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        )
        return sum(map(log10, map(self.probability, histories, tokens[1:])))


def test_discounted_mass_equals_singleton_mass():
    counts_of_counts = np.array([0, 1000, 400, 220, 140, 100, 75, 58])
    discounts = compute_good_turing_discounts(counts_of_counts)
    assert discounts[1] == pytest.approx((0.8 - 0.45) / (1 - 0.45))
    assert (np.arange(6) * counts_of_counts[:6]) @ (1 - discounts[:6]) == pytest.approx(
        counts_of_counts[1]
    )
    assert discounts[-1] == 1 - MIN_DISCOUNT
    assert compute_good_turing_discounts([0, 9, 0, 0, 0, 0, 0])[1:3].tolist() == [
        0.5,
        0.75,
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_normalised_reference_model(spark, order):
    rng = random.Random(10)
    words = [f"W{n}" for n in range(300)]
    weights = [1 / (n + 1) ** 1.5 for n in range(300)]
    rows = [(n, " ".join(rng.choices(words, weights, k=n % 40))) for n in range(300)]
    train_rows = [
        *rows[:200],
        *[(400, "always so")] * 9,
        *EDGE_CASE_ROWS[:5],
        *EDGE_CASE_ROWS[-2:],
    ]
    eval_rows = [*rows[150:], (401, "always w1 so"), *EDGE_CASE_ROWS]
    reference = ReferenceKatz([text for _, text in train_rows], order)
    for history in [
        (START,),
        (b"always",),
        (b"w0", b"w1"),
        (START, b"w0", b"w0"),
        (UNKNOWN,),
    ]:
        vocabulary = [*reference.followers[()], UNKNOWN]
        total_mass = sum(
            reference.probability(history[: order - 1], word) for word in vocabulary
        )
        assert total_mass == pytest.approx(1, abs=1e-12)

    model = fit_katz(documents(spark, train_rows), order, block_bytes=4000)
    assert model.shards > 2
    actual = sorted(
        score_texts(documents(spark, eval_rows), model, block_bytes=20_000).collect()
    )
    expected = [reference.score(text) for _, text in sorted(eval_rows)]
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-9)


def test_save_and_load_preserves_scores(spark, out_dir):
    texts = ["a b a c", "b a"]
    fit_katz(documents(spark, enumerate(texts))).save(out_dir)
    scored = score_texts(
        documents(spark, [(1, "c b a d")]), KatzModel.load(spark, out_dir)
    )
    assert scored.first().score == pytest.approx(
        ReferenceKatz(texts, 2).score("c b a d")
    )


def test_handles_empty_input(spark):
    model = fit_katz(empty_documents_df(spark))
    assert score_texts(empty_documents_df(spark), model).isEmpty()
    assert score_texts(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_sample_corpus_matches_reference_model(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    reference = ReferenceKatz(
        [text for doc_id, text in rows if assign_fold(doc_id, 7) != 2], 2
    )
    counts = reference.followers[()]
    actual = collect_by_doc_id(language_model_scores(spark, sample_dir))
    total_tokens = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens_of(text)[1:]]
        laplace_score = sum(
            log10((n + 1) / (total_tokens + len(counts) + 1)) for n in token_counts
        )
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "held_out": assign_fold(doc_id, 7) == 2,
            "n_tokens": len(token_counts),
            "n_known": np.count_nonzero(token_counts),
            "train_tokens": total_tokens,
            "base_score": pytest.approx(laplace_score),
            "score": pytest.approx(reference.score(text)),
        }
