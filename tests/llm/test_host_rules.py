"""Test quality rule counts against brute force, and host filtering on synthetic hosts."""

import re
from collections import Counter

import numpy as np
import pytest

from gantryflow.llm.host_rules import apply_rules, fit_beta_prior
from gantryflow.llm.queries import host_quality_verdicts
from gantryflow.sources.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    empty_documents_df,
    random_text,
    read_rows,
)
from tests.support import sorted_rows

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts_by_brute_force(text: str) -> tuple[int, ...]:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_and_thresholds_on_edge_case_rows(spark):
    repeated_phrase = random_text("chorus", 5)
    texts_and_rules = [
        (random_text(0, 9), ["too_short"]),
        (random_text(1, 10), []),
        (f"{repeated_phrase} {random_text(2, 40)}\n{repeated_phrase}", []),
        (f"{repeated_phrase} {random_text(3, 39)}\n{repeated_phrase}", ["repetitive"]),
        ("a a a a a a", ["too_short", "repetitive"]),
        (random_text(5, 20).replace(" ", " | "), ["symbols"]),
        (random_text(6, 40) + "\nx" * 4 + "\n \n \n", ["duplicate_lines"]),
        ("go " * 50_000, ["repetitive"]),
    ]
    rows = [*enumerate(text for text, _ in texts_and_rules), *EDGE_CASE_ROWS]
    result = apply_rules(
        documents(spark, [(*row, None) for row in rows], SOURCED_DOCS_SCHEMA)
    )
    expected = sorted(
        (doc_id, *counts_by_brute_force(text or "")) for doc_id, text in rows
    )
    assert sorted_rows(result, "doc_id", *COUNT_COLUMNS) == expected
    actual = collect_by_doc_id(result)
    for doc_id, (_, rules) in enumerate(texts_and_rules):
        assert (actual[doc_id]["failed_rules"], actual[doc_id]["kept"]) == (
            rules,
            not rules,
        )


def test_drops_passing_pages_only_for_large_low_quality_hosts(spark):
    hosts = {f"site{n}.example": (20, n % 6) for n in range(60)}
    hosts |= {"https://WWW.Spam.example:8080/a?b": (40, 30), "tiny.example": (3, 2)}
    pages = [
        (host, n < failures)
        for host, (size, failures) in hosts.items()
        for n in range(size)
    ]
    rows = [
        (n, "" if fails else random_text(n, 20), host)
        for n, (host, fails) in enumerate(pages)
    ]
    passing = (
        apply_rules(documents(spark, rows, SOURCED_DOCS_SCHEMA))
        .where("size(failed_rules) = 0")
        .collect()
    )
    assert {row.host for row in passing if not row.kept} == {"spam.example"}
    rates = {row.host: row.host_failure_rate for row in passing}
    assert (
        0
        < rates["site0.example"]
        < rates["tiny.example"]
        < 0.5
        < rates["spam.example"]
        < 0.75
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 200, 5000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    hosts = create_literal_df(spark, zip(sizes, failures), "n_docs long, n_failed long")
    assert fit_beta_prior(hosts) == pytest.approx((0.2, 15), rel=0.1)


def test_handles_empty_input(spark):
    assert apply_rules(empty_documents_df(spark)).isEmpty()


def test_sample_corpus_matches_brute_force_and_quality_labels(spark, sample_dir):
    actual = collect_by_doc_id(host_quality_verdicts(spark, sample_dir))
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        row, counts = actual[doc_id], counts_by_brute_force(text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 10 or 100 * counts[-1] > 20 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    assert (
        np.mean([actual[doc_id]["kept"] for doc_id, quality in labels if quality]) > 0.9
    )
