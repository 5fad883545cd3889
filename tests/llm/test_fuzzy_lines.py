"""Test fuzzy line deduplication against brute-force pairwise comparison."""

import random
from collections.abc import Callable, Iterator
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    lit,
    raise_error,
    split,
    transform,
    xxhash64,
)

from gantryflow.llm import fuzzy_lines
from gantryflow.llm.fuzzy_lines import (
    drop_duplicate_lines,
    duplicate_lines,
    fingerprint_lines,
)
from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.scratch import Workspace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    perturb_words,
    empty_documents_df,
    random_text,
    find_connected_components,
)
from tests.support import sorted_rows


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for left_char in left:
        row = [prev_row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[i] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def is_similar(left: str, right: str) -> bool:
    return 5 * edit_distance(left, right) <= max(len(left), len(right))


def join_row_counts(plan) -> Iterator[int]:
    """Yield the output row count of each join in an executed plan."""
    if plan.nodeName().endswith("Join"):
        yield plan.metrics().apply("numOutputRows").value()
    for n in range(plan.children().size()):
        yield from join_row_counts(plan.children().apply(n))


def fail_if_evaluated(result_type: str) -> Callable[..., Column]:
    """Return a stub for an expensive expression that fails the job if evaluated for any row."""
    return lambda *_: raise_error(lit("the costly way was taken")).cast(result_type)


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    sizes = (1, 2, 7, 9000, 70_000, *[300] * 300)
    docs = documents(spark, [(size, random_text(size, size)) for size in sizes])
    hashes = transform(array_distinct(split("text", " ")), lambda word: xxhash64(word))
    word_hashes = dict(docs.select("doc_id", hashes).collect())
    actual = sorted_rows(fingerprint_lines(docs), "doc_id", "simhash")
    assert [doc_id for doc_id, _ in actual] == sorted(set(sizes))
    for doc_id, simhash in actual:
        for bit in range(64):
            votes = sum(word_hash >> bit & 1 for word_hash in word_hashes[doc_id])
            assert simhash >> bit & 1 == (2 * votes > len(word_hashes[doc_id]))


def test_sketch_contains_smallest_distinct_hashes_in_order(spark):
    lines = [
        "ab",
        "la " * 200 + "end",
        random_text("sketch", 80),
        random_text("wide", 20, "岚山汀é"),
    ]
    padded = {line: f" {line} ".encode() for line in lines}
    rows = [
        (line, b[n : n + 8])
        for line, b in padded.items()
        for n in range(max(len(b) - 7, 1))
    ]
    ngrams = create_literal_df(spark, rows, "line string, gram binary")
    hashed = ngrams.groupBy("line").agg(collect_set(xxhash64("gram")).alias("hashes"))
    for hashes, sketch in hashed.select(
        "hashes", fuzzy_lines._sketch(col("line"))
    ).collect():
        assert sketch == sorted(hashes)[:32]


def test_prefiltered_sketch_matches_full_sketch(spark):
    lines = [random_text(n, n, "abcdé岚🙂") for n in (*range(1, 120), 9000)]
    lines += ["a", *(" ".join([random_text(n, n)] * 40) for n in (1, 5, 30))]
    # Duplicate document ids can give a single node several different texts.
    rows = [(n // 2, line) for n, line in enumerate(lines)]
    df = create_literal_df(spark, rows, "node long, wording string")
    sketched = fuzzy_lines._with_sketches(df).select("node", "wording", "sketch")
    expected = df.select("*", fuzzy_lines._sketch(df.wording))
    assert sorted(sketched.collect()) == sorted(expected.collect())


def test_typical_lines_are_sketched_without_full_sort(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_sketch", fail_if_evaluated("array<long>"))
    lines = [random_text(n, 40) for n in range(10)]
    duplicates = duplicate_lines(
        documents(spark, enumerate([*lines, perturb_words(lines[3], 5, 20)]))
    )
    assert sorted_rows(duplicates, "doc_id", "kept_doc_id") == [(10, 3)]


def test_prefix_suffix_filter_prunes_false_positive_pivot_matches(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_edits_piece_by_piece", fail_if_evaluated("int"))
    # Both pairs differ in one long word, and share fewer than LIKELY_BUCKETS buckets.
    lines = [
        f"{random_text(n // 2, 12)} {random_text(n + 50, 8).replace(' ', '')}"
        for n in range(4)
    ]
    assert duplicate_lines(documents(spark, enumerate(lines))).isEmpty()


def test_short_lines_get_one_bucket_key_per_word_or_character_deletion(spark):
    lines = [
        "a",
        "so so good",
        "the unabridged",
        *(random_text(n, n, "abé岚🙂") for n in range(1, 27)),
    ]
    rows = []
    for line in lines:
        words = line.split(" ")
        word_deletions = (
            " ".join(words[:n] + words[n + 1 :]) for n in range(len(words))
        )
        variants = {
            line,
            *(
                v
                for v in word_deletions
                if len(words) <= 24 and 2 * len(v) >= len(line)
            ),
        }
        variants |= {
            line[:n] + line[n + 1 :] for n in range(len(line)) if len(line) <= 40
        }
        rows += [(line, variant) for variant in variants]
    by_line = create_literal_df(spark, rows, "line string, variant string").groupBy(
        "line"
    )
    hashed = by_line.agg(collect_list(xxhash64("variant")))
    for _, hashes, keys in hashed.select(
        "*", fuzzy_lines._deletion_buckets(hashed.line)
    ).collect():
        assert sorted(keys) == sorted(hashes)


def test_clusters_match_brute_force_even_with_dissimilar_pivot(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "LINES_PER_TILE_SIDE", 7)
    rng, words, lines = random.Random(2), random_text("drift", 12).split(), []
    for step in range(56):
        for i in rng.sample(range(11), 5 if step % 8 == 0 else 1):
            words[i : i + 2] = words[i + 1], words[i]
        lines += [" ".join(words), perturb_words(" ".join(words), step % 12)]
    lines = list(dict.fromkeys(lines))
    docs = documents(spark, enumerate(lines))
    ids = range(len(lines))
    edges = ((a, b) for a, b in combinations(ids, 2) if is_similar(lines[a], lines[b]))
    components = find_connected_components(ids, edges)
    assert 3 < len(set(components.values())) < len(lines) - 20
    actual = sorted_rows(duplicate_lines(docs), "doc_id", "kept_doc_id")
    assert actual == sorted(
        (node, root) for node, root in components.items() if node != root
    )


def test_shared_passage_does_not_cause_join_explosion(spark, monkeypatch, configure):
    # AQE would remove a join with empty output from the plan.
    configure("spark.sql.adaptive.enabled", False)
    # The quotation and its surrounding text are synthetic.
    lines = [
        f"{random_text(n, 8)} {random_text('quotation', 16)} {random_text(-n, 8)}"
        for n in range(1, 301)
    ]
    lines.append(perturb_words(lines[7], 2, 30))
    row_counts, original_store = [], Workspace.store

    def store_with_join_metrics(workspace, df):
        if "target" in df.columns:
            df.collect()
            row_counts.extend(join_row_counts(df._jdf.queryExecution().executedPlan()))
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", store_with_join_metrics)
    duplicates = duplicate_lines(documents(spark, enumerate(lines)))
    assert sorted_rows(duplicates, "doc_id", "kept_doc_id") == [(300, 7)]
    assert 0 < max(row_counts) < 10 * len(lines)


def test_prefix_suffix_filter_rejects_shared_passages_and_keeps_similar_pairs(spark):
    # The lines and their typos are synthetic.
    rng, similar = random.Random(3), []
    for seed in range(200):
        line = random_text(seed, seed % 12 + 1, "abé岚🙂")
        mistyped = "".join(
            rng.choices([c, "", "b", c + "a"], [20, 1, 1, 1])[0] for c in line
        )
        similar.append((line, mistyped, edit_distance(line, mistyped), True))
    quote = random_text("quotation", 30)
    left = random_text("one", 40)[:99]
    right = random_text("other", 40)[:99]
    dissimilar = [
        (quote + left, quote + right, 58, False),
        (left + quote, right + quote, 58, False),
    ]
    pairs = create_literal_df(
        spark,
        similar + dissimilar,
        "one string, other string, edits int, close boolean",
    )
    within_distance = fuzzy_lines._ends_within_distance(
        pairs.one, pairs.other, pairs.edits
    )
    assert pairs.where(within_distance == pairs.close).count() == len(
        similar + dissimilar
    )


def test_edited_lines_of_any_length_are_duplicates_iff_similar(spark):
    # The lines and their typos are synthetic.
    rng, pairs = random.Random(5), []
    for seed, size in enumerate((1, 2, 3, 5, 10, 15, 30, 60, 100) * 8):
        replaced, shortened, mistyped = (
            random_text((seed, n), size).split() for n in range(3)
        )
        i = rng.randrange(size)
        pairs += [
            (
                " ".join(replaced),
                " ".join([*replaced[:i], random_text(seed, 1), *replaced[i + 1 :]]),
            ),
            (" ".join(shortened), " ".join(shortened[:i] + shortened[i + 1 :])),
            (
                " ".join(mistyped),
                perturb_words(" ".join(mistyped), *range(i % 15, size, 15)),
            ),
        ]
    unspaced = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(80))
    pairs.append((unspaced, unspaced[:20] + unspaced[23:60] + "山" + unspaced[60:]))
    docs = documents(spark, enumerate(line for pair in pairs for line in pair))
    expected = [(2 * n + 1, 2 * n) for n, pair in enumerate(pairs) if is_similar(*pair)]
    assert 150 < len(expected) < len(pairs) - 20
    assert sorted_rows(duplicate_lines(docs), "doc_id", "kept_doc_id") == expected


def test_distance_upper_bound_holds_and_is_tight_for_long_repetitive_lines(spark):
    repeated = " ".join([random_text("chant", 30)] * 100)
    long_pairs = [
        (repeated, perturb_words(repeated, *range(5, 3000, 37))),
        (repeated[100:], repeated),
    ]
    lines = [random_text(n, n) for n in range(1, 60, 7)]
    short_pairs = [
        *combinations(lines, 2),
        *((line, perturb_words(line, 0)) for line in lines),
    ]
    pairs = create_literal_df(
        spark, long_pairs + short_pairs, "one string, other string"
    )
    bound = fuzzy_lines._edits_piece_by_piece(pairs.one, pairs.other)
    bounds = {
        (left, right): edits
        for left, right, edits in pairs.select("*", bound).collect()
    }
    assert all(bounds[pair] >= edit_distance(*pair) for pair in short_pairs)
    assert all(0 < bounds[pair] < len(repeated) / 10 for pair in long_pairs)


def test_distance_upper_bound_skips_exact_distance_for_unrelated_lines(spark):
    left = random_text("one", 100)
    right = random_text("other", 100)
    pair = create_literal_df(spark, [(left, right)], "one string, other string")
    (bound,) = pair.select(
        fuzzy_lines._edits_piece_by_piece(pair.one, pair.other)
    ).first()
    assert bound == max(len(left), len(right)) > edit_distance(left, right)


def test_long_repetitive_duplicates_match_without_full_edit_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(fuzzy_lines, "_is_within", fail_if_evaluated("boolean"))
    # The lines of repeated words are synthetic.
    template = "re ntwh oure esble hetion {} hely onates"
    lines = [
        " ".join(word for word in template.format(variant).split() for _ in range(300))
        for variant in ("th", "thmaoa")
    ]
    duplicates = duplicate_lines(documents(spark, enumerate(lines)))
    assert sorted_rows(duplicates, "doc_id", "kept_doc_id") == [(1, 0)]


def test_trimming_common_prefix_and_suffix_preserves_edit_distance(spark):
    # The lines and their typos are synthetic.
    rng = random.Random(7)
    pairs = [("la la", "la la"), ("la la", "la la la"), ("a", "🙂")]
    for seed in range(150):
        line = " ".join([random_text(seed, seed % 7 + 1, "abé岚🙂")] * (seed % 3 + 1))
        weights = [seed + 1, 1, 1, 1]
        mistyped = "".join(rng.choices([c, "", "b", c + "a"], weights)[0] for c in line)
        pairs.append((line, mistyped))
    rows = [
        (*pair, edit_distance(*pair) - delta, not delta)
        for pair in pairs
        for delta in (0, 1)
    ]
    cases = create_literal_df(
        spark, rows, "one string, other string, edits int, close boolean"
    )
    cases = cases.where("edits >= 0")
    within_distance = fuzzy_lines._middles_within_distance(
        cases.one, cases.other, cases.edits
    )
    assert all(
        expected == actual
        for expected, actual in cases.select("close", within_distance).collect()
    )


def test_drops_only_duplicate_lines(spark):
    unique_line = random_text("own", 20)
    long_line = dict(EDGE_CASE_ROWS)[905]
    cases = {
        1: ("Accept all cookies!\n\n----\nACCEPT,  all cookies\r\n\nend", [3]),
        2: (f"----\n\n{unique_line}\naccept all cookies\n====\n", [0, 3]),
        3: ("cookies all accept", []),
        1000: (f"{perturb_words(long_line, 40, 17_000)}\nlast", [0]),
    }
    rows = [*((doc_id, text) for doc_id, (text, _) in cases.items()), *EDGE_CASE_ROWS]
    dropped_by_doc = {907: [0]} | {
        doc_id: lines for doc_id, (_, lines) in cases.items()
    }
    docs = documents(spark, rows).withColumn("dropped_lines", lit("clash"))
    result = drop_duplicate_lines(docs)
    assert result.columns == docs.columns
    actual = (
        result.where("doc_id IS NOT NULL")
        .select("doc_id", "text", "dropped_lines")
        .collect()
    )
    for row, (doc_id, text) in zip(sorted(actual), sorted(rows), strict=True):
        dropped = dropped_by_doc.get(doc_id, [])
        expected_text = text and "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in dropped
        )
        assert row == (doc_id, expected_text, dropped)


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(empty_documents_df(spark)).isEmpty()
