"""A positional inverted index, and benchmark decontamination with it. Built-in functions only.

The index is a table of postings (``term``, ``doc_id``, ``position``). It is sharded by document and
sorted by term within each shard, so building it needs no shuffle and no term's list lies in one
task. A phrase is found by shifting the list of its rarest term to where the phrase would start,
and intersecting that with the shifted lists of its other terms.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from gantryflow.llm.texts import sanitize_text, split_words, select_texts
from gantryflow.operators.joins import MOST_BROADCAST_ROWS, bloom_semi_join
from gantryflow.sources.scratch import Workspace

# All of ASCII but its letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _hash_term(word: Column) -> Column:
    """The 64-bit number of a word, in which only A to Z are folded to lower case."""
    folded = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = octet_length(word) == length(word)
    return xxhash64(when(is_ascii, lower(word)).otherwise(folded))


def extract_terms(text: Column) -> Column:
    """A text as the array of terms that ``find_phrases`` looks for."""
    return transform(split_words(text, SEPARATORS), _hash_term)


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """The index of all words, ready to be stored. A text without words has one null posting."""
    words = posexplode_outer(split_words("text", SEPARATORS)).alias("position", "word")
    term = when(col("word").isNotNull(), _hash_term(col("word")))
    entries = select_texts(docs).select("doc_id", words)
    return entries.select(
        term.alias("term"), "doc_id", "position"
    ).sortWithinPartitions("term")


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each term's ``offset`` and ``rank`` by rarity, in the phrases whose terms all occur."""
    slots = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    frequencies = bloom_semi_join(index, slots.select("term")).groupBy("term").count()
    phrase = Window.partitionBy("phrase_id")
    return (
        slots.join(frequencies, "term")
        .withColumn("rank", row_number().over(phrase.orderBy("count", "offset")))
        .withColumn("occurring", count("*").over(phrase))
        .where(col("occurring") == col("length"))
        .drop("count", "occurring")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """All matches of phrases (a unique ``phrase_id`` and its ``terms``) in a stored index.

    Returns ``phrase_id``, ``length``, ``doc_id``, ``start`` (in words from 0) and ``distance``.
    The phrase is laid over an occurrence of its rarest term, and every other term has to occur at
    most ``slop`` words from its place. ``distance`` is the largest such shift, so 0 marks an exact
    match. Overlapping matches all count, and a phrase without terms has none.
    """
    match = ["phrase_id", "length", "doc_id", "start"]
    rank = col("rank")
    with Workspace() as work:
        slots = work.store(_rank_terms_by_rarity(index, phrases))
        are_few = slots.count() <= MOST_BROADCAST_ROWS

        def chosen(ranks: Column, *columns: str) -> DataFrame:
            some = slots.where(ranks).select("phrase_id", "term", "offset", *columns)
            return broadcast(some) if are_few else some

        def lists(ranks: Column) -> DataFrame:
            return bloom_semi_join(index, slots.where(ranks).select("term"))

        def intersect(matches: DataFrame, ranks: Column, needed: Column) -> DataFrame:
            expected = (
                matches.join(chosen(ranks), "phrase_id")
                .withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
                .withColumn("position", col("start") + col("offset") + col("shift"))
            )
            # Long lists are cut down to the documents still in question before they are shuffled.
            present = bloom_semi_join(
                lists(ranks), matches.where(needed > 0).select("doc_id")
            )
            confirmed = (
                expected.join(present, ["doc_id", "position", "term"], "semi")
                .groupBy(*match, "offset")
                .agg(F.min(greatest("distance", F.abs("shift"))).alias("distance"))
                .groupBy(*match)
                .agg(F.max("distance").alias("distance"), count("*").alias("found"))
                .where(col("found") == needed)
            )
            return matches.where(needed <= 0).unionByName(confirmed.drop("found"))

        anchored = (
            lists(rank == 1)
            .join(chosen(rank == 1, "length"), "term")
            .withColumns({"start": col("position") - col("offset"), "distance": lit(0)})
        )
        matches, others = (
            work.store(anchored.select(*match, "distance")),
            col("length") - 1,
        )
        matches = work.store(intersect(matches, rank == 2, least(others, lit(1))))
        return work.result(intersect(matches, rank > 2, others - 1).distinct())


def _build_benchmark_phrases(benchmark: DataFrame, size: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"),
        extract_terms(sanitize_text("text")).alias("terms"),
    )
    starts = sequence(lit(1), greatest(F.size("terms") - size + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("terms", start, size))
    cut = items.select("item_id", explode(windows).alias("terms"))
    return cut.withColumn("phrase_id", xxhash64("terms"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, the sorted ``item_ids`` found, and ``contaminated``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of a benchmark item,
    or of all words of a shorter item. A document is contaminated if it has a hit and at least
    ``min_percent`` of its words are hit. Null and empty texts have no words; an item without an id
    hits words but is not listed; repeated documents and items count once. Texts of any length are
    indexed whole.
    """
    with Workspace() as work:
        index = work.store(build_inverted_index(docs))
        windows = work.store(_build_benchmark_phrases(benchmark, window))
        matches = find_phrases(index, windows.select("phrase_id", "terms").distinct())
        end = col("start") + col("length")
        along = Window.partitionBy("doc_id").orderBy("start")
        covered = F.max(end).over(along.rowsBetween(Window.unboundedPreceding, -1))
        hits = (
            matches.join(windows.drop("terms"), "phrase_id")
            .withColumn("new_words", greatest(end - greatest("start", covered), lit(0)))
            .groupBy("doc_id")
            .agg(
                F.sum("new_words").alias("n_hit"),
                collect_set("item_id").alias("item_ids"),
            )
        )
        lengths = index.groupBy("doc_id").agg(
            (F.max("position") + 1).cast("long").alias("n_words")
        )
        n_hit, n_words = col("n_hit"), col("n_words")
        return work.result(
            lengths.join(hits, "doc_id", "left")
            .fillna(0, ["n_words", "n_hit"])
            .withColumn("item_ids", sort_array(coalesce("item_ids", array())))
            .withColumn(
                "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
            )
        )
