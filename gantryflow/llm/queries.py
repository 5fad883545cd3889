"""Queries that run each corpus operator on a data directory, with one summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    col,
    length,
    lit,
    sha2,
    size,
)

from gantryflow.llm.bpe import Codec, encode_texts
from gantryflow.llm.fuzzy_lines import drop_duplicate_lines
from gantryflow.llm.host_rules import apply_rules
from gantryflow.llm.katz import fit_katz, score_texts
from gantryflow.llm.language import fit_languages, identify_languages
from gantryflow.llm.near_duplicates import group_near_duplicates
from gantryflow.llm.phrase_index import find_contamination
from gantryflow.llm.quality import fit_quality, score_quality, extract_text_features
from gantryflow.llm.repeats import remove_repeats
from gantryflow.llm.texts import in_fold, read_corpus_table
from gantryflow.sources.scratch import materialize

# Documents scoring at or above this threshold are classified as high quality.
QUALITY_THRESHOLD = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_length(col_name: str) -> Column:
    return size(col_name).cast("long")


def _array_digest(col_name: str) -> Column:
    return sha2(array_join(col(col_name).cast("array<string>"), ","), 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, training on three of four folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_length("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def fuzzy_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return drop_duplicate_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        _array_length("dropped_lines").alias("n_dropped"),
        "dropped_lines",
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed rules, host status and ``kept`` flag."""
    base_rules = array(lit("too_short"), lit("repetitive"))
    return apply_rules(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        *("kept", "failed_rules", "host", "host_failure_rate", "host_rejected"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_texts(
        _read_documents(spark, data_dir), Codec.load(), round_trip=True
    ).select(
        "doc_id",
        _array_length("ids").alias("n_tokens"),
        _array_digest("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and the number of matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        _array_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the kept representative."""
    clusters = group_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of four of five folds."""
    features = materialize(extract_text_features(_read_documents(spark, data_dir)))
    held_out = in_fold(0, 5)
    model = fit_quality(
        features, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(features, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = fit_katz(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summaries[0].total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
