"""Corpus table loading and column expressions shared by the corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    split,
    transform,
)

from gantryflow.functions.values import ColumnOrName, total
from gantryflow.sources import folders
from gantryflow.sources.tables import table_path

WHITESPACE = r"[\x20\x09-\x0D]+"

# A single file up to this size may be one row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory, repartitioning a single small file across all cores."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    if (
        folders.is_file(spark, path)
        and folders.get_size_bytes(spark, path) <= ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def sanitize_text(col_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def select_with_doc_id(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``doc_id`` and the given columns, dropping rows with a null id."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), *columns
    )


def select_texts(docs: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Select ``doc_id``, the sanitized non-null ``text`` and any extra columns."""
    return select_with_doc_id(docs, sanitize_text("text"), *extra_columns)


def split_words(text: ColumnOrName, separators: str = WHITESPACE) -> Column:
    """Split a text on the ``separators`` regex and drop empty tokens."""
    return array_remove(split(text, separators), "")


def given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if lambdas reuse it."""
    return transform(array(value), func)[0]


def estimate_partition_count(texts: DataFrame, partition_bytes: int) -> int:
    """Return how many partitions of ``partition_bytes`` the ``text`` column needs, at least one."""
    return max(
        1,
        math.ceil(texts.agg(total(octet_length("text"))).first()[0] / partition_bytes),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document's id hashes to ``fold``, out of ``n_folds`` deterministic folds."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold
