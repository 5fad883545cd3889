"""N-gram language model with Katz backoff (Katz, 1987), for scoring text likelihood.

Small counts are discounted with Good-Turing. Each history's leftover probability mass goes to the
words never seen after it, in proportion to their probability at the next lower order. Each
history's backoff weight is computed from all its continuations, so its probabilities sum to one.
The leftover unigram mass is the probability of an unknown word. No n-grams are pruned.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gantryflow.functions.values import total
from gantryflow.llm import ngrams
from gantryflow.llm.arrays import lengths_to_offsets, find_run_bounds
from gantryflow.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    get_group_key,
    encode_messages,
    decode_messages,
)
from gantryflow.llm.texts import estimate_partition_count, select_texts
from gantryflow.sources import folders
from gantryflow.sources.scratch import Workspace

BLOCK_BYTES = 8 << 20

# Larger counts are treated as reliable.
MAX_DISCOUNTED_COUNT = 5

# Discount every count by at least this fraction so that unseen words never get zero probability.
MIN_DISCOUNT = 1e-4


def compute_good_turing_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Return the discount ratios (fractions retained) for n-gram counts of 0, 1, ...

    The last ratio applies to all larger counts. If ``count_of_counts`` is too irregular to give
    ratios in (0, 1], the cutoff is lowered; failing that, 0.5 is subtracted from each small count.
    """
    count_of_counts = np.array(count_of_counts, float)
    ratios = np.ones(MAX_DISCOUNTED_COUNT + 2)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if (
            count_of_counts[counts].all()
            and (
                correction := (cutoff + 1)
                * count_of_counts[cutoff + 1]
                / count_of_counts[1]
            )
            < 1
        ):
            turing_ratios = (
                (counts + 1)
                * count_of_counts[counts + 1]
                / (counts * count_of_counts[counts])
            )
            katz_ratios = (turing_ratios - correction) / (1 - correction)
            if ((katz_ratios > 0) & (katz_ratios <= 1)).all():
                ratios[counts] = katz_ratios
                break
    else:
        ratios[1:-1] -= 0.5 / np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    return np.minimum(ratios, 1 - MIN_DISCOUNT)


def _discount_counts(counts: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    return counts * ratios[np.minimum(counts, len(ratios) - 1)]


@dataclass(frozen=True)
class NgramSummary:
    """Counts, discount ratios (``shares``) and leftover mass (``freed``) for one n-gram order."""

    total: int
    distinct: int
    shares: np.ndarray
    freed: float


def _summarize_ngrams(table: DataFrame) -> NgramSummary:
    sums = (total(col("tally")[count]) for count in range(ngrams.MAX_TALLIED_COUNT + 1))
    n_tokens, *count_of_counts = table.agg(total("total"), *sums).first()
    ratios = compute_good_turing_discounts(count_of_counts)
    low_count_mass = np.arange(len(ratios)) * count_of_counts[: len(ratios)]
    leftover_mass = low_count_mass @ (1 - ratios) + (
        n_tokens - low_count_mass.sum()
    ) * (1 - ratios[-1])
    return NgramSummary(
        n_tokens,
        sum(count_of_counts),
        ratios,
        leftover_mass / n_tokens if n_tokens else 1.0,
    )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model, with a sharded table and a summary for each n-gram order starting at 1."""

    shards: int
    tables: tuple[DataFrame, ...]
    summaries: tuple[NgramSummary, ...]

    def save(self, path: str) -> None:
        """Save the model to a new directory so that other applications can load it for scoring."""
        for order, table in enumerate(self.tables, 1):
            table.write.partitionBy("shard").parquet(f"{path}/order-{order}")
        summaries = [
            vars(summary) | {"shares": summary.shares.tolist()}
            for summary in self.summaries
        ]
        metadata_json = json.dumps({"shards": self.shards, "summaries": summaries})
        folders.write_text_file(
            self.tables[0].sparkSession, f"{path}/model.json", metadata_json
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written to ``path`` by ``save``."""
        if (
            metadata_json := folders.read_text_file(spark, f"{path}/model.json")
        ) is None:
            raise FileNotFoundError(f"there is no model at {path}")
        metadata = json.loads(metadata_json)
        summaries = [
            NgramSummary(**s | {"shares": np.array(s["shares"])})
            for s in metadata["summaries"]
        ]
        paths = (f"{path}/order-{i + 1}" for i in range(len(summaries)))
        tables = map(spark.read.schema(MESSAGE_SCHEMA).parquet, paths)
        return cls(metadata["shards"], tuple(tables), tuple(summaries))


def _map_shards(
    table: DataFrame, transform: Callable[[Columns, int], pa.Table]
) -> DataFrame:
    """Map each shard's n-grams and id to messages with ``transform``, without a shuffle."""

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            pa.table(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        ):
            yield from transform(
                decode_messages(row), get_group_key(row, "shard")
            ).to_batches()

    return table.mapInArrow(transform_partition, MESSAGE_SCHEMA)


def _drop_training_columns(stored: Columns, shard: int) -> pa.Table:
    """Encode a shard without the columns that are only needed for fitting."""
    column_names = ("context", "word", "count", "backoff")
    return encode_messages(
        {name: stored[name] for name in column_names if name in stored}, 0, shard
    )


def _with_backoff(
    histories: DataFrame,
    continuations: DataFrame,
    lower_summary: NgramSummary,
    higher_summary: NgramSummary,
    shards: int,
) -> DataFrame:
    """Add log10 ``backoff`` weights to a table, computed from the next higher order's table."""

    def sum_by_history(stored: Columns, source_shard: int) -> pa.Table:
        context_starts, _ = find_run_bounds(stored["context"])
        row_indices, shard = np.divmod(stored["context"][context_starts], shards)
        sort_indices = np.argsort(shard, kind="stable")
        masses = {
            "freed": stored["count"]
            - _discount_counts(stored["count"], higher_summary.shares),
            "taken": _discount_counts(stored["suffix_count"], lower_summary.shares),
        }
        sums = {
            name: np.add.reduceat(mass, context_starts)[sort_indices]
            for name, mass in masses.items()
        }
        return encode_messages(
            sums | {"row": row_indices[sort_indices]}, source_shard, shard[sort_indices]
        )

    def compute_backoff_weights(shard_rows: pa.Table, messages: pa.Table) -> pa.Table:
        stored = decode_messages(shard_rows)
        partial_sums = decode_messages(messages)
        n_histories = len(stored["count"])
        leftover_mass, seen_mass = (
            np.bincount(partial_sums["row"], partial_sums[name], n_histories)
            for name in ("freed", "taken")
        )
        unseen_lower_prob = 1 - seen_mass / stored.get(
            "suffix_count", lower_summary.total
        )
        weight = np.where(
            leftover_mass > 0, leftover_mass / stored["count"] / unseen_lower_prob, 1.0
        )
        return _drop_training_columns(
            stored | {"backoff": np.log10(weight)}, get_group_key(shard_rows, "shard")
        )

    sums = _map_shards(continuations, sum_by_history).groupBy("shard")
    return (
        histories.groupBy("shard")
        .cogroup(sums)
        .applyInArrow(compute_backoff_weights, MESSAGE_SCHEMA)
    )


def fit_katz(
    docs: DataFrame, order: int = 2, block_bytes: int = BLOCK_BYTES
) -> KatzModel:
    """Fit a model by counting n-grams of up to ``order`` tokens and computing backoff weights.

    Duplicate rows are each counted, and a null or empty text is a single boundary token. Tables are
    stored in the shared checkpoint directory, with one shard per ``block_bytes`` of training text.
    """
    texts = select_texts(docs)
    shards = estimate_partition_count(texts, block_bytes)
    with Workspace() as workspace:
        tokenised_df = workspace.store(ngrams.tokenise(texts, shards, block_bytes))
        block_messages, requests = ngrams.get_block_messages(
            tokenised_df
        ), ngrams.get_unigram_messages(tokenised_df)
        count_tables = []
        for current_order in range(1, order):
            count_tables.append(workspace.store(ngrams.count_ngrams(requests)))
            responses = ngrams.look_up_ngrams(
                requests, count_tables[-1], current_order, shards, ["id", "count"]
            )
            block_messages = block_messages.unionByName(workspace.store(responses))
            requests = ngrams.build_ngram_messages(
                block_messages, current_order + 1, shards, with_counts=True
            )
        count_tables.append(workspace.store(ngrams.count_ngrams(requests)))
        workspace.free(tokenised_df)
        summaries = tuple(map(_summarize_ngrams, count_tables))
        backoff_tables = [
            workspace.result(
                _with_backoff(*count_tables[i : i + 2], *summaries[i : i + 2], shards)
            )
            for i in range(order - 1)
        ]
        highest_order_table = workspace.result(
            _map_shards(count_tables[-1], _drop_training_columns)
        )
    return KatzModel(shards, (*backoff_tables, highest_order_table), summaries)


def _compute_log_probabilities(
    block: ngrams.TokenBlock, summaries: Sequence[NgramSummary]
) -> np.ndarray:
    """Return each token's log10 probability at the highest order, backing off recursively."""
    order, summary = len(summaries), summaries[-1]
    counts = block.value(order, "count")
    if order == 1:
        log_probs = np.full(len(counts), np.log10(summary.freed))
        history_counts = np.full(len(counts), summary.total)
    else:
        log_probs = block.history(order - 1, "backoff") + _compute_log_probabilities(
            block, summaries[:-1]
        )
        history_counts = block.history(order - 1, "count")
    is_seen = counts > 0
    log_probs[is_seen] = np.log10(
        _discount_counts(counts[is_seen], summary.shares) / history_counts[is_seen]
    )
    return log_probs


def score_texts(
    docs: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the untruncated text, including its final boundary token;
    ``base_score`` is the same under an add-one smoothed unigram baseline. A null or empty text has
    only the boundary token. A model fitted on no data treats every word as unknown and scores
    every text 0.
    """
    shards, summaries = model.shards, model.summaries

    def score_block(messages: pa.Table) -> pa.Table:
        block = ngrams.TokenBlock(messages, shards)
        unigram_summary = summaries[0]
        doc_starts = lengths_to_offsets(block.lengths)[:-1]
        counts = block.value(1, "count")
        baseline_log_probs = np.log10(
            (counts + 1) / (unigram_summary.total + unigram_summary.distinct + 1)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
                "base_score": np.add.reduceat(baseline_log_probs, doc_starts),
                "score": np.add.reduceat(
                    _compute_log_probabilities(block, summaries), doc_starts
                ),
            }
        )

    with Workspace() as workspace:
        tokenised_df = workspace.store(
            ngrams.tokenise(select_texts(docs), shards, block_bytes)
        )
        block_messages, requests = ngrams.get_block_messages(
            tokenised_df
        ), ngrams.get_unigram_messages(tokenised_df)
        for order, table in enumerate(model.tables, 1):
            column_names = (
                ["count", "id", "backoff"] if order < len(model.tables) else ["count"]
            )
            with Workspace() as step_workspace:
                if order > 1:
                    requests = ngrams.build_ngram_messages(
                        block_messages, order, shards, with_counts=False
                    )
                    requests = step_workspace.store(requests)
                responses = ngrams.look_up_ngrams(
                    requests, table, order, shards, column_names
                )
                block_messages = block_messages.unionByName(workspace.store(responses))
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        return workspace.result(
            block_messages.groupBy("block").applyInArrow(score_block, schema)
        )
