"""Document quality scoring with an additive model trained on surface features of the full text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, shiftrightunsigned, xxhash64

from gantryflow.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from gantryflow.llm.arrays import (
    all_characters,
    chunk_batches,
    to_code_points,
    dictionary_encode_words,
    owners,
    mark_run_starts,
)
from gantryflow.llm.texts import select_with_doc_id, select_texts

CHARACTER_KINDS = (
    "symbol",
    "lower",
    "upper",
    "digit",
    "blank",
    "line_break",
    "stop",
    "shout",
)

FEATURES = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "log_words",
    "log_line_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_pair_share",
    "distinct_line_share",
)


def _build_character_kind_lookup() -> np.ndarray:
    """Map each code point to its index in CHARACTER_KINDS. Uncased letters count as lowercase."""
    characters = all_characters()
    selectors = {
        "lower": np.char.isalpha(characters),
        "upper": np.char.isupper(characters),
        "digit": np.char.isdigit(characters),
        "blank": np.char.isspace(characters),
        "line_break": [ord("\n")],
        "stop": list(map(ord, ".,;:。，、")),
        "shout": list(map(ord, "!?！？")),
    }
    kind_lookup = np.zeros(len(characters), np.uint8)
    for kind, selector in selectors.items():
        kind_lookup[selector] = CHARACTER_KINDS.index(kind)
    return kind_lookup


def _compute_diversity(
    text_idx: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct items and the share of its most frequent item."""
    n_codes = int(codes.max(initial=0)) + 1
    keys, counts = np.unique(text_idx * n_codes + codes, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, keys // n_codes, counts)
    item_counts = np.maximum(np.bincount(text_idx, minlength=n_texts), 1)
    return (
        np.bincount(keys // n_codes, minlength=n_texts) / item_counts,
        max_counts / item_counts,
    )


def _compute_features(
    texts: pa.Array, kind_lookup: np.ndarray
) -> dict[str, np.ndarray]:
    n_texts = len(texts)
    n_kinds = len(CHARACTER_KINDS)
    code_points, offsets = to_code_points(texts)
    bin_idx = (
        np.repeat(np.arange(n_texts) * n_kinds, np.diff(offsets))
        + kind_lookup[code_points]
    )
    kind_counts = (
        np.bincount(bin_idx, minlength=n_texts * n_kinds).reshape(n_texts, n_kinds).T
    )

    vocabulary, word_codes, word_counts = dictionary_encode_words(texts)
    text_idx = owners(word_counts)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[word_codes]
    is_same_text = text_idx[1:] == text_idx[:-1]
    bigrams = pa.array(
        (word_codes[:-1].astype(np.int64) << 32 | word_codes[1:])[is_same_text]
    ).dictionary_encode()
    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, n_texts) / np.maximum(word_counts, 1)

    distinct_word_share, top_word_share = _compute_diversity(
        text_idx, word_codes, n_texts
    )
    return {
        **{
            f"{kind}_share": n / np.diff(offsets)
            for kind, n in zip(CHARACTER_KINDS, kind_counts)
        },
        "log_words": np.log1p(word_counts),
        "log_line_words": np.log1p(word_counts / line_counts),
        "mean_word_length": average_over_words(word_lengths),
        "short_word_share": average_over_words(
            (word_lengths >= 2) & (word_lengths <= 3)
        ),
        "long_word_share": average_over_words(word_lengths > 20),
        "distinct_word_share": distinct_word_share,
        "top_word_share": top_word_share,
        "stutter_share": average_over_words(~mark_run_starts(text_idx, word_codes)),
        "distinct_pair_share": _compute_diversity(
            text_idx[1:][is_same_text], bigrams.indices.to_numpy(), n_texts
        )[0],
        "distinct_line_share": _compute_diversity(
            owners(line_counts), line_codes, n_texts
        )[0],
    }


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full-text FEATURES per row. Values are finite for empty texts too."""
    kind_lookup = _build_character_kind_lookup()

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, 1 << 19):
            features = _compute_features(chunk["text"], kind_lookup)
            columns = {name: features[name].astype(np.float32) for name in FEATURES}
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    schema = ", ".join(["doc_id long", *(f"{name} float" for name in FEATURES)])
    return select_texts(docs).mapInArrow(featurize_batches, schema)


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array([rows[name].to_numpy() for name in FEATURES]).T


def fit_quality(
    features: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model of the ``quality`` label (0 or 1) on stored ``extract_text_features`` output.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of their id. Null
    labels are dropped, and multiple labels for one document are averaged. With no labels, the
    model scores every document 0.5.
    """
    label = (col("quality").cast("int") == 1).cast("double").alias("label")
    doc_labels = (
        select_with_doc_id(labels, label)
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    examples = features.join(doc_labels, "doc_id")
    sample_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    # Downsample first so that the tasks send only about max_rows rows to the final top-k.
    fraction = min((max_rows + 10 * max_rows**0.5) / max(examples.count(), 1), 1.0)
    sample = (
        examples.where(sample_hash <= fraction * 2.0**63)
        .orderBy(sample_hash)
        .limit(max_rows)
        .toArrow()
    )
    return fit_additive_model(
        _to_feature_matrix(sample), sample["label"].to_numpy(), config
    )


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row of ``extract_text_features`` output.

    The score is the probability that quality is 1. Identical texts get identical scores, and null,
    empty and very long texts are scored like any other.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.predict(_to_feature_matrix(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return features.mapInArrow(score_batches, "doc_id long, score double")
