"""Language identification with support for mixed-language texts.

A word is a run of letters in a single script. The script determines the candidate languages, and
each candidate gets a naive Bayes score from the word's character n-grams. Viterbi decoding then
finds the best label sequence for the words, with a penalty for each language switch.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from gantryflow.llm.arrays import (
    all_characters,
    to_list_array,
    chunk_batches,
    to_code_points,
    lengths_to_offsets,
    owners,
    find_run_bounds,
)
from gantryflow.llm.texts import select_texts

UNDETERMINED = "und"

# Unicode blocks of the major scripts. All other letters share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

# Minimum fraction of a language's training letters in a script to be a candidate for that script.
MIN_SCRIPT_SHARE = 0.02

NGRAM_BITS = 17
NGRAM_BUCKETS = 1 << NGRAM_BITS
UNSEEN_PROBABILITY_MASS = 0.01

# The model stores NGRAM_BUCKETS values per language and is copied to every task.
MAX_LANGUAGES = 256

# Size of the chunk that a task scores at once, as bytes of text times number of languages.
CHUNK_CELLS = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and supported scripts for each language."""

    languages: tuple[str, ...]
    ngram_scores: np.ndarray
    written_in: np.ndarray


class _Alphabet:
    """Lookup tables from code point to letter flag and script id (0 for non-word characters)."""

    def __init__(self) -> None:
        self.is_letter = np.char.isalpha(all_characters())
        self.script = self.is_letter.astype(np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
            code_points = np.concatenate(
                [np.arange(first, last + 1) for first, last in blocks]
            )
            non_letters = code_points[~self.is_letter[code_points]]
            marks = [
                code_point
                for code_point in non_letters
                if unicodedata.category(chr(code_point))[0] == "M"
            ]
            self.script[code_points[self.is_letter[code_points]]] = self.script[
                marks
            ] = script_id


def _hash_ngrams(code_points: np.ndarray, in_word: np.ndarray) -> list[np.ndarray]:
    """Hash each letter's 1-, 2- and 3-gram into buckets; a word boundary counts as a character."""
    letters = code_points * in_word
    hashes, buckets = np.uint32(1), []
    for shift in (0, 1, -1):
        hashes = (hashes ^ hashes >> 15) + np.roll(letters, shift)[in_word]
        hashes *= np.uint32(0x9E3779B1)
        buckets.append((hashes >> (32 - NGRAM_BITS)).astype(np.intp))
    return buckets


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram and script counts of all documents with a non-null ``lang``.

    Duplicate rows are each counted. Languages whose texts contain no letters are omitted.
    """
    labelled_df = select_texts(docs, col("lang").cast("string")).where(
        col("lang").isNotNull()
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    alphabet = _Alphabet()

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(
            lambda: np.zeros(NUM_SCRIPTS + NGRAM_BUCKETS, np.int64)
        )
        for chunk in chunk_batches(batches, 1 << 20):
            for lang in chunk["lang"].unique().to_pylist():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
                code_points, _ = to_code_points(pc.utf8_lower(texts))
                script_ids = alphabet.script[code_points]
                counts_by_lang[lang][:NUM_SCRIPTS] += np.bincount(
                    script_ids[script_ids > 0], minlength=NUM_SCRIPTS
                )
                for buckets in _hash_ngrams(code_points, script_ids > 0):
                    counts_by_lang[lang][NUM_SCRIPTS:] += np.bincount(
                        buckets, minlength=NGRAM_BUCKETS
                    )
        for lang, counts in counts_by_lang.items():
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(feature_ids)),
                    "feature": feature_ids,
                    "count": counts[feature_ids],
                }
            )

    totals = (
        labelled_df.mapInArrow(count_features, "lang string, feature long, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), NUM_SCRIPTS + NGRAM_BUCKETS))
    lang_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[lang_indices, totals["feature"].to_numpy()] = totals["count"].to_numpy()
    script_freqs, ngram_freqs = (
        part / part.sum(1, keepdims=True) for part in np.hsplit(counts, [NUM_SCRIPTS])
    )
    smoothed_probs = (
        1 - UNSEEN_PROBABILITY_MASS
    ) * ngram_freqs + UNSEEN_PROBABILITY_MASS / NGRAM_BUCKETS
    return LanguageModel(
        tuple(languages.to_pylist()),
        np.log(smoothed_probs).astype(np.float32),
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi path through ``scores`` (words x languages) for texts of given lengths.

    Decoding is vectorized across texts, advancing one word per step.
    """
    text_starts = lengths_to_offsets(lengths)[:-1][np.argsort(-lengths)]
    active_counts = (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1].tolist()
    # Score of the best path ending in each language, relative to the best path overall.
    relative_scores = np.empty_like(scores)
    path_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step, n_active in enumerate(active_counts):
        word_indices = text_starts[:n_active] + step
        path_scores = (
            np.maximum(path_scores[:n_active], -switch_penalty) + scores[word_indices]
        )
        path_scores -= path_scores.max(1, keepdims=True)
        relative_scores[word_indices] = path_scores
    labels = relative_scores.argmax(1)
    for step in reversed(range(len(active_counts) - 1)):
        word_indices = text_starts[: active_counts[step + 1]] + step
        next_labels = labels[word_indices + 1]
        is_same_lang = relative_scores[word_indices, next_labels] >= -switch_penalty
        labels[word_indices[is_same_lang]] = next_labels[is_same_lang]
    return labels


def _score_words(
    model: LanguageModel,
    ngram_buckets: list[np.ndarray],
    word_lengths: np.ndarray,
    script_ids: np.ndarray,
) -> np.ndarray:
    scores = np.empty((len(word_lengths), len(model.languages)), np.float32)
    word_starts = lengths_to_offsets(word_lengths)[:-1]
    for lang_index, log_probs in enumerate(model.ngram_scores):
        letter_scores = sum(log_probs[buckets] for buckets in ngram_buckets)
        scores[:, lang_index] = np.add.reduceat(letter_scores, word_starts) / len(
            ngram_buckets
        )
    # If no language uses a script, all languages remain candidates for it.
    is_excluded = ~model.written_in & model.written_in.any(0)
    scores[is_excluded.T[script_ids]] = -np.inf
    return scores


def _label_texts(
    model: LanguageModel, alphabet: _Alphabet, texts: pa.Array, switch_penalty: float
) -> dict[str, pa.Array]:
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    script_ids = alphabet.script[code_points]
    starts, ends = find_run_bounds(script_ids)
    is_word = script_ids[starts] > 0
    starts, ends = starts[is_word], ends[is_word]
    word_counts = np.diff(np.searchsorted(starts, offsets))
    scores = _score_words(
        model,
        _hash_ngrams(code_points, script_ids > 0),
        ends - starts,
        script_ids[starts],
    )
    labels = viterbi_decode(scores, word_counts, switch_penalty)
    text_indices = owners(word_counts)

    span_starts, span_ends = find_run_bounds(text_indices, labels)
    span_text_indices = text_indices[span_starts]
    span_labels = labels[span_starts]
    span_scores = np.add.reduceat(scores, span_starts, dtype=np.float64)
    likelihood = np.exp(span_scores - span_scores.max(1, keepdims=True))
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    span_letter_counts = np.add.reduceat(ends - starts, span_starts)
    np.add.at(letter_counts, (span_text_indices, span_labels), span_letter_counts)
    np.add.at(
        weighted_counts,
        (span_text_indices, span_labels),
        span_letter_counts / likelihood.sum(1),
    )

    languages = np.array(model.languages, object)
    predicted_labels = letter_counts.argmax(1)
    has_letter = np.logical_or.reduceat(alphabet.is_letter[code_points], offsets[:-1])
    confidence = weighted_counts[np.arange(len(texts)), predicted_labels] / np.maximum(
        letter_counts.sum(1), 1
    )
    bounds = (
        starts[span_starts] - offsets[span_text_indices],
        ends[span_ends - 1] - offsets[span_text_indices],
    )
    spans = pa.StructArray.from_arrays(
        [*bounds, pa.array(languages[span_labels], pa.string())],
        ["start", "end", "lang"],
    )
    return {
        "lang_pred": pa.array(
            np.where(has_letter, languages[predicted_labels], UNDETERMINED), pa.string()
        ),
        "score": pa.array(confidence * has_letter),
        "spans": to_list_array(
            spans, np.bincount(span_text_indices, minlength=len(texts))
        ),
    }


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and single-language ``spans`` for each row.

    Spans use zero-based, end-exclusive character offsets. ``lang_pred`` is the language whose spans
    contain the most letters, with ties broken alphabetically. ``score`` is the fraction of letters
    in that language, each weighted by its span's posterior. Texts that are null, empty or have no
    letters get ``und`` with score 0, as do all texts if the model has no languages. Texts are never
    truncated.
    """
    texts = select_texts(docs)
    span_type = "array<struct<start: long, end: long, lang: string>>"
    if not model.languages:
        defaults = {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        return texts.select("doc_id").withColumns(
            defaults | {"spans": array().cast(span_type)}
        )
    alphabet = _Alphabet()

    def label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(
            batches, CHUNK_CELLS // max(len(model.languages), 4)
        ):
            predictions = _label_texts(model, alphabet, chunk["text"], switch_penalty)
            yield pa.record_batch({"doc_id": chunk["doc_id"], **predictions})

    return texts.mapInArrow(
        label_partition,
        f"doc_id long, lang_pred string, score double, spans {span_type}",
    )
