"""Quality rules for single documents, and verdicts on whole hosts. Built-in functions only.

A host whose pages mostly fail the rules is rejected with all its pages, also those that slip
through. Small hosts have noisy rates, so every rate is shrunk towards the corpus mean with a beta
prior that is estimated from the hosts themselves.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count_if,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
)

from gantryflow.functions.values import null_if_empty
from gantryflow.llm.texts import given, split_words, select_texts
from gantryflow.sources.scratch import materialize

WINDOW_WORDS = 5

# Bounds on the prior's weight in documents, for hosts that differ totally or not at all.
PRIOR_WEIGHT_BOUNDS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityThresholds:
    """The limits that a document and a host have to keep."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.3
    max_dup_line_share: float = 0.5
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Whether a document with the columns of ``text_statistics`` fails each rule."""
        words = col("n_words")
        return {
            "too_short": words < self.min_words,
            "repetitive": 100 * col("n_repeat_words") > self.max_repeat_percent * words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * words,
            "duplicate_lines": col("n_dup_lines")
            > self.max_dup_line_share * col("n_lines"),
        }


def _compute_repeat_coverage(windows: Column) -> Column:
    numbered = transform(
        windows, lambda text, at: struct(text.alias("text"), at.alias("at"))
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, n: Column) -> Column:
            before = get(ordered, n - 1)["text"]
            after = get(ordered, n + 1)["text"]
            return (window["text"] == before) | (window["text"] == after)

        return sort_array(F.filter(ordered, has_twin)["at"])

    def covered(starts: Column) -> Column:
        gaps = transform(starts, lambda at, n: get(starts, n + 1) - at)
        return aggregate(
            gaps, lit(0), lambda n, gap: n + F.least(gap, lit(WINDOW_WORDS))
        )

    all_differ = size(array_distinct(windows)) == size(windows)
    starts = given(sort_array(numbered), repeated_starts)
    return when(all_differ, 0).otherwise(given(starts, covered))


def _count_repeated_words(words: Column) -> Column:
    def window(at: Column) -> Column:
        return concat_ws(" ", *(words[at + n] for n in range(WINDOW_WORDS)))

    windows = transform(sequence(lit(0), size(words) - WINDOW_WORDS), window)
    return when(
        size(words) > WINDOW_WORDS, given(windows, _compute_repeat_coverage)
    ).otherwise(0)


def extract_host(source: Column) -> Column:
    """The lower-case host of a URL or a bare name, without ``www.``; null if there is none."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/:?#]*)"
    return null_if_empty(regexp_extract(lower(trim(source.cast("string"))), pattern, 1))


def compute_text_statistics(docs: DataFrame, source: str = "source") -> DataFrame:
    """Per row: ``doc_id``, ``host`` and the counts that the rules look at, without a shuffle.

    Words lie between ASCII blanks. ``n_lines`` are the lines with a word, ``n_dup_lines`` those
    equal to an earlier one, and ``n_repeat_words`` the words of all five-word windows that occur
    more than once. For a null or empty text all counts are 0.
    """
    parts = select_texts(docs, extract_host(col(source)).alias("host")).withColumns(
        {
            "words": split_words("text"),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
    }
    return parts.select(
        "doc_id", "host", *(v.cast("long").alias(k) for k, v in counts.items())
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and the weight of a beta prior for hosts with ``n_docs`` and ``n_failed``.

    The weight follows from how much more the rates scatter than sampling alone would make them
    (the method of moments of Kleinman, 1973).
    """
    n = col("n_docs").cast("double")
    k = col("n_failed").cast("double")
    sums = hosts.agg(F.count("*"), *map(F.sum, (n, k, n * n, k * k / n)))
    count, docs, failed, sizes_squared, rates_squared = sums.first()
    least, most = PRIOR_WEIGHT_BOUNDS
    if not count:
        return 0.0, most
    mean = failed / docs
    by_chance = mean * (1 - mean) * (count - 1)
    excess = rates_squared - mean * failed - by_chance
    greatest_excess = mean * (1 - mean) * (docs - sizes_squared / docs) - by_chance
    if min(excess, greatest_excess) < 1e-9 * docs:
        return mean, most
    return mean, min(max(greatest_excess / excess - 1, least), most)


def evaluate_hosts(hosts: DataFrame, max_failure_rate: float) -> DataFrame:
    """Add the shrunk ``host_failure_rate`` and ``host_rejected`` to counts by host.

    A host is rejected if its rate is above the limit, and above the corpus mean by more than two
    posterior standard deviations; a poor corpus alone condemns no host.
    """
    mean, weight = fit_beta_prior(hosts)
    evidence = col("n_docs") + weight
    rate = (col("n_failed") + mean * weight) / evidence
    deviation = sqrt(rate * (1 - rate) / (evidence + 1))
    rejected = (rate > max_failure_rate) & (rate - 2 * deviation > mean)
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": rejected})


def apply_rules(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    source: str = "source",
) -> DataFrame:
    """Per row: the ``text_statistics``, ``failed_rules``, the host's verdict and ``kept``.

    A document is kept if it fails no rule and its host is not rejected. One without a host is
    judged alone, a null or empty text is too short, and a value exactly at a limit passes. Repeated
    rows count towards their host each time. Texts of any length are counted whole.
    """
    failures = (when(fails, name) for name, fails in rules.failures().items())
    judged = materialize(compute_text_statistics(docs, source)).withColumn(
        "failed_rules", array_compact(array(*failures))
    )
    has_failed = size("failed_rules") > 0
    hosts = materialize(
        judged.where(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), count_if(has_failed).alias("n_failed"))
    )
    verdicts = evaluate_hosts(hosts, rules.max_host_failure_rate).drop(
        "n_docs", "n_failed"
    )
    return (
        judged.join(verdicts, "host", "left")
        .fillna({"host_rejected": False})
        .withColumn("kept", ~has_failed & ~col("host_rejected"))
    )
