"""Corpus-wide exact and fuzzy line deduplication, using only built-in Spark functions.

Each line is normalized to lowercase alphanumeric words. Distinct lines become candidate pairs in
any of three ways:

1. A 64-bit SimHash of their words is split into blocks: lines within Hamming distance d agree in
   all but d blocks (Manku, Jain and Das Sarma, 2007). Changing one word usually flips more bits.
2. The smallest hashes of their byte n-grams, sorted, form a bottom-k *sketch*. Lines with high
   overlap very likely share a run of consecutive sketch hashes, wherever the edits are.
3. Short lines have too few n-grams for that, so they are paired if deleting a word or a character
   from one or both makes them equal.

Candidates within the edit distance threshold are linked, and each connected component keeps only
its first occurrence. Links have no false positives, but a pair can be missed if its edits change
most of its n-grams.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    flatten,
    get,
    greatest,
    instr,
    isnull,
    least,
    levenshtein,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    overlay,
    pmod,
    posexplode,
    position,
    replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from gantryflow.llm.buckets import assign_tiles, assign_pivots
from gantryflow.llm.texts import given, sanitize_text, split_words, select_texts
from gantryflow.operators.graph import connected_components
from gantryflow.operators.joins import bloom_anti_join, bloom_semi_join
from gantryflow.operators.sizing import estimate_partition_count
from gantryflow.sources.scratch import Workspace

LINES_PER_TILE_SIDE = 128

# The two halves of the 128-bit hash that identifies a normalized line.
DIGEST_COLUMNS = ["digest_high", "digest_low"]

# A text of up to this many bytes has fewer than 2^15 words, so 16-bit counters are sufficient.
SHORT_TEXT_BYTES = (1 << 16) - 2

# SimHash votes for this many words fit in 4-bit counters and enter the aggregation as one row.
WORDS_PER_CHUNK = 7

# The n-gram size, the hashes per sketch, and the number of consecutive hashes in each join key.
GRAM_BYTES = 8
SKETCH_HASHES = 32
HASHES_PER_BUCKET_KEY = 3

# Sketching first filters hashes by a threshold chosen to leave about this many per line.
SMALL_HASHES = 56

# Lines up to these sizes also get a join key for each single-word or single-character deletion.
SHORT_LINE_WORDS = 24
SHORT_LINE_CHARS = 40

# The join keys are larger than the text, so they are shuffled in multiple passes.
COUNTING_PASSES = 4

# Keys are generated in batches of documents to avoid having all text and keys on disk at once.
KEYING_PASSES = 3

# Lines are first compared in segments of at least this length, aligned by their prefixes.
SEGMENT_CHARS = 48
ALIGNMENT_CHARS = 16

# In that first comparison, unequal segments above this length or this fraction of their line count
# as entirely different. The exact comparison that follows exits early on unrelated lines.
MAX_SEGMENT_CHARS = 2048
MAX_SEGMENT_FRACTION = 0.4

# Prefix and suffix length to compare, per allowed edit. Unrelated text needs more than one edit
# per this many characters, so this is enough to reject it.
END_CHARS_PER_EDIT = 1.7

# Lines that share this many buckets usually match, so their segment comparison runs before the
# prefix and suffix check.
LIKELY_BUCKETS = 4


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Settings that determine which lines are linked as near-duplicates.

    ``similarity`` is the minimum edit similarity: one minus the distance over the longer length.
    In addition to candidates from sketch and deletion keys, lines are compared if their SimHashes
    agree in all but ``differing`` of their ``blocks``. The default joins on 32 bits; beyond about
    10^9 distinct lines, use more blocks to limit collisions between unrelated lines.
    """

    similarity: float = 0.8
    blocks: int = 4
    differing: int = 2

    def buckets(self, simhash: Column) -> Column:
        """Return one join key for each combination of SimHash blocks that must match."""
        block_masks = [
            sum(1 << bit for bit in range(n, 64, self.blocks))
            for n in range(self.blocks)
        ]
        masks = map(sum, combinations(block_masks, self.blocks - self.differing))
        signed_masks = (lit(mask - (mask >> 63 << 64)).cast("long") for mask in masks)
        return array(
            *(xxhash64(mask, simhash.bitwiseAND(mask)) for mask in signed_masks)
        )

    def most_edits(self, length: Column, other_length: Column) -> Column:
        """Return the maximum edit distance at which lines of these lengths are still similar."""
        max_length = greatest(length, other_length).cast("long")
        edits_per_million = round((1 - self.similarity) * 10**6)
        return call_function("div", max_length * edits_per_million, lit(10**6)).cast(
            "int"
        )

    def allows(self, length: Column, other_length: Column) -> Column:
        """Check whether the length difference is within the maximum edit distance."""
        return F.abs(length - other_length) <= self.most_edits(length, other_length)


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _normalize_lines(lines: DataFrame) -> DataFrame:
    """Normalize lines to ``words``. Lines with no alphanumerics, like dividers, keep symbols."""
    tokenized = lines.withColumn(
        "words", split_words(lower("line"), r"[^\p{L}\p{M}\p{N}]+")
    )
    words = when(F.size("words") > 0, col("words")).otherwise(split_words("line"))
    return tokenized.select("doc_id", "line_no", words.alias("words"))


def _fill_lanes(width: int, value: int = 1) -> Column:
    """Return a 64-bit literal with ``value`` packed into each lane of ``width`` bits."""
    return lit(sum(value << bit for bit in range(0, 64, width)))


def _count_simhash_votes(texts: DataFrame) -> DataFrame:
    """Count the words (``voters``) and per-bit votes in each chunk of a line's distinct words.

    The 4-bit counter at bit b of ``votes_<n>`` holds the number of word hashes with bit b + n set.
    """
    digest = {name: xxhash64(lit(name), "words") for name in DIGEST_COLUMNS}
    words = (get("words", col("start") + n) for n in range(WORDS_PER_CHUNK))
    hashes = {
        f"hash_{n}": when(word.isNull(), 0).otherwise(xxhash64(word))
        for n, word in enumerate(words)
    }
    votes = {
        f"votes_{n}": reduce(
            add, (shiftright(name, n).bitwiseAND(_fill_lanes(4)) for name in hashes)
        )
        for n in range(4)
    }
    chunk_starts = sequence(lit(0), F.size("words"), lit(WORDS_PER_CHUNK))
    word_count = least(F.size("words") - col("start"), lit(WORDS_PER_CHUNK))
    return (
        _normalize_lines(_explode_lines(texts))
        .withColumns(digest | {"words": array_distinct("words")})
        .withColumn("start", explode(chunk_starts))
        .withColumns(hashes | {"voters": word_count})
        .where(col("voters") > 0)
        .withColumns(votes)
    )


def _compute_simhashes(texts: DataFrame, counter_bits: int) -> DataFrame:
    """Compute each line's SimHash, using packed counters to sum several bits' votes at once."""
    carry_bit = counter_bits - 2
    # Adding this bias sets a counter's carry bit only if a majority of words have the bit set.
    bias = ((1 << carry_bit) - 1 - shiftright(F.sum("voters"), 1)) * _fill_lanes(
        counter_bits
    )

    def compute_majority_bits(bit: int) -> Column:
        votes = shiftright(f"votes_{bit % 4}", bit - bit % 4).bitwiseAND(
            _fill_lanes(counter_bits, 15)
        )
        carries = shiftright(F.sum(votes) + bias, carry_bit).bitwiseAND(
            _fill_lanes(counter_bits)
        )
        return shiftleft(carries, bit)

    simhash = reduce(
        lambda acc, bits: acc.bitwiseOR(bits),
        map(compute_majority_bits, range(counter_bits)),
    )
    return (
        _count_simhash_votes(texts)
        .groupBy("doc_id", "line_no", *DIGEST_COLUMNS)
        .agg(simhash.alias("simhash"))
    )


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``DIGEST_COLUMNS`` and ``simhash`` for non-blank lines."""
    texts = select_texts(docs)
    is_short = octet_length("text") <= SHORT_TEXT_BYTES
    # Rows with the same id are summed into the same counters, so they also need 32-bit counters.
    duplicate_ids = (
        texts.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    )
    unique_id_texts = bloom_anti_join(texts, duplicate_ids)
    wide_counter_texts = unique_id_texts.where(~is_short).union(
        bloom_semi_join(texts, duplicate_ids)
    )
    return _compute_simhashes(unique_id_texts.where(is_short), 16).union(
        _compute_simhashes(wide_counter_texts, 32)
    )


def _window_starts(size: Column, width: int) -> Column:
    return sequence(lit(1), greatest(size - width + 1, lit(1)))


def _pad_to_binary(wording: Column) -> Column:
    return concat(lit(" "), wording, lit(" ")).cast("binary")


def _hash_ngram(data: Column, pos: Column) -> Column:
    return xxhash64(substr(data, pos, lit(GRAM_BYTES)))


def _sketch(wording: Column) -> Column:
    """Compute a line's bottom-k sketch from the hashes of all its n-grams."""

    def hash_ngrams(data: Column) -> Column:
        return transform(
            _window_starts(F.length(data), GRAM_BYTES),
            lambda pos: _hash_ngram(data, pos),
        )

    distinct_hashes = array_distinct(given(_pad_to_binary(wording), hash_ngrams))
    return F.slice(sort_array(distinct_hashes), 1, SKETCH_HASHES)


def _with_sketches(lines: DataFrame) -> DataFrame:
    """Deduplicate rows and add the ``sketch`` of their normalized text (``wording``).

    Exploding n-grams into rows lets codegen hash them, and only small hashes are collected and
    sorted. If these do not fill the sketch, as in a short or repetitive line, all hashes are used.
    """
    other_cols = [name for name in lines.columns if name != "wording"]
    wording, data, pos, small_hashes = map(col, ("wording", "data", "at", "small"))
    sample_rate = SMALL_HASHES / greatest(F.length(data) - GRAM_BYTES + 1, lit(1))
    bottom_k = F.slice(sort_array(small_hashes), 1, SKETCH_HASHES)
    sketch = when(F.size(small_hashes) >= SKETCH_HASHES, bottom_k).otherwise(
        _sketch(wording)
    )
    is_small = col("hash") <= col("limit")
    return (
        lines.withColumns(
            {"data": _pad_to_binary(wording), "wording_id": xxhash64(wording)}
        )
        .withColumn("limit", (sample_rate - 0.5) * 2.0**64)
        .withColumn("at", explode(_window_starts(F.length(data), GRAM_BYTES)))
        .withColumn("hash", _hash_ngram(data, pos))
        .where(is_small | (pos == 1))
        .withColumns(
            {"hash": when(is_small, col("hash")), "wording": when(pos == 1, wording)}
        )
        .groupBy(*other_cols, "wording_id")
        .agg(first(wording, True).alias("wording"), collect_list("hash").alias("small"))
        .withColumn("small", array_distinct(small_hashes))
        .select(*other_cols, wording, sketch.alias("sketch"))
    )


def _sketch_buckets(sketch: Column) -> Column:
    """Return one join key per sliding window of the sketch, unrolled to avoid a Spark lambda."""
    hashes = [get(sketch, n) for n in range(SKETCH_HASHES)]
    keys = (
        xxhash64(*hashes[n : n + HASHES_PER_BUCKET_KEY])
        for n in range(SKETCH_HASHES - HASHES_PER_BUCKET_KEY + 1)
    )
    return F.slice(
        array(*keys), 1, greatest(F.size(sketch) - HASHES_PER_BUCKET_KEY + 1, lit(1))
    )


def _slice_end_words(wording: Column, count: Column) -> Column:
    """Return the first ``count`` words of a line, or the last ones if ``count`` is negative."""
    return call_function("substring_index", wording, lit(" "), count)


def _deletion_buckets(wording: Column) -> Column:
    """Return join keys for a line and, if it is short, each one-word or one-character deletion."""
    length = F.length(wording)

    def hash_char_deletion(pos: Column) -> Column:
        return xxhash64(overlay(wording, lit(""), pos, 1))

    def hash_word_deletions(num_remaining: Column) -> Column:
        def delete_word(n: Column) -> Column:
            return trim(
                concat_ws(
                    " ",
                    _slice_end_words(wording, n),
                    _slice_end_words(wording, n - num_remaining),
                )
            )

        # Skip variants under half the line's length, such as a lone article: they are too generic.
        variants = transform(sequence(lit(0), num_remaining), delete_word)
        variants = F.filter(variants, lambda variant: 2 * F.length(variant) >= length)
        return transform(variants, lambda variant: xxhash64(variant))

    num_spaces = octet_length(wording) - octet_length(replace(wording, lit(" ")))
    has_few_words = _slice_end_words(wording, lit(SHORT_LINE_WORDS)) == wording
    char_deletion_keys = transform(sequence(lit(1), length), hash_char_deletion)
    return concat(
        array(xxhash64(wording)),
        when(
            has_few_words, array_distinct(given(num_spaces, hash_word_deletions))
        ).otherwise(array()),
        when(length <= SHORT_LINE_CHARS, array_distinct(char_deletion_keys)).otherwise(
            array()
        ),
    )


def _with_buckets(
    texts: DataFrame, lines: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return each distinct line's ``length`` and, if it can have a fuzzy match, its ``buckets``."""
    wording = col("wording")
    length = col("length")
    sketch = col("sketch")
    buckets = concat(
        config.buckets(col("simhash")),
        _sketch_buckets(sketch),
        _deletion_buckets(wording),
    )
    buckets = when(config.most_edits(length, length + 1) > 0, buckets)
    normalized = (
        _normalize_lines(_explode_lines(texts))
        .select("doc_id", "line_no", array_join("words", " ").alias("wording"))
        .join(lines.select("first.*", "node", "simhash"), ["doc_id", "line_no"])
    )
    sketched = _with_sketches(normalized).withColumn("length", F.length(wording))
    return sketched.select("node", "length", buckets.alias("buckets"))


def _edits_piece_by_piece(left: Column, right: Column) -> Column:
    """Return an upper bound on the edit distance by comparing aligned segments.

    The bound is tight for near-duplicates and much cheaper than the quadratic exact distance.
    """

    def split_segments(text: Column, starts: Column) -> Column:
        ends = array_append(F.slice(starts, 2, F.size(starts)), F.length(text) + 1)
        return zip_with(
            starts, ends, lambda start, end: substr(text, start, end - start)
        )

    def find_anchor(start: Column) -> Column:
        """Locate a segment in ``right``, searching nearby first as repetitive text matches often."""
        prefix = substr(left, start, lit(ALIGNMENT_CHARS))
        nearby_pos = position(prefix, right, start - SEGMENT_CHARS)
        match_pos = given(
            nearby_pos, lambda pos: when(pos > 0, pos).otherwise(instr(right, prefix))
        )
        return struct(
            start.alias("left"), when(start == 1, 1).otherwise(match_pos).alias("right")
        )

    def drop_spurious_anchors(anchors: Column) -> Column:
        """Drop chance matches: anchors whose offset differs too much from the previous anchor's."""

        def compute_drift(anchor: Column, previous: Column) -> Column:
            return F.abs(
                anchor["right"]
                - previous["right"]
                - (anchor["left"] - previous["left"])
            )

        return F.filter(
            anchors,
            lambda anchor, n: (n == 0)
            | (compute_drift(anchor, anchors[n - 1]) <= SEGMENT_CHARS),
        )

    def bound_distance(left_segment: Column, right_segment: Column) -> Column:
        max_length = greatest(F.length(left_segment), F.length(right_segment))
        length_limit = least(
            F.length(right) * MAX_SEGMENT_FRACTION, lit(MAX_SEGMENT_CHARS)
        )
        mismatch_cost = when(max_length > length_limit, max_length).otherwise(
            levenshtein(left_segment, right_segment)
        )
        return when(left_segment == right_segment, 0).otherwise(mismatch_cost)

    def sum_distances(anchors: Column) -> Column:
        segments = split_segments(left, anchors["left"]), split_segments(
            right, sort_array(anchors["right"])
        )
        return aggregate(
            zip_with(*segments, bound_distance), lit(0), lambda acc, x: acc + x
        )

    step = greatest(sqrt(F.length(left)).cast("int"), lit(SEGMENT_CHARS))
    max_start = greatest(F.length(left) - ALIGNMENT_CHARS, lit(1))
    anchors = transform(sequence(lit(1), max_start, step), find_anchor)
    return given(
        given(
            F.filter(anchors, lambda anchor: anchor["right"] > 0), drop_spurious_anchors
        ),
        sum_distances,
    )


def _segmented_distance_bound(left: Column, right: Column) -> Column:
    """Upper-bound the edit distance with evenly split segments, for lines too repetitive to align."""

    def sum_distances(count: Column) -> Column:
        def get_segment(line: Column, n: Column) -> Column:
            start, end = (
                call_function("div", F.length(line) * boundary, count)
                for boundary in (n - 1, n)
            )
            return substr(line, (start + 1).cast("int"), (end - start).cast("int"))

        def add_segment_distance(acc: Column, n: Column) -> Column:
            return acc + levenshtein(get_segment(left, n), get_segment(right, n))

        return aggregate(sequence(lit(1), count), lit(0), add_segment_distance)

    return given(2 * ceil(sqrt((F.length(left) + 1) / SEGMENT_CHARS)), sum_distances)


def _trim_common_affix(
    pair: Column, take_affix: Callable[..., Column], take_rest: Callable[..., Column]
) -> Column:
    """Strip the common prefix or suffix of two lines, finding its length by binary search."""
    min_length = least(F.length(pair[0]), F.length(pair[1]))

    def extend_match(matched_length: Column, bit: Column) -> Column:
        next_length = least(
            matched_length + call_function("shiftleft", lit(1), bit), min_length
        )
        return when(
            take_affix(pair[0], next_length) == take_affix(pair[1], next_length),
            next_length,
        ).otherwise(matched_length)

    bits = sequence(log2(min_length + 1).cast("int"), lit(0))
    affix_length = aggregate(bits, lit(0), extend_match)
    return given(
        affix_length,
        lambda n: transform(pair, lambda line: take_rest(line, F.length(line) - n)),
    )


def _is_within(left: Column, right: Column, max_edits: Column) -> Column:
    return call_function("levenshtein", left, right, max_edits) >= 0


def _ends_within_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Prefilter on prefixes and suffixes: all pairs within ``max_edits`` pass, most others fail fast.

    Trimming the same number of characters from the same end of two lines never increases their
    edit distance.
    """
    affix_length = (max_edits * END_CHARS_PER_EDIT).cast("int")
    length_diff = F.length(left) - F.length(right)
    affix_args = (left, affix_length + least(length_diff, lit(0))), (
        right,
        affix_length - greatest(length_diff, lit(0)),
    )
    prefix_distance, suffix_distance = (
        levenshtein(*(take(*args) for args in affix_args)) for take in (F.left, F.right)
    )
    return (prefix_distance <= max_edits) & (suffix_distance <= max_edits)


def _middles_within_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check long lines exactly, after trimming the common prefix and suffix, which add no edits."""

    def is_pair_within_distance(pair: Column) -> Column:
        left_middle, right_middle = pair[0], pair[1]
        return (
            when(
                greatest(F.length(left_middle), F.length(right_middle)) <= max_edits,
                True,
            )
            .when(
                _segmented_distance_bound(left_middle, right_middle) <= max_edits, True
            )
            .when(~_ends_within_distance(left_middle, right_middle, max_edits), False)
            .otherwise(_is_within(left_middle, right_middle, max_edits))
        )

    prefix_trimmed = _trim_common_affix(array(left, right), F.left, F.right)
    return given(
        given(prefix_trimmed, lambda pair: _trim_common_affix(pair, F.right, F.left)),
        is_pair_within_distance,
    )


def _is_similar(
    left: Column, right: Column, max_edits: Column, is_likely: Column
) -> Column:
    """Check whether two lines are within ``max_edits``. ``is_likely`` only reorders fast paths."""
    upper_bound = when(
        F.length(left) <= F.length(right), _edits_piece_by_piece(left, right)
    )
    is_long = F.length(left) > MAX_SEGMENT_CHARS
    ends_differ = ~_ends_within_distance(left, right, max_edits)
    return (
        when(~is_likely & ~is_long & ends_differ, False)
        .when(
            upper_bound.otherwise(_edits_piece_by_piece(right, left)) <= max_edits, True
        )
        .when(is_long, _middles_within_distance(left, right, max_edits))
        .when(is_likely & ends_differ, False)
        .otherwise(_is_within(left, right, max_edits))
    )


def _estimate_comparison_partitions(df: DataFrame) -> int:
    """Choose a partition count for CPU-bound comparisons, where AQE would use too few tasks."""
    return max(
        estimate_partition_count(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _build_bucket_members(
    workspace: Workspace,
    docs: DataFrame,
    lines: DataFrame,
    config: LineSimilarityConfig,
) -> DataFrame:
    """Return one row per distinct line and shared ``bucket``, with that bucket's ``pivot``."""
    texts = select_texts(docs)
    pass_id = pmod(xxhash64("doc_id"), lit(KEYING_PASSES))
    with Workspace() as scratch:
        batches = (texts.where(pass_id == n) for n in range(KEYING_PASSES))
        keyed_batches = [
            scratch.store(_with_buckets(batch, lines, config)) for batch in batches
        ]
        keyed = reduce(DataFrame.union, keyed_batches).withColumn(
            "bucket", explode("buckets")
        )
        return workspace.store(
            assign_pivots(scratch, keyed.drop("buckets"), COUNTING_PASSES)
        )


def _build_pivot_candidates(
    members: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Pair each ``node`` with every ``pivot`` of its buckets that passes the length filter.

    ``is_likely`` flags pairs that share enough buckets to be a likely match.
    """
    pivots = (
        members.where(col("node") == col("pivot")).select("pivot", "length").distinct()
    )
    return (
        members.where(col("node") != col("pivot"))
        .groupBy("node", "pivot", "length")
        .agg((F.count("*") >= LIKELY_BUCKETS).alias("is_likely"))
        .join(pivots.toDF("pivot", "pivot_length"), "pivot")
        .where(config.allows(col("length"), col("pivot_length")))
        .select("node", "pivot", "is_likely")
    )


def _find_bucket_peers(members: DataFrame) -> DataFrame:
    """Return each ``node`` and ``pivot`` pair with those of its ``buckets`` that have a third line."""
    non_pivots = members.where(col("node") != col("pivot")).select(
        "bucket", "node", "pivot"
    )
    buckets_with_peers = non_pivots.groupBy("bucket").count().where(col("count") > 1)
    by_pivot = non_pivots.join(buckets_with_peers, "bucket", "semi").groupBy(
        "node", "pivot"
    )
    return by_pivot.agg(collect_set("bucket").alias("buckets"))


def _load_line_text(
    workspace: Workspace, docs: DataFrame, lines: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Reload the ``wording`` and ``length`` of the given nodes without shuffling other lines."""
    line_keys = workspace.store(
        lines.select("node", "first.*").join(nodes.distinct(), "node", "semi")
    )
    matched_docs = bloom_semi_join(select_texts(docs), line_keys.select("doc_id"))
    matched_lines = bloom_semi_join(
        _explode_lines(matched_docs), line_keys.select("doc_id", "line_no")
    )
    return workspace.store(
        _normalize_lines(matched_lines)
        .select("doc_id", "line_no", array_join("words", " ").alias("wording"))
        .join(line_keys, ["doc_id", "line_no"])
        .select("node", "wording")
        .distinct()
        .withColumn("length", F.length("wording"))
    )


def _find_pivot_edges(
    candidates: DataFrame, wording: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose ``node`` is similar to their ``pivot``."""
    max_edits = config.most_edits(col("left_length"), col("right_length"))
    return (
        candidates.join(wording.toDF("pivot", "right", "right_length"), "pivot")
        .repartition(_estimate_comparison_partitions(candidates), "node")
        .join(wording.toDF("node", "left", "left_length"), "node")
        .where(_is_similar(col("left"), col("right"), max_edits, col("is_likely")))
        .select("node", "pivot")
        .distinct()
    )


def _build_fallback_candidates(
    peers: DataFrame, pivot_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all peers of each pivot with an unmatched peer; ``is_stray`` flags the unmatched ones.

    ``earlier`` holds the line's buckets with smaller pivots. Lines with the same ``group_id`` are
    already connected by ``pivot_edges``.
    """
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("pivot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unmatched = peers.join(pivot_edges, ["node", "pivot"], "anti")
    return (
        bloom_semi_join(peers, unmatched.select("pivot"))
        .join(pivot_edges.withColumn("is_stray", lit(False)), ["node", "pivot"], "left")
        .fillna({"is_stray": True})
        .withColumn("earlier", flatten(collect_list("buckets").over(preceding_window)))
        .join(components, "node", "left")
        .withColumn("group_id", coalesce("group_id", "node"))
    )


def _find_fallback_edges(
    workspace: Workspace,
    candidates: DataFrame,
    wording: DataFrame,
    config: LineSimilarityConfig,
) -> DataFrame:
    """Find edges between components from lines that match a bucket member but not its pivot.

    Each text is shuffled once per tile, and each pair is compared in the join condition, under the
    smallest pivot of its shared buckets. The number of comparisons is still quadratic in a
    bucket's dissimilar lines, but only matching pairs are materialized as rows.
    """
    candidates = workspace.store(candidates.join(wording, "node"))
    unmatched = candidates.where("is_stray")
    num_partitions = _estimate_comparison_partitions(candidates)
    tiles = assign_tiles(
        workspace, unmatched, candidates, "pivot", lit(1 / LINES_PER_TILE_SIDE)
    )
    probes, targets = (
        tiles.where(predicate).repartition(num_partitions, "tile").alias(alias)
        for predicate, alias in (("is_probe", "a"), ("NOT is_probe", "b"))
    )
    max_edits = config.most_edits(col("a.length"), col("b.length"))
    is_new_edge = (
        when(expr("a.group_id = b.group_id OR (b.is_stray AND a.node < b.node)"), False)
        .when(~config.allows(col("a.length"), col("b.length")), False)
        .when(~arrays_overlap("a.buckets", "b.buckets"), False)
        .when(arrays_overlap("a.earlier", "b.earlier"), False)
        .otherwise(
            _is_similar(col("a.wording"), col("b.wording"), max_edits, lit(False))
        )
    )
    edges = probes.hint("merge").join(
        targets, (col("a.tile") == col("b.tile")) & is_new_edge
    )
    return edges.select("a.group_id", "b.group_id").toDF("source", "target").distinct()


def _cluster_lines(
    workspace: Workspace,
    docs: DataFrame,
    lines: DataFrame,
    config: LineSimilarityConfig,
) -> DataFrame:
    """Return the ``group_id`` of each distinct line (``node``) that has a near-duplicate."""
    members = _build_bucket_members(workspace, docs, lines, config)
    candidates = workspace.store(_build_pivot_candidates(members, config))
    peers = workspace.store(_find_bucket_peers(members))
    workspace.free(members)
    nodes = peers.select("node").union(
        candidates.select(explode(array("node", "pivot")))
    )
    wording = _load_line_text(workspace, docs, lines, nodes)

    pivot_edges = workspace.store(_find_pivot_edges(candidates, wording, config))
    components = connected_components(pivot_edges.toDF("source", "target")).select(
        "node", "group_id"
    )
    fallback_edges = _find_fallback_edges(
        workspace,
        _build_fallback_candidates(peers, pivot_edges, components),
        wording,
        config,
    )
    merges = (
        connected_components(fallback_edges)
        .select("node", "group_id")
        .toDF("group_id", "into")
    )
    return components.join(merges, "group_id", "full").select(
        coalesce("node", "group_id").alias("node"),
        coalesce("into", "group_id").alias("group_id"),
    )


def duplicate_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return each line to drop (``doc_id``, ``line_no``) with ``kept_doc_id`` and ``kept_line_no``.

    Lines are split on line feeds and numbered from 0. Each duplicate group keeps the occurrence
    with the smallest ``doc_id``, then ``line_no``. Blank lines are ignored. Lines are compared in
    full regardless of length, and rows with the same id are treated as one document.
    """
    line_key = struct("doc_id", "line_no")
    with Workspace() as workspace:
        occurrences = workspace.store(fingerprint_lines(docs))
        lines = workspace.store(
            occurrences.groupBy(*DIGEST_COLUMNS, "simhash")
            .agg(F.min(line_key).alias("first"), F.count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        components = _cluster_lines(workspace, docs, lines, config)
        duplicates = workspace.store(
            lines.join(components, "node", "left")
            .where((col("copies") > 1) | col("group_id").isNotNull())
            .select(
                *DIGEST_COLUMNS, "first", coalesce("group_id", "node").alias("group_id")
            )
        )
        canonical_lines = workspace.store(
            duplicates.groupBy("group_id").agg(F.min("first").alias("kept"))
        )
        return workspace.result(
            bloom_semi_join(occurrences, duplicates.select(DIGEST_COLUMNS))
            .join(duplicates.join(canonical_lines, "group_id"), DIGEST_COLUMNS)
            .where(line_key != col("kept"))
            .select("doc_id", "line_no", "kept.doc_id", "kept.line_no")
            .toDF("doc_id", "line_no", "kept_doc_id", "kept_line_no")
            .distinct()
        )


def drop_duplicate_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    dropped_col: str = "dropped_lines",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their line numbers in ``dropped_col``.

    All rows and other columns are preserved; an existing ``dropped_col`` is overwritten. Text with
    no dropped lines, including null, is unchanged. Text with all lines dropped becomes empty.
    """
    line_numbers = sort_array(collect_set("line_no")).alias(dropped_col)
    dropped_by_doc = duplicate_lines(docs, config).groupBy("doc_id").agg(line_numbers)

    def rebuild_text(lines: Column) -> Column:
        kept_line_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), dropped_col
        )
        return array_join(
            transform(kept_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = given(split(sanitize_text("text"), "\n"), rebuild_text)
    return (
        docs.drop(dropped_col)
        .join(dropped_by_doc, "doc_id", "left")
        .withColumn(
            "text", when(isnull(dropped_col), col("text")).otherwise(deduplicated_text)
        )
        .withColumn(dropped_col, coalesce(dropped_col, array()))
    )
