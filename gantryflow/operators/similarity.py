"""An exact Jaccard similarity join of sets."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from gantryflow.operators.joins import skew_join
from gantryflow.operators.sizing import estimate_partition_count
from gantryflow.sources.scratch import materialize

OWNERS_PER_BLOCK = 500

# The 64-bit words of a set's bitmap signature. Each item in the set toggles one bit.
SIGNATURE_COLUMNS = [f"bits{n}" for n in range(8)]


def _min_count_for_fraction(fraction: Fraction, size: Column) -> Column:
    """Return ``fraction * size`` rounded up to an integer."""
    return ceil(size * fraction.numerator / fraction.denominator).cast("int")


def _signature_word(word_index: int) -> Column:
    def toggle_bit(acc: Column, token: Column) -> Column:
        bit_index = pmod(F.hash(token), lit(64 * len(SIGNATURE_COLUMNS)))
        mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
        return when(
            shiftright(bit_index, 6) == word_index, acc.bitwiseXOR(mask)
        ).otherwise(acc)

    return aggregate("tokens", lit(0).cast("long"), toggle_bit)


def find_similar_owners(
    items: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return all owner pairs whose item sets have a Jaccard similarity of at least ``threshold``.

    ``items`` has the columns ``owner`` and ``item``; the result has owner_a, owner_b, shared and
    similarity. Identical sets are deduplicated first. Distinct sets are candidates only if they
    share one of their rarest items (prefix filtering, Xiao et al., 2008), so very common items
    generate no candidates. The Hamming distance between signatures is a lower bound on the size of
    the symmetric difference, which prunes most candidates before their items are joined in.
    """
    item_counts = items.groupBy("item").count().orderBy("count", "item")
    tokens = materialize(
        item_counts.select("item", monotonically_increasing_id().alias("token"))
    )
    num_partitions = estimate_partition_count(items)
    owners = materialize(
        items.join(tokens, "item")
        .select("owner", "token")
        .repartition(num_partitions, "owner", "token")
        .distinct()
        .repartition(num_partitions, "owner")
        .groupBy("owner")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .where(F.size("tokens") >= min_size)
    )
    sets = materialize(
        owners.groupBy("tokens")
        .agg(count("*").alias("owners"))
        .withColumn("set", monotonically_increasing_id())
        .withColumns(
            {name: _signature_word(n) for n, name in enumerate(SIGNATURE_COLUMNS)}
        )
    )
    identical_pairs = sets.where(col("owners") > 1).select(
        col("set").alias("set_a"),
        col("set").alias("set_b"),
        F.size("tokens").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    return _expand_owner_pairs(
        _find_similar_sets(sets, threshold).unionByName(identical_pairs), sets, owners
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the overlap that sets of ``size_a`` and ``size_b`` need to reach ``threshold``."""
    return _min_count_for_fraction(
        threshold / (1 + threshold), col("size_a") + col("size_b")
    )


def _candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    def explode_prefix(side: str, overlap_fraction: Fraction) -> DataFrame:
        size = F.size("tokens")
        prefix = F.slice(
            "tokens", 1, size - _min_count_for_fraction(overlap_fraction, size) + 1
        )
        exploded = sets.select("set", *SIGNATURE_COLUMNS, size, posexplode(prefix))
        names = (
            f"{name}_{side}" for name in ("set", *SIGNATURE_COLUMNS, "size", "skipped")
        )
        return exploded.toDF(*names, "token")

    size_a = col("size_a")
    size_b = col("size_b")
    min_overlap = _min_overlap(threshold)
    positional_filter = (
        least(size_a - col("skipped_a"), size_b - col("skipped_b")) >= min_overlap
    )
    a_is_smaller = (size_a < size_b) | (
        (size_a == size_b) & (col("set_a") < col("set_b"))
    )
    hamming_distance = sum(
        bit_count(expr(f"{name}_a ^ {name}_b")) for name in SIGNATURE_COLUMNS
    )
    smaller = explode_prefix("a", 2 * threshold / (1 + threshold))
    larger = explode_prefix("b", threshold)
    return (
        skew_join(smaller, larger, "token", "set_b")
        .where(
            a_is_smaller
            & positional_filter
            & (hamming_distance <= size_a + size_b - 2 * min_overlap)
        )
        .select("set_a", "set_b", size_a, size_b)
        .distinct()
    )


def _find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    def select_tokens(side: str) -> DataFrame:
        return sets.select(col("set").alias(f"set_{side}"), col("tokens").alias(side))

    size_a = col("size_a")
    size_b = col("size_b")
    overlap = col("shared")
    return (
        _candidates(sets, threshold)
        .join(select_tokens("a"), "set_a")
        .join(select_tokens("b"), "set_b")
        .withColumn("shared", F.size(array_intersect("a", "b")))
        .where(overlap >= _min_overlap(threshold))
        .select(
            "set_a",
            "set_b",
            overlap,
            (overlap / (size_a + size_b - overlap)).alias("similarity"),
        )
    )


def _expand_owner_pairs(
    set_pairs: DataFrame, sets: DataFrame, owners: DataFrame
) -> DataFrame:
    """Expand set pairs into owner pairs, salting sets with many owners to avoid skew."""
    sets_with_blocks = sets.withColumn("blocks", ceil(col("owners") / OWNERS_PER_BLOCK))
    salted_owners = owners.join(sets_with_blocks, "tokens").select(
        "set", "owner", pmod(xxhash64("owner"), col("blocks")).alias("block")
    )
    blocks = sets_with_blocks.select(
        "set", explode(sequence(lit(0), col("blocks") - 1))
    )
    for side in "ab":
        set_pairs = set_pairs.join(
            blocks.toDF(f"set_{side}", f"block_{side}"), f"set_{side}"
        )
    for side in "ab":
        join_keys = [f"set_{side}", f"block_{side}"]
        set_pairs = set_pairs.join(
            salted_owners.toDF(join_keys[0], side, join_keys[1]), join_keys
        )
    return set_pairs.where(expr("set_a != set_b OR a < b")).select(
        least("a", "b").alias("owner_a"),
        greatest("a", "b").alias("owner_b"),
        col("shared").cast("long"),
        "similarity",
    )
