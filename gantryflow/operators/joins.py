"""Join operators optimised for selective joins and skewed keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from gantryflow.functions import clock
from gantryflow.operators.sizing import estimate_partition_count
from gantryflow.sources.scratch import materialize

ROWS_PER_BLOCK = 500

# A time bucket spans N join windows, so only one row in N is shuffled twice.
WINDOWS_PER_TIME_BUCKET = 8

# With a few numeric columns, this many rows makes a broadcast of tens of megabytes.
MOST_BROADCAST_ROWS = 2_000_000


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most rows of ``df`` with no match on the columns of ``keys``, without shuffling ``df``.

    Each key sets one bit in a Bloom filter of at most MOST_BROADCAST_ROWS 64-bit words, so the
    broadcast size is bounded for any number of keys. Matching rows are always kept, but false
    positives are possible, so the caller must still perform an exact join.
    """
    return _apply_bloom_filter(df, keys, "semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` drops; none of them matches a key."""
    return _apply_bloom_filter(df, keys, "anti")


def _apply_bloom_filter(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(MOST_BROADCAST_ROWS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    might_match = (word_index == col("sieve_word")) & (
        bit_mask.bitwiseAND(col("sieve_bits")) != 0
    )
    return df.join(broadcast(bloom_filter), might_match, how)


def skew_join(left: DataFrame, right: DataFrame, key: str, salt_col: str) -> DataFrame:
    """Perform a salted join on a numeric ``key`` whose output may be far larger than its input.

    Adaptive query execution detects skew by input bytes and would leave such a key in one task.
    Hot keys in ``right`` are salted by hashing ``salt_col``, and ``left`` is replicated per salt.
    """
    block_counts = right.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_BLOCK).alias("blocks")
    )
    hot_keys = materialize(block_counts.where(col("blocks") > 1))
    if hot_keys.isEmpty():
        return left.join(right, key)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = coalesce("blocks", lit(1))
    all_salts = explode(sequence(lit(0), num_blocks - 1))
    row_salt = pmod(xxhash64(salt_col), num_blocks)
    left, right = (
        side.join(hot_keys, key, "left")
        .select(*side.columns, salt.alias("block"))
        .repartition(num_partitions, key, "block")
        for side, salt in ((left, all_salts), (right, row_salt))
    )
    return left.join(right, [key, "block"]).drop("block")


def self_join_by_time(
    df: DataFrame,
    group_col: str,
    time_col: str,
    window_size: int,
    tasks: int | None = None,
) -> DataFrame:
    """Pair rows of a group as structs ``a`` and ``b``, with b from 0 to ``window_size`` after a.

    Rows are shuffled once by time bucket; those near a bucket's end are replicated to the next.
    A window function then collects each row's predecessors. Only skewed buckets use a salted join.
    The rows are counted to size the shuffle, unless ``tasks`` gives the partition count.
    """
    bucket_width = WINDOWS_PER_TIME_BUCKET * window_size
    row = struct(*df.columns)
    buckets = array(
        clock.floor_to(time_col, bucket_width),
        clock.floor_to(col(time_col) + window_size, bucket_width),
    )
    bucketed_df = df.withColumn("period", explode(array_distinct(buckets)))
    bucketed_df = bucketed_df.withColumn("spot", xxhash64(group_col, "period"))
    bucket_sizes = bucketed_df.groupBy("spot").count()
    hot_keys = materialize(
        bucket_sizes.where(col("count") > ROWS_PER_BLOCK).select("spot")
    )
    is_original = col("period") <= col(time_col)
    lookback_window = (
        Window.partitionBy("period", group_col)
        .orderBy(time_col)
        .rangeBetween(-window_size, 0)
    )
    pairs = (
        bloom_anti_join(bucketed_df, hot_keys)
        .repartition(tasks or estimate_partition_count(df), "period", group_col)
        .withColumn("forerunners", collect_list(row).over(lookback_window))
        .where(is_original)
        .select(explode("forerunners").alias("a"), row.alias("b"))
    )
    if hot_keys.isEmpty():
        return pairs
    skewed_df = bloom_semi_join(bucketed_df, hot_keys)
    a = col("a")
    b = col("b")
    left = skewed_df.select("spot", row.alias("a"))
    joined = skew_join(
        left, skewed_df.where(is_original).select("spot", row.alias("b")), "spot", "b"
    )
    # Express group equality as a range to keep it out of the join key, which enables radix sort.
    is_match = (b[time_col] - a[time_col]).between(0, window_size) & a[
        group_col
    ].between(b[group_col], b[group_col])
    return pairs.union(joined.where(is_match).select(a, b))
