"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, spark_partition_id

from gantryflow.functions.values import ColumnOrName
from gantryflow.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    For a small limit, Spark's window group limit optimization prunes rows before the shuffle.
    It does not apply to large limits, so those fall back to ``rank_rows``.
    """
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= limit_threshold:
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = rank_rows(df, keys, order_by, rank_col)
    return ranked.where(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_col: str = "place",
) -> DataFrame:
    """Number all rows of each group from 1 without sorting a group in one task.

    Rows are range partitioned, numbered within each partition, then offset by the group's row
    count in earlier partitions. The partitioned data is materialized first because range
    boundaries are sampled and would change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    partition_sizes = partitioned.groupBy(*keys, "range").agg(count("*").alias("own"))
    cumulative_count = F.sum("own").over(Window.partitionBy(*keys).orderBy("range"))
    offsets = partition_sizes.select(
        *keys, "range", (cumulative_count - col("own")).alias("shift")
    )
    local_rank = row_number().over(
        Window.partitionBy(*keys, "range").orderBy(*order_by)
    )
    return (
        partitioned.withColumn(rank_col, local_rank)
        .join(offsets, [*keys, "range"])
        .select(*df.columns, (col(rank_col) + col("shift")).alias(rank_col))
    )
