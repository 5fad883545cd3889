"""Choose shuffle partition counts so that per-task memory does not grow with the input.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's
shuffle partition count. Readings compress so well that millions end up in one sort or hash table.
"""

import math

from pyspark.sql import DataFrame

from gantryflow.session import get_setting

DEFAULT_ROWS_PER_TASK = 500_000


def estimate_partition_count(df: DataFrame, row_count: int | None = None) -> int:
    """Return a partition count targeting ``rowsPerTask`` rows each, with at least one per core.

    Triggers a count of ``df`` unless ``row_count`` is given.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    rows_per_task = int(get_setting(spark, "rowsPerTask", str(DEFAULT_ROWS_PER_TASK)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )
