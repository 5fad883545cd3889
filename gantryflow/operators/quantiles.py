"""Exact quantiles of low-cardinality values, such as travel times in whole seconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return each group's ``count``, ``mean`` and one column per named percentile.

    Uses the nearest-rank method without interpolation: the smallest value whose cumulative
    frequency reaches the percentile. Only each group's histogram is sorted, never its rows.
    """
    window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                "up_to_here": F.sum("rows").over(window.orderBy(value_col)),
                "in_group": F.sum("rows").over(window),
            }
        )
    )
    cumulative_count = col("up_to_here")
    group_size = col("in_group")
    quantiles = [
        F.min(
            when(cumulative_count * 100 >= group_size * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return histogram.groupBy(*keys).agg(
        F.sum("rows").alias("count"),
        (F.sum(col(value_col) * col("rows")) / F.sum("rows")).alias("mean"),
        *quantiles,
    )
