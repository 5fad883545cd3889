"""Helpers for finding similar members of hash buckets without an all-pairs comparison.

Every member is first compared with its bucket's *pivot*. Members that match are connected through
the pivot and need no comparison with each other, so a large group of duplicates costs one
comparison per duplicate. Only members that do not match the pivot are then compared with the rest
of the bucket. The connected components are identical to those of an all-pairs comparison.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gantryflow.functions.values import weighted_mode
from gantryflow.operators.joins import bloom_semi_join
from gantryflow.sources.scratch import Workspace


def assign_pivots(
    workspace: Workspace, members: DataFrame, num_passes: int = 1
) -> DataFrame:
    """Add the bucket's ``pivot`` to each member (``bucket``, ``node``), dropping singleton buckets.

    The pivot is the node whose buckets have the largest total size; among near-duplicates, that
    tends to be the original. Raising ``num_passes`` lowers peak disk usage when counting buckets.
    """
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("company"))
    shared_buckets = bucket_sizes.where(col("company") > 1)
    pass_id = pmod(xxhash64("bucket"), lit(num_passes)) if num_passes > 1 else lit(0)
    shared_buckets = reduce(
        DataFrame.union,
        [
            workspace.store(shared_buckets.where(pass_id == n))
            for n in range(num_passes)
        ],
    )
    members = workspace.store(
        bloom_semi_join(members, shared_buckets.select("bucket")).join(
            shared_buckets, "bucket"
        )
    )
    weighted = members.withColumn(
        "company", F.sum("company").over(Window.partitionBy("node"))
    )
    pivots = weighted.groupBy("bucket").agg(
        weighted_mode("node", "company").alias("pivot")
    )
    return members.drop("company").join(workspace.store(pivots), "bucket")


def assign_tiles(
    workspace: Workspace,
    probes: DataFrame,
    targets: DataFrame,
    group_col: str,
    row_weight: Column,
) -> DataFrame:
    """Replicate rows across tiles so that each probe-target pair in a group shares one ``tile``.

    ``row_weight`` is the fraction of a tile's side that a row occupies, so a large group is split
    into many tasks of bounded size. Adds ``is_probe`` and drops groups lacking probes or targets.
    """
    is_probe = col("is_probe")
    combined = probes.withColumn("is_probe", lit(True)).unionByName(
        targets.withColumn("is_probe", lit(False))
    )
    grid_sizes = combined.groupBy(group_col).agg(
        ceil(F.sum(when(is_probe, row_weight))).alias("height"),
        ceil(F.sum(when(~is_probe, row_weight))).alias("width"),
    )
    height = col("height")
    width = col("width")
    step = col("step")
    steps = sequence(lit(0), when(is_probe, width).otherwise(height) - 1)
    probe_tile = xxhash64(group_col, pmod(xxhash64("node"), height), step)
    target_tile = xxhash64(group_col, step, pmod(xxhash64("node"), width))
    return (
        combined.join(workspace.store(grid_sizes.dropna()), group_col)
        .withColumn("step", explode(steps))
        .withColumn("tile", when(is_probe, probe_tile).otherwise(target_tile))
        .drop("height", "width", "step")
    )
