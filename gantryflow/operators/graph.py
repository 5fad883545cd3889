"""Graph algorithms implemented as iterative joins and aggregations over an edge table.

Edges have the columns ``source`` and ``target``. Adjacency lists are never collected, so a
high-degree node costs no more than its edges. State is checkpointed to shared storage every few
iterations, which keeps query plans short and bounds recomputation after an executor is lost.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gantryflow.functions.values import weighted_mode
from gantryflow.sources.scratch import Workspace, materialize

CHECKPOINT_INTERVAL = 6


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    forward = struct("source", "target")
    reverse = struct(col("target").alias("source"), col("source").alias("target"))
    attribute_cols = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    return edges.select(inline(array(forward, reverse)), *attribute_cols)


def _relabel_nodes(df: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    """Relabel node IDs in ``columns`` using the ``node`` to ``into`` mapping in ``merges``."""
    for column in columns:
        joined = df.join(merges.withColumnRenamed("node", column), column, "left")
        df = joined.withColumn(column, coalesce("into", column)).drop("into")
    return df


def _resolve_groups(
    workspace: Workspace, nodes: DataFrame, merge_history: Sequence[DataFrame]
) -> DataFrame:
    """Apply the merges in order, then add ``group_id`` (the smallest member) and ``group_size``."""
    labelled = nodes.withColumn("label", col("node"))
    for iteration, merges in enumerate(merge_history, 1):
        labelled = _relabel_nodes(labelled, merges, "label")
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == len(merge_history):
            labelled = workspace.store(labelled)
    groups = labelled.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return workspace.result(
        labelled.join(workspace.store(groups), "label").drop("label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``degree``, group_id and group_size per ``node``, given distinct undirected edges.

    Each iteration contracts every node into the one with the smallest hash within a few hops.
    Reseeding the hash each time shrinks the graph by a constant factor regardless of topology, so
    even a long chain needs only O(log n) iterations (Boegeholz, Brand and Todor, 2020). All joins
    are between materialized tables, which lets adaptive query execution split skewed partitions.
    """
    with Workspace() as workspace:
        edges = workspace.store(symmetrize_edges(edges.select("source", "target")))
        nodes = edges.groupBy(col("source").alias("node")).agg(
            F.count("*").alias("degree")
        )
        merge_history = []
        while not edges.isEmpty():
            merge_history.append(
                _find_min_hash_neighbours(workspace, edges, seed=len(merge_history))
            )
            contracted = _relabel_nodes(edges, merge_history[-1], "source", "target")
            edges = workspace.store(
                contracted.where(col("source") != col("target")).distinct()
            )
        return _resolve_groups(workspace, nodes, merge_history)


def _find_min_hash_neighbours(
    workspace: Workspace, edges: DataFrame, seed: int, hops: int = 3
) -> DataFrame:
    def select_min_hash(candidates: DataFrame) -> DataFrame:
        source_hash, candidate_hash = (
            xxhash64(lit(seed), column) for column in ("source", "into")
        )
        min_hash_node = when(source_hash < candidate_hash, col("source")).otherwise(
            col("into")
        )
        by_node = candidates.groupBy(col("source").alias("node"))
        return workspace.store(
            by_node.agg(
                min_by(min_hash_node, least(source_hash, candidate_hash)).alias("into")
            )
        )

    merges = select_min_hash(edges.withColumnRenamed("target", "into"))
    for _ in range(hops - 1):
        merges = select_min_hash(
            edges.join(merges.withColumnRenamed("node", "target"), "target")
        )
    return merges


def detect_communities(
    edges: DataFrame, small_group_threshold: float = 0.06
) -> DataFrame:
    """Assign each ``node``, with its weighted ``degree``, to a connected high-modularity group.

    Groups start as single nodes. In each iteration, every group selects the neighbour with the
    highest normalised modularity gain, and mutual selections merge. Groups whose fraction of the
    total weight is below ``small_group_threshold`` join their selected neighbour's mutual merge,
    or decide pseudorandomly whether to join that neighbour, so a constant fraction of them merges
    per iteration. Stops when no merge would increase modularity.
    """

    def sum_edge_weights(df: DataFrame) -> DataFrame:
        return df.groupBy("source", "target").agg(F.sum("weight").alias("weight"))

    with Workspace() as workspace:
        edges = workspace.store(sum_edge_weights(symmetrize_edges(edges)))
        degrees = edges.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        nodes = workspace.store(degrees)
        total_weight = nodes.agg(F.sum("degree")).first()[0] or 1
        merge_history = []
        while not (
            best_neighbours := workspace.store(
                _find_best_neighbours(edges, total_weight, small_group_threshold)
            )
        ).isEmpty():
            merge_history.append(
                workspace.store(
                    _select_merges(best_neighbours, seed=len(merge_history))
                )
            )
            contracted = workspace.store(
                sum_edge_weights(
                    _relabel_nodes(edges, merge_history[-1], "source", "target")
                )
            )
            workspace.free(best_neighbours, edges)
            edges = contracted
        return _resolve_groups(workspace, nodes, merge_history)


def _find_best_neighbours(
    edges: DataFrame, total_weight: int, small_group_threshold: float
) -> DataFrame:
    weight_shares = edges.groupBy("source").agg(
        (F.sum("weight") / total_weight).alias("share")
    )
    expected_share = col("share") * col("other_share")
    modularity_gain = col("weight") / total_weight - expected_share
    return (
        edges.where(col("source") != col("target"))
        .join(weight_shares, "source")
        .join(weight_shares.toDF("target", "other_share"), "target")
        .where(modularity_gain > 0)
        .groupBy(
            col("source").alias("node"),
            (col("share") < small_group_threshold).alias("small"),
        )
        .agg(
            weighted_mode("target", modularity_gain / sqrt(expected_share)).alias(
                "pick"
            )
        )
    )


def _select_merges(best_neighbours: DataFrame, seed: int) -> DataFrame:
    """Merge mutual best neighbours, along with small groups that select such a pair.

    Other small groups use random-mate contraction: the sign of a seeded hash marks each group as
    a proposer or an acceptor, and a small proposer can merge into an acceptor it selected.
    """
    chains = best_neighbours.toDF("n0", "small0", "n1")
    for hop in (1, 2, 3):
        chains = chains.join(
            best_neighbours.toDF(f"n{hop}", f"small{hop}", f"n{hop + 1}"), f"n{hop}"
        )
    is_proposer, neighbour_is_proposer = (
        xxhash64(lit(seed), node) < 0 for node in ("n0", "n1")
    )
    merge_target = (
        when(expr("n2 = n0"), least("n0", "n1"))
        .when(expr("small0 AND n3 = n1"), least("n1", "n2"))
        .when(is_proposer & expr("small0 AND small1 AND n4 = n2"), least("n2", "n3"))
        .when(is_proposer & col("small0") & ~neighbour_is_proposer, col("n1"))
    )
    return chains.select(col("n0").alias("node"), merge_target.alias("into")).dropna()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Return each ``node`` with weight_in, weight_out and its weighted PageRank ``score``.

    The scores are the normalised solution of x = 1 + damping * (incoming rank), which handles
    dangling nodes without a global sum per iteration. If every residual is at most e, the relative
    error of every x is at most e, so the relative ``tolerance`` is guaranteed on exit. Momentum
    more than halves the iterations on two-way roads; it is disabled if it slows convergence.
    """
    edges = materialize(edges)
    endpoints = array(
        struct(col("target").alias("node"), lit(True).alias("arrives")),
        struct(col("source").alias("node"), lit(False).alias("arrives")),
    )
    weight_in = when(col("arrives"), col("weight")).otherwise(0)
    nodes = materialize(
        edges.select(inline(endpoints), "weight")
        .groupBy("node")
        .agg(
            F.sum(weight_in).alias("weight_in"),
            F.sum(col("weight") - weight_in).alias("weight_out"),
        )
    )
    transitions = edges.join(nodes, col("source") == col("node")).select(
        "node", "target", (col("weight") / col("weight_out")).alias("share")
    )
    # A self-loop with a null share carries each node's state into the next iteration.
    self_loops = nodes.select("node", col("node").alias("target"))
    links = materialize(transitions.unionByName(self_loops, allowMissingColumns=True))

    mean_weight_in = nodes.agg(avg("weight_in")).first()[0] or 1.0
    initial_rank = 1 + col("weight_in") / mean_weight_in * damping / (1 - damping)
    state = nodes.select(
        "node", initial_rank.alias("x"), initial_rank.alias("x_before")
    )
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    previous_error = math.inf
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            state = _propagate_rank(state, links, damping, momentum)
        state = materialize(state)
        error, total_rank = state.selectExpr(
            "max(abs(plain - x_before))", "sum(plain)"
        ).first()
        if error is None or error <= tolerance / 2:
            return nodes.join(
                state.select("node", (col("plain") / total_rank).alias("score")), "node"
            )
        if error > previous_error * damping**CHECKPOINT_INTERVAL:
            momentum = 1.0
        previous_error = error


def _propagate_rank(
    state: DataFrame, links: DataFrame, damping: float, momentum: float
) -> DataFrame:
    is_self_loop = col("share").isNull()
    base_rank = 1 + damping * F.sum(
        when(is_self_loop, 0.0).otherwise(col("x") * col("share"))
    )
    rank, previous_rank = (
        F.max(when(is_self_loop, col(name))) for name in ("x", "x_before")
    )
    return (
        state.join(links, "node")
        .groupBy(col("target").alias("node"))
        .agg(
            base_rank.alias("plain"),
            (momentum * base_rank + (1 - momentum) * previous_rank).alias("x"),
            rank.alias("x_before"),
        )
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the shortest path from ``origins`` to each reachable ``node``.

    Edge ``cost`` must be positive. Returns the minimum ``total`` cost, with ties broken by the
    fewest ``hops`` and then by the smallest ``previous`` node.
    """
    edges = edges.select("source", "target", "cost")
    # A self-loop with a null cost carries each node's current path into the next iteration.
    self_loops = edges.select("target").union(origins.select("node")).distinct()
    links = materialize(
        edges.unionByName(
            self_loops.withColumn("source", col("target")), allowMissingColumns=True
        )
    )
    is_self_loop = col("cost").isNull()
    path = col("path")
    extended_path = struct(
        (path["total"] + col("cost")).alias("total"),
        (path["hops"] + 1).alias("hops"),
        col("source").alias("previous"),
    )
    best_path = F.min(when(is_self_loop, path).otherwise(extended_path))
    improved = ~best_path.eqNullSafe(F.min(when(is_self_loop, path)))
    state = origins.selectExpr(
        "node",
        "named_struct('total', 0L, 'hops', 0, 'previous', CAST(NULL AS STRING)) AS path",
    )
    for iteration in count(1):
        state = (
            state.join(links, col("node") == col("source"))
            .groupBy(col("target").alias("node"))
            .agg(best_path.alias("path"), improved.alias("improved"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            state = materialize(state)
            if state.where("improved").isEmpty():
                break
    return state.select("node", "path.*")
