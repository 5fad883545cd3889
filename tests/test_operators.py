"""Test the reusable operators against brute-force reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from gantryflow.catalog import entry_points
from gantryflow.operators import graph, joins, similarity, timelines
from gantryflow.operators.histograms import merge_histograms
from gantryflow.operators.meetings import Meetings
from gantryflow.operators.ranking import top_n_per_group
from gantryflow.operators.timelines import Timelines, find_hot_keys
from gantryflow.sources.frames import create_literal_df
from tests.support import assert_matches_sql, collect_row_counts, sorted_rows

SIGHTINGS_SCHEMA = "car string, second bigint, monitor_id string"


def test_slicing_hot_keys_preserves_results(spark, configure, monkeypatch):
    monkeypatch.setattr(timelines, "COPIES_PER_BATCH", 7)
    configure("hotKeyRows", 100)
    rng = random.Random(1)
    rows = [
        ("hot", rng.randrange(-9000, 60_000), rng.choice("abc")) for _ in range(400)
    ]
    rows += [("hot", 5, "a")] * 300 + [
        ("cold", 9, "b"),
        ("cold", 9, "b"),
        ("cold", 1, "c"),
    ]
    input_df = create_literal_df(spark, rows, SIGHTINGS_SCHEMA)
    tracks = Timelines.of(
        input_df, ["car"], ["monitor_id"], find_hot_keys(input_df, "car")
    )

    assert tracks.plain.count() == 3
    assert tracks.sliced.groupBy("slice").count().agg(F.max("count")).first()[0] < 15
    numbered_df = tracks.with_running_total("end", col("copies")).each_copy()
    expected = [
        (car, position, *row[1:])
        for car in ("cold", "hot")
        for position, row in enumerate(sorted(r for r in rows if r[0] == car), 1)
    ]
    positions_df = numbered_df.selectExpr(
        "car", "end - copies + copy", "second", "monitor_id"
    )
    assert sorted_rows(positions_df) == expected

    seconds = [
        second for _, second, _ in sorted({row for row in rows if row[0] == "hot"})
    ]
    lagged_df = tracks.with_previous("second", depth=3).rows().where("car = 'hot'")
    assert collect_row_counts(lagged_df, "second", "previous3_second") == Counter(
        zip(seconds, [None] * 3 + seconds)
    )


@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_n_per_group_handles_small_and_large_limits(spark, limit):
    input_df = spark.range(3000).withColumn("group", col("id") < 2000)
    expected = [
        (upper_bound - rank, group, rank)
        for group, upper_bound, size in [(True, 2000, 2000), (False, 3000, 1000)]
        for rank in range(1, min(limit, size) + 1)
    ]
    assert collect_row_counts(
        top_n_per_group(input_df, ["group"], [desc("id")], limit)
    ) == Counter(expected)


def test_merge_histograms_handles_ids_without_counts_and_empty_strings(spark):
    histograms_df = create_literal_df(
        spark,
        [(None, "b|a=2"), (None, "a|ab=10"), (None, "")],
        "area string, monitor_infos string",
    )
    assert sorted_rows(merge_histograms(histograms_df, ["area"])) == [
        (None, "a=3|ab=10|b=1", 3, 14, 3)
    ]


@pytest.mark.parametrize("crowded", [[], ["bridge"], ["bridge", "tunnel"]])
def test_meeting_pairs_are_exact_with_and_without_station_skew(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(joins, "ROWS_PER_BLOCK", 2)
    rng = random.Random(2)
    cars = [f"car{n:02d}" for n in range(30)] + ["taxi"] * 10
    stations = [f"s{n}" for n in range(8)] * 30 + crowded * 300
    rows = [
        (rng.choice(cars), 50 * rng.randrange(-20, 120) + rng.randrange(2), s)
        for s in stations
    ]
    stations_by_pair = defaultdict(set)
    for (a, a_second, a_station), (b, b_second, b_station) in combinations(
        sorted(rows), 2
    ):
        if a != b and a_station == b_station and abs(a_second - b_second) <= 300:
            stations_by_pair[a, b].add(a_station)
    expected = {
        pair: sorted(shared)
        for pair, shared in stations_by_pair.items()
        if len(shared) >= 3
    }

    meetings = Meetings.of(create_literal_df(spark, rows, SIGHTINGS_SCHEMA))
    assert sorted(meetings.crowded_stations(2)) == crowded
    assert {(a, b): shared for a, b, shared in meetings.pairs(3).collect()} == expected
    watchlist_df = create_literal_df(spark, [("taxi",), ("car03",)], "car string")
    assert set(
        collect_row_counts(meetings.pairs(3, watchlist_df), "car_a", "car_b")
    ) == {pair for pair in expected if {"taxi", "car03"} & set(pair)}


def test_connected_components_finds_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(500, n) for n in range(400, 450)]
        + [(901, 900)]
    )
    components_df = graph.connected_components(
        create_literal_df(spark, edges, "source int, target int")
    )
    assert collect_row_counts(components_df, "group_id", "group_size") == {
        (0, 151): 151,
        (400, 51): 51,
        (900, 2): 2,
    }


def test_page_rank_handles_directed_cycles_and_dangling_nodes(spark):
    edges = [(n, (n + 1) % 4, 5) for n in range(4)] + [(4, 0, 1), (4, 5, 3), (6, 4, 1)]
    adjacency = np.zeros((7, 7))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / 7
    )
    scores_df = graph.page_rank(
        create_literal_df(spark, edges, "source int, target int, weight bigint")
    )
    expected = np.linalg.matrix_power(transition_matrix, 500)[0]
    actual = [score for _, score in sorted_rows(scores_df, "node", "score")]
    assert actual == pytest.approx(expected, rel=1e-3)


def test_shortest_paths_break_ties_by_hop_count_then_predecessor(spark):
    rng = random.Random(3)
    edges = [
        (f"{n:02d}", f"{n + offset:02d}", rng.randint(1, 3))
        for n in range(3, 40)
        for offset in (-1, 1, 2)
    ]
    edges.append(("island", "03", 1))
    expected, queue = {}, [(0, 0, None, "05")]
    while queue:
        total_cost, hops, predecessor, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = (node, total_cost, hops, predecessor)
            for _, target, cost in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (total_cost + cost, hops + 1, node, target))
    paths_df = graph.shortest_paths(
        create_literal_df(spark, edges, "source string, target string, cost bigint"),
        create_literal_df(spark, [("05",)], "node string"),
    )
    assert sorted_rows(paths_df) == sorted(expected.values())


def test_community_detection_separates_loosely_connected_cliques(spark):
    edges = [
        (a, b, 10)
        for start in (0, 10, 20)
        for a, b in combinations(range(start, start + 5), 2)
    ]
    edges += [(4, 10, 1), (14, 20, 1)]
    communities_df = graph.detect_communities(
        create_literal_df(spark, edges, "source int, target int, weight bigint")
    )
    assert all(
        group == node // 10 * 10
        for node, group in collect_row_counts(communities_df, "node", "group_id")
    )


def test_similarity_join_finds_all_pairs_with_many_identical_sets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "OWNERS_PER_BLOCK", 4)
    rng = random.Random(4)
    item_sets = {n: set(rng.sample(range(14), rng.randint(3, 14))) for n in range(120)}
    item_sets |= {n: set(range(8 + n % 2)) for n in range(200, 230)}
    expected = [
        (a, b, len(x & y))
        for (a, x), (b, y) in combinations(item_sets.items(), 2)
        if min(len(x), len(y)) >= 5 and 5 * len(x & y) >= 4 * len(x | y)
    ]
    items_df = create_literal_df(
        spark,
        [(n, item) for n in item_sets for item in item_sets[n]] * 2,
        "owner int, item int",
    )
    pairs_df = similarity.find_similar_owners(items_df, Fraction(4, 5), 5)
    assert sorted_rows(pairs_df, "owner_a", "owner_b", "shared") == expected


def test_single_station_cars_produce_no_candidate_pairs(spark):
    rows = [(f"car{n}", n % 60, f"s{n % 4}") for n in range(8000)]
    assert (
        Meetings.of(create_literal_df(spark, rows, SIGHTINGS_SCHEMA))
        .of_roaming_cars(3)
        .isEmpty()
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_BLOCK", 10)
    skewed_df = spark.range(0, 203, 1, 1).select(
        (col("id") / 200).cast("long").alias("key"), "id"
    )
    pairs_df = joins.skew_join(
        skewed_df.toDF("key", "a"), skewed_df.toDF("key", "b"), "key", "b"
    )
    rows_per_partition = collect_row_counts(pairs_df.select(spark_partition_id()))
    assert rows_per_partition.total() == 200**2 + 3**2 and len(rows_per_partition) > 4


def test_community_detection_converges_on_long_chain_with_increasing_weights(spark):
    edges = [(n, n + 1, 1000 + n) for n in range(2000)]
    communities_df = graph.detect_communities(
        create_literal_df(spark, edges, "source int, target int, weight bigint")
    )
    group_ids = [group for _, group in sorted_rows(communities_df, "node", "group_id")]
    assert group_ids == sorted(group_ids) and 10 < len(set(group_ids)) < 70


def test_saturated_bloom_filter_preserves_matches_and_query_results(
    spark, odd_dir, monkeypatch
):
    input_df = spark.range(1000)
    assert joins.bloom_semi_join(input_df, spark.range(20)).count() == 20
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 1)
    assert collect_row_counts(
        joins.bloom_semi_join(input_df, spark.range(20))
    ) > collect_row_counts(spark.range(20))
    for name in (
        "watchlist_back_search",
        "watchlist_followers",
        "vehicle_attribute_search",
    ):
        assert_matches_sql(entry_points()[name](spark, odd_dir), name, odd_dir)


def test_similarity_join_prunes_candidates_sharing_only_one_rare_item(
    spark, monkeypatch
):
    rng = random.Random(3)
    candidate_dfs = []
    generate_candidates = similarity._candidates
    item_sets = [{-1 - n % 20, *rng.sample(range(100), 19)} for n in range(100)]
    item_sets.append(item_sets[0] - {max(item_sets[0])})
    rows = [
        (owner, item) for owner, item_set in enumerate(item_sets) for item in item_set
    ]

    def capture_candidates(*args):
        candidate_dfs.append(generate_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity, "_candidates", capture_candidates)
    items_df = create_literal_df(spark, rows, "owner int, item int")
    pairs_df = similarity.find_similar_owners(items_df, Fraction(4, 5), 5)
    assert sorted_rows(pairs_df) == [(0, 100, 19, 0.95)]
    assert candidate_dfs[0].count() == 1


@pytest.mark.parametrize("rows_per_block", [2, 20, 500])
def test_self_join_by_time_emits_each_pair_once_for_any_block_size(
    spark, monkeypatch, rows_per_block
):
    monkeypatch.setattr(joins, "ROWS_PER_BLOCK", rows_per_block)
    rng = random.Random(4)
    rows = [(n, rng.choice("xxxy"), rng.randrange(-100, 100)) for n in range(200)]
    input_df = create_literal_df(spark, rows, "id int, place string, second long")
    pairs_df = joins.self_join_by_time(input_df, "place", "second", 5).selectExpr(
        "a.id AS a", "b.id AS b"
    )
    expected = [
        (a[0], b[0])
        for a in rows
        for b in rows
        if a[1] == b[1] and 0 <= b[2] - a[2] <= 5
    ]
    assert sorted_rows(pairs_df) == expected
