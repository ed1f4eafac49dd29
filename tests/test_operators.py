"""Test the generic operators against plain Python, using null keys and a hot key with a third of the rows."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from pitchside.files import materialize
from pitchside.operators import graph
from pitchside.operators.communities import refine_communities
from pitchside.operators.components import (
    among_neighbours,
    connected_components,
    within_task,
)
from pitchside.operators.inner_products import top_inner_products
from pitchside.operators.joins import lookup_join, prefilter_by_keys, semi_join
from pitchside.operators.neighbours import nearest_neighbours
from pitchside.operators.pairs import pairs_within, pairs_within_record
from pitchside.operators.picks import first_per_key
from pitchside.operators.scan import (
    LastValue,
    OrderedGroups,
    RunningSum,
    as_of_join,
    previous,
)
from pitchside.operators.smoothing import SEGMENT_ROWS, smooth_exponentially
from pitchside.session import HEAVY_KEY_ROWS
from tests.comparing import assert_same_rows, frame

pytestmark = pytest.mark.side_by_side


def _generate_keyed_rows(n_rows: int, seed: int = 0) -> list[tuple]:
    """Generate (key, at, value) rows ordered by `at`, with long runs of null values."""
    rng = Random(seed)
    keys = rng.choices([0, None, *range(1, 41)], [25, 10, *[1] * 40], k=n_rows)
    return [
        (key, at, None if at // 60 % 3 == 0 else rng.randrange(-9, 9))
        for at, key in enumerate(keys)
    ]


_KEYED_ROWS_SCHEMA = "key bigint, at bigint, value bigint"


@pytest.mark.parametrize("layout", ["windows", "blocks", "whole"])
def test_scan_computes_running_values(spark, strained_spark, layout):
    rows = _generate_keyed_rows(500)
    expected, values_by_key = [], defaultdict(list)
    for key, at, value in rows:
        values = values_by_key[None if layout == "whole" else key]
        previous_value = values[-1] if values else None
        values += [] if value is None else [value]
        expected.append(
            (
                key,
                at,
                value,
                sum(values),
                previous_value,
                values[-1] if values else None,
            )
        )

    input_df = frame(
        spark if layout == "windows" else strained_spark, rows[::-1], _KEYED_ROWS_SCHEMA
    )
    groups = (
        OrderedGroups.whole(input_df, ["at"])
        if layout == "whole"
        else OrderedGroups.of(input_df, ["key"], ["at"])
    )
    result_df = groups.scan(
        total=RunningSum("value"), before=previous("value"), latest=LastValue("value")
    ).rows()
    assert result_df.orderBy("at").collect() == expected


@pytest.mark.parametrize("layout", ["windows", "blocks"])
def test_exponential_smoothing_matches_recurrence_across_segments(
    spark, strained_spark, layout
):
    rng = Random(0)
    rows = [
        (key, at, rng.uniform(-1, 3))
        for key, size in enumerate([1, 5, 4 * SEGMENT_ROWS + 3])
        for at in range(size)
    ]
    expected = []
    state_by_key = defaultdict(lambda: 0.5)
    for key, _, value in rows:
        expected.append((state_by_key[key], (value + state_by_key[key]) / 2))
        state_by_key[key] = expected[-1][1]

    input_df = frame(
        spark if layout == "windows" else strained_spark,
        rows,
        "key bigint, at bigint, value double",
    )
    smoothed_df = smooth_exponentially(
        OrderedGroups.of(input_df, ["key"], ["at"]), "value", "0.5D"
    )
    actual = smoothed_df.orderBy("key", "at").select("before", "after").collect()
    assert np.array(actual) == approx(np.array(expected), rel=0, abs=1e-14)


def test_as_of_join_uses_only_strictly_earlier_facts(strained_spark):
    facts = [(key, at // 4, at) for key, at, _ in _generate_keyed_rows(200)]
    probes = [(key, at // 2, at) for key, at, _ in _generate_keyed_rows(110, seed=1)]
    result_df = as_of_join(
        frame(strained_spark, probes, "key bigint, asked bigint, probe_id bigint"),
        frame(strained_spark, facts, "key bigint, at bigint, fact_id bigint"),
        ["key"],
        ("asked", "probe_id"),
        ("at", "fact_id"),
        total=RunningSum("fact_id"),
    )
    expected = [
        sum(
            fact_id for fact_key, at, fact_id in facts if fact_key == key and at < as_of
        )
        for key, as_of, _ in probes
    ]
    assert [row.total for row in result_df.orderBy("probe_id").collect()] == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    facts_df = frame(strained_spark, _generate_keyed_rows(300) * 2, _KEYED_ROWS_SCHEMA)
    dimension_df = frame(
        strained_spark,
        [(0, "a"), (0, "b"), (None, "c"), (3, "d"), (99, "e")],
        "key bigint, name string",
    )
    assert_same_rows(
        lookup_join(facts_df, dimension_df, ["key"], how),
        facts_df.join(dimension_df, "key", how),
    )


@pytest.mark.parametrize("operator", ["join", "scan"])
def test_hot_key_is_split_across_partitions(spark, operator):
    session = spark.newSession()
    session.conf.set(HEAVY_KEY_ROWS, "1000")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS at"
    )
    if operator == "join":
        result_df = lookup_join(skewed_df, session.range(60_000).toDF("key"), ["key"])
    else:
        result_df = (
            OrderedGroups.of(skewed_df, ["key"], ["at"])
            .scan(step=RunningSum("1"))
            .rows()
            .where("step > 0")
        )
    hot_key_fractions = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0) / 20_000)
        .collect()
    )
    assert sum(fraction for _, fraction in hot_key_fractions) == approx(1)
    assert max(fraction for _, fraction in hot_key_fractions) < 0.25


def test_prefilter_drops_unmatched_rows_without_shuffle_when_keys_cannot_be_broadcast(
    strained_spark,
):
    facts_df = strained_spark.range(100_000, numPartitions=7)
    keys_df = strained_spark.range(0, 100_000, 50)
    filtered_df = prefilter_by_keys(
        facts_df, keys_df.selectExpr("int(id) AS id"), ["id"]
    )
    assert filtered_df.select(F.spark_partition_id()).distinct().count() == 7
    assert (
        set(keys_df.collect()) <= set(filtered_df.collect())
        and filtered_df.count() < 2_050
    )
    assert sorted(semi_join(facts_df, keys_df).collect()) == keys_df.collect()


def test_first_per_key_preserves_nulls(spark):
    input_df = frame(
        spark, [(1, 5, 50), (1, 2, None), (None, 3, 30)], _KEYED_ROWS_SCHEMA
    )
    assert first_per_key(input_df, ["key"], "at").orderBy("at").collect() == [
        (1, 2, None),
        (None, 3, 30),
    ]


@pytest.mark.parametrize("tile_members", [4, 100])
@pytest.mark.parametrize("pairing", [pairs_within, pairs_within_record])
def test_each_pair_appears_once_regardless_of_tile_size(
    strained_spark, tile_members, pairing
):
    groups = {1: range(-10, 20), 2: range(3), 3: [7]}
    members_df = frame(
        strained_spark,
        [(key, at, 2 * at) for key, ids in groups.items() for at in ids],
        _KEYED_ROWS_SCHEMA,
    )
    pairs_df = pairing(members_df, "key", "at", "value", tile_members=tile_members)
    expected = [
        (key, a, b, 2 * a, 2 * b)
        for key, ids in groups.items()
        for a, b in combinations(ids, 2)
    ]
    assert (
        sorted(pairs_df.select("key", "p1", "p2", "value1", "value2").collect())
        == expected
    )


_EDGES_SCHEMA = "p1 bigint, p2 bigint, weight double"
_LABELS_SCHEMA = "node bigint, label bigint"


def _generate_graph_with_hub() -> list[tuple]:
    rng = Random(0)
    return [
        (a, b, rng.uniform(0.1, 2))
        for a, b in combinations(range(40), 2)
        if b == 20 or rng.random() < 0.15
    ]


def test_triangles(strained_spark):
    weights = {(a, b): weight for a, b, weight in _generate_graph_with_hub()}
    triangles = [
        nodes
        for nodes in combinations(range(40), 3)
        if weights.keys() >= set(combinations(nodes, 2))
    ]
    actual = graph.triangles(
        frame(strained_spark, _generate_graph_with_hub(), _EDGES_SCHEMA)
    ).collect()
    expected = [
        (nodes, sorted(weights[pair] for pair in combinations(nodes, 2)))
        for nodes in triangles
    ]
    assert sorted((tuple(row.nodes), sorted(row.weights)) for row in actual) == expected


def test_page_rank(strained_spark):
    weights = np.zeros((40, 40))
    for a, b, weight in _generate_graph_with_hub():
        weights[a, b] = weights[b, a] = weight
    scores = np.full(40, 1 / 40)
    for _ in range(6):
        scores = 0.15 / 40 + 0.85 * weights @ (scores / weights.sum(axis=0))
    result_df = graph.page_rank(
        frame(strained_spark, _generate_graph_with_hub(), _EDGES_SCHEMA),
        steps=6,
        damping=0.85,
    )
    assert [row.score for row in result_df.orderBy("node").collect()] == approx(scores)


@pytest.mark.parametrize("reach", [within_task, among_neighbours])
def test_connected_components_handles_long_chain_split_across_tasks(spark, reach):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    chain = Random(0).sample(range(-500, 500), 1000)
    star = range(2**63 - 60, 2**63)
    edges = [*pairwise(chain), *((leaf, star[-1]) for leaf in star[:-1]), (600, 601)]
    edges_df = frame(
        session, Random(1).sample(edges, len(edges)), "p1 bigint, p2 bigint"
    )
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, (600, 601))
        for node in nodes
    ]
    assert sorted(connected_components(edges_df, reach).collect()) == sorted(expected)


def test_node_moves_to_community_with_strongest_edges(spark):
    clique_edges = [
        (a, b, 1.0)
        for nodes in (range(6), range(6, 12), (20, 21))
        for a, b in combinations(nodes, 2)
    ]
    labels = [(node, int(node >= 5)) for node in (*range(12), 20, 21)]
    edges_df = frame(spark, [*clique_edges, (5, 6, 0.1)], _EDGES_SCHEMA)
    result_df = refine_communities(
        edges_df, frame(spark, labels, "node bigint, label bigint"), max_steps=2
    )
    assert [row.component for row in result_df.orderBy("node").collect()] == [0] * 6 + [
        6
    ] * 6 + [20] * 2


def test_refinement_recovers_planted_partition_over_multiple_iterations(spark):
    clique_edges = [
        (a, b, 100.0)
        for nodes in (range(5), range(5, 10))
        for a, b in combinations(nodes, 2)
    ]
    # A path attached to the first clique starts with the second's label. Each node moves only after its predecessor.
    path_edges = [
        (a, b, 16 / 2**i) for i, (a, b) in enumerate(pairwise([0, 20, 21, 22, 23]))
    ]
    edges_df = frame(spark, [*clique_edges, *path_edges, (5, 23, 0.5)], _EDGES_SCHEMA)
    labels_df = frame(
        spark,
        [(node, int(node >= 5)) for node in (*range(10), *range(20, 24))],
        _LABELS_SCHEMA,
    )
    stopped_early, converged = [
        refine_communities(edges_df, labels_df, steps).orderBy("node").collect()
        for steps in (2, None)
    ]
    assert [row.component for row in converged] == [0] * 5 + [5] * 5 + [0] * 4
    assert stopped_early != converged


def test_refinement_does_not_broadcast_node_tables(spark):
    clique_edges = [
        (a, b, 1.0)
        for nodes in (range(6), range(6, 12))
        for a, b in combinations(nodes, 2)
    ]
    edges_df = materialize(frame(spark, [*clique_edges, (5, 6, 0.1)], _EDGES_SCHEMA))
    labels_df = frame(
        spark, [(node, int(node >= 5)) for node in range(12)], _LABELS_SCHEMA
    )
    with patch(
        "pitchside.operators.communities.materialize", wraps=materialize
    ) as materialize_spy:
        result_df = refine_communities(edges_df, labels_df)
    assert [row.component for row in result_df.orderBy("node").collect()] == [0] * 6 + [
        6
    ] * 6
    gain_dfs = [
        call.args[0]
        for call in materialize_spy.call_args_list
        if "gain" in call.args[0].columns
    ]
    plans = [
        df._jdf.queryExecution().sparkPlan().toString()
        for df in gain_dfs
        if df.sparkSession is spark
    ]
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_communities_merge_when_no_single_node_move_improves_modularity(spark):
    groups = [range(0, 5), range(5, 10), range(10, 22), range(22, 34)]
    internal_edges = [
        (a, b, 1.0) for nodes in groups for a, b in combinations(nodes, 2)
    ]
    edges_df = frame(
        spark,
        [
            *internal_edges,
            *[(a, b, 0.4) for a in groups[0] for b in groups[1]],
            (9, 10, 0.1),
        ],
        _EDGES_SCHEMA,
    )
    labels_df = frame(
        spark,
        [(node, label) for label, nodes in enumerate(groups) for node in nodes],
        _LABELS_SCHEMA,
    )
    actual = refine_communities(edges_df, labels_df).orderBy("node").collect()
    assert [row.component for row in actual] == [0] * 10 + [10] * 12 + [22] * 12


def test_top_inner_products_match_brute_force(strained_spark):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(30, 4))
    items = rng.normal(size=(900, 4)) * rng.uniform(0.1, 3, (900, 1))
    items[:300], queries[0] = items[0], 0
    result_df = top_inner_products(
        frame(
            strained_spark,
            list(enumerate(queries.tolist())),
            "query_id bigint, query array<double>",
        ),
        frame(
            strained_spark,
            list(enumerate(items.tolist())),
            "item_id bigint, item array<double>",
        ),
        count=4,
        eligible="item_id % 30 != query_id AND (query_id != 7 OR item_id > 897)",
    )
    expected = []
    for query_id, query in enumerate(queries):
        eligible = [
            item
            for item in range(900)
            if item % 30 != query_id and (query_id != 7 or item > 897)
        ]
        expected += [
            (query_id, item)
            for item in sorted(
                eligible, key=lambda item: -round(query @ items[item], 9)
            )[:4]
        ]
    assert (
        result_df.orderBy("query_id", "place").select("query_id", "item_id").collect()
        == expected
    )


def test_node_without_internal_edges_becomes_singleton_community(spark):
    labels_df = frame(
        spark, [(1, 0), (2, 0), (3, 9), (4, 0)], "node bigint, label bigint"
    )
    edges_df = frame(spark, [(1, 2, 1.0), (2, 3, 1.0), (3, 4, 1.0)], _EDGES_SCHEMA)
    result_df = refine_communities(edges_df, labels_df, max_steps=0)
    assert sorted(result_df.collect()) == [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)]


def test_nearest_neighbours_handles_distinct_and_duplicate_points(spark):
    vectors = np.random.default_rng(0).uniform(size=(30_000, 9))
    vectors[:10_000] = vectors[0]
    points_df = frame(
        spark, list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    actual = nearest_neighbours(points_df, 5).toArrow().to_pandas()
    assert len(
        actual.drop_duplicates(["id", "neighbour"]).query("id != neighbour")
    ) == 5 * len(vectors)
    true_distances = np.linalg.norm(
        vectors[actual["id"]] - vectors[actual["neighbour"]], axis=1
    )
    assert np.allclose(actual["distance"], true_distances)

    distinct_sample = actual[actual["id"] >= 29_500]
    kth_distances = {
        i: np.sort(np.linalg.norm(vectors - vectors[i], axis=1))[5]
        for i in distinct_sample["id"].unique()
    }
    assert (
        distinct_sample["distance"] <= distinct_sample["id"].map(kth_distances) + 1e-9
    ).mean() >= 0.9
