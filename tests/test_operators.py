"""Test the DataFrame operators against brute-force results on small inputs with ties, duplicates and a skewed key."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise, zip_longest

import pytest
from pyspark.sql import functions as F

from tapstar.operators.components import with_connected_component
from tapstar.operators.edit_distance import edit_distance_join
from tapstar.operators.history import (
    build_validity_intervals,
    create_empty_history,
    merge_snapshot,
)
from tapstar.operators.joins import as_of_join, broadcast_if_small, lookup
from tapstar.operators.median import exact_median
from tapstar.operators.proximity import (
    find_nearest_within_radius,
    with_proximity_cluster,
)
from tapstar.operators.ranking import deduplicate_by_precedence, top_n_per_group
from tests.support import assert_same_rows, at, executed_plan, settings, table

POINTS_SCHEMA = "id string, x double, y double"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def compute_expected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def collect_components(labelled_df):
    nodes_by_component = defaultdict(set)
    for node, component in labelled_df.select("id", "component").collect():
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def generate_points(prefix, seed):
    """Generate sparse, dense, coincident and extreme points, using whole metres to produce distance ties."""
    rng = random.Random(seed)
    coords = [(rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(90)]
    coords += [(rng.randint(0, 12), rng.randint(0, 12)) for _ in range(70)]
    coords += [(3, 4)] * 80 + [(-0.0, 0.0), (1e300, 5), (1e300, 9), (-1e300, 1e18)]
    return [(f"{prefix}{i}", float(x), float(y)) for i, (x, y) in enumerate(coords)]


def test_connected_components_with_long_chain_hub_and_isolated_nodes(spark):
    rng = random.Random(1)
    nodes = [f"n{i}" for i in range(700)] + [""]
    edges = [*pairwise(nodes[:300]), *((nodes[300], leaf) for leaf in nodes[301:550])]
    edges += [(rng.choice(nodes[550:]), rng.choice(nodes[550:])) for _ in range(70)] + [
        ("", ""),
        *edges[:20],
    ]
    rng.shuffle(edges)
    nodes_df = table(spark, "id string", zip(nodes))
    edges_df = table(spark, "a string, b string", edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        assert collect_components(
            with_connected_component(nodes_df, "id", edges_df)
        ) == compute_expected_components(nodes, edges)


@pytest.mark.parametrize("bucket_size", [1000, 25], ids=["sparse", "crowded"])
def test_edit_distance_join_matches_brute_force(spark, bucket_size):
    rng = random.Random(2)

    def generate_words(count):
        stems = ("".join(rng.choices("ABC", k=rng.randint(1, 6))) for _ in range(count))
        return sorted({rng.choice(["", "SAINT", "SANT"]) + stem for stem in stems})

    texts = generate_words(120) + ["X" * 300]
    names = generate_words(200) + ["X" * 149 + "Y" + "X" * 151]
    pairs = [
        (text, name, edit_distance(text, name)) for text in texts for name in names
    ]
    result_df = edit_distance_join(
        table(spark, "t string", zip(texts)),
        table(spark, "n string", zip(names)),
        2,
        bucket_size,
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[2] <= 2])


@pytest.mark.parametrize("box_size", [1000, 3], ids=["sparse", "crowded"])
def test_nearest_within_radius_matches_brute_force(spark, box_size):
    origins = generate_points("o", 3)
    targets = generate_points("t", 4)
    expected = []
    for origin_id, *origin_xy in origins:
        neighbours = sorted(
            (dist, target_id)
            for target_id, *target_xy in targets
            if (dist := math.dist(origin_xy, target_xy)) <= 10
        )
        distance, nearest_id = neighbours[0] if neighbours else (None, None)
        expected.append((origin_id, nearest_id, distance, len(neighbours)))
    result_df = find_nearest_within_radius(
        table(spark, POINTS_SCHEMA, origins),
        table(spark, POINTS_SCHEMA, targets),
        10.0,
        box_size,
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("box_size", [1000, 2], ids=["sparse", "crowded"])
def test_proximity_clusters_match_brute_force(spark, box_size):
    points = generate_points("p", 5)
    edges = [
        (a, b)
        for a, *a_xy in points
        for b, *b_xy in points
        if math.dist(a_xy, b_xy) <= 5
    ]
    result_df = with_proximity_cluster(
        table(spark, POINTS_SCHEMA, points), 5.0, box_size
    )
    assert collect_components(result_df) == compute_expected_components(
        [point_id for point_id, *_ in points], edges
    )


@pytest.mark.parametrize("count", [1, 2, 501, 1000])
def test_exact_median_with_low_accuracy_sketch(spark, count):
    rng = random.Random(count)
    values = [rng.choice([-1.0, rng.random(), rng.random()]) for _ in range(count)]
    df = table(spark, "value double", zip([*values, None]))
    assert exact_median(df, "value", accuracy=20) == pytest.approx(
        statistics.median(values), rel=1e-12
    )


def test_median_of_all_null_column_is_none(spark):
    assert exact_median(table(spark, "value double", [(None,)]), "value") is None


def test_validity_intervals_span_week_boundaries(spark):
    rng, rows, expected = random.Random(6), [], []
    for key, count in {"busy": 400, "calm": 12, "once": 1}.items():
        hours = sorted(rng.sample(range(24 * 150), count))
        key_rows = [
            (
                key,
                at("2024-01-01") + timedelta(hours=hour),
                rng.choice(["a", "a", "a", None]),
            )
            for hour in hours
        ]
        changes = [next(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        rows += key_rows
        for (_, start, value), next_change in zip_longest(changes, changes[1:]):
            expected.append(
                (key, start, next_change and next_change[1], not next_change, value)
            )
    observations_df = table(spark, "id string, time timestamp, value string", rows)
    assert_same_rows(
        build_validity_intervals(observations_df, "id", "time", ["value"]), expected
    )


def test_merge_snapshot_closes_and_opens_rows_idempotently(spark):
    first_ts = at("2024-01-01")
    second_ts = at("2024-02-01")
    old_df = table(
        spark,
        "id string, value string",
        [("same", None), ("changed", "a"), ("gone", "a")],
    )
    new_df = table(
        spark,
        "id string, value string",
        [("same", None), ("changed", None), ("added", "b")],
    )
    history_df = create_empty_history(old_df, "id", ["value"])
    for snapshot_df, snapshot_ts in [
        (old_df, first_ts),
        (new_df, second_ts),
        (new_df, second_ts),
    ]:
        history_df = merge_snapshot(
            history_df, snapshot_df, F.lit(snapshot_ts), "id", ["value"]
        )
    closed_rows = [
        ("changed", first_ts, second_ts, False, "a"),
        ("gone", first_ts, second_ts, False, "a"),
    ]
    current_rows = [
        ("same", first_ts, None, True, None),
        ("changed", second_ts, None, True, None),
    ]
    assert_same_rows(
        history_df, [*closed_rows, *current_rows, ("added", second_ts, None, True, "b")]
    )


def test_as_of_join_matches_latest_state_on_or_before_each_day(spark):
    days = [
        ("a", date(2024, 1, 1)),
        ("a", date(2024, 1, 2)),
        ("a", date(2024, 1, 9)),
        ("b", date(2024, 1, 1)),
    ]
    states = [
        ("a", None, 0),
        ("a", date(2024, 1, 2), 1),
        ("a", date(2024, 1, 5), None),
        ("b", date(2024, 1, 2), 7),
    ]
    result_df = as_of_join(
        table(spark, "id string, day date", days),
        table(spark, "id string, day date, n int", states),
        ["id"],
        "day",
    )
    assert_same_rows(
        result_df,
        [(*day, state) for day, state in zip(days, [0, 1, None, None], strict=True)],
    )


def test_deduplicate_keeps_highest_precedence_row_with_nulls_last(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("a", None, "z"),
        (None, None, None),
        (None, None, None),
    ]
    deduplicated_df = deduplicate_by_precedence(
        table(spark, "id string, n int, text string", rows),
        ["id"],
        ["n", "text"],
        c=F.count("*"),
    )
    assert_same_rows(deduplicated_df, [("a", 2, "b", 4), (None, None, None, 2)])


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("odd", F.col("id") % 2), ["odd"], [F.desc("id")], 2
    )
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "row_number(), 2, Partial" in executed_plan(top_df)


def test_lookup_splits_skewed_partition(spark):
    join_key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    skewed_df = spark.range(30_000, numPartitions=8).select(
        join_key.alias("key"), F.sha1(F.col("id").cast("string"))
    )
    joined_df = lookup(skewed_df, "key", skewed_df.groupBy("key").count(), "key")
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        assert "skew=true" in executed_plan(joined_df)
    assert joined_df.where("key = 'hot' AND count = 10000").count() == 10_000


@pytest.mark.parametrize("max_rows, is_broadcast", [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, max_rows, is_broadcast):
    with settings(spark, NO_BROADCAST_CONF):
        plan = executed_plan(
            spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast
