"""Check that optimized query plans match naive implementations and spread hot keys across tasks."""

import random
from itertools import accumulate, pairwise
from pathlib import Path

import pytest

from tests.brute_force.changes import find_connected_components
from tests.brute_force.data import group_by
from tests.helpers import assert_same_rows, create_df, get_query_plan, collect_rows
from wakeline.plans import sequences
from wakeline.plans.graphs import connected_components, walk_to_roots
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate, last_per_key
from wakeline.plans.staging import collect_small, run_concurrently, materialize, staged
from wakeline.queries import changes, dimensions, logs


@pytest.fixture(scope="module")
def series():
    """Return skewed (key, position, value) rows with one hot key, a null key and many null values."""
    rng = random.Random(0)
    keys = ["hot"] * 6 + ["a", "b", None]
    return [
        (rng.choice(keys), position, rng.choice([None, None, rng.randint(-9, 9)]))
        for position in range(-100, 200)
    ]


@pytest.mark.parametrize("segment", ["0", "place", "shiftright(place, 3)"])
def test_segmented_windows_match_unsegmented_windows(spark, series, segment):
    df = create_df(spark, series, "key string, place int, value int")
    actual_df = sequences.with_running(
        sequences.with_previous(df, ["key"], ["place"], segment, "value"),
        ["key"],
        ["place"],
        segment,
        total=sequences.running_sum("value"),
        peak=sequences.running_max("value"),
        latest=sequences.running_last("value"),
    )
    expected = []
    for group in group_by(series, lambda row: row[0]).values():
        prefixes = accumulate([] if row[2] is None else [row[2]] for row in group)
        for row, previous, values in zip(group, [(None,) * 3, *group], prefixes):
            expected.append(
                (
                    *row,
                    previous[2],
                    sum(values),
                    max(values, default=None),
                    values[-1] if values else None,
                )
            )
    assert_same_rows(actual_df, expected)


def test_row_numbers_are_contiguous_across_partitions(spark, series, sql_settings):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = create_df(spark, series, "key string, place int, value int")
    start_offsets_df = create_df(spark, [("a", 50)], "key string, start long")
    groups = group_by(series, lambda row: row[0])
    expected = [
        (*row, n)
        for key, group in groups.items()
        for n, row in enumerate(group, 50 if key == "a" else 0)
    ]
    with sequences.numbering(
        df, ["key"], ["place"], "n", start_offsets_df
    ) as numbered_df:
        assert_same_rows(numbered_df, expected)


def test_quantile_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(4000).selectExpr("id * id * id * id AS number")
    bucket_sizes_df = (
        sequences.with_quantile(df, "number", "part", count=40).groupBy("part").count()
    )
    assert max(size for _, size in collect_rows(bucket_sizes_df)) <= 3 * 4000 / 40


def test_lookup_between_aggregations_uses_skew_join(spark, sql_settings):
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        }
    )
    facts_df = spark.range(0, 150_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 7, id % 1000) AS key", "xxhash64(id) AS noise"
    )
    lookup_df = aggregate(
        spark.range(5000).selectExpr("id % 1000 AS key"), ["key"], "count(*) AS size"
    )
    actual_df = aggregate(
        lookup_join(facts_df, lookup_df, ["key"]),
        ["key"],
        "sum(size) AS total",
        "max(noise) AS noise",
    )
    assert sum(row.total for row in actual_df.collect()) == 150_000 * 5
    assert "skew=true" in get_query_plan(actual_df)


def test_last_per_key_partially_aggregates_before_shuffle(spark):
    df = spark.range(10).selectExpr("id % 2 AS key", "id", "map('a', id) AS image")
    _, before_shuffle = get_query_plan(last_per_key(df, ["key"], "id")).split(
        "Exchange"
    )
    assert "partial_max_by" in before_shuffle


@pytest.mark.parametrize("edges_per_task", [200, 10_000])
def test_connected_components(spark, edges_per_task):
    rng = random.Random(1)
    chain_edges = pairwise(range(200))
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges = [*chain_edges, *star_edges, *star_edges[:9], *random_edges, (5000, 5000)]
    labels = collect_rows(
        connected_components(create_df(spark, edges, "a long, b long"), edges_per_task)
    )
    expected = find_connected_components([(a, b) for a, b in edges if a != b])
    assert len(labels) == len(expected)
    actual = {
        frozenset(node for node, _ in group)
        for group in group_by(labels, lambda label: label[1]).values()
    }
    assert actual == set(expected.values())


def test_walk_to_roots_classifies_rooted_orphaned_and_cyclic_nodes_at_any_depth(spark):
    rooted = [(n, n - 1 if n else None) for n in range(70)]
    orphaned = [(n, n - 1) for n in range(100, 133)]
    cyclic = [(n, 200 + (n + 1) % 20) for n in range(200, 220)] + [
        (300, 300),
        (301, 300),
        (302, 205),
    ]
    paths_df = walk_to_roots(
        create_df(spark, rooted + orphaned + cyclic, "node int, parent int")
    )
    expected = [(n, "rooted", "/".join(map(str, range(n + 1)))) for n, _ in rooted]
    expected += [(n, "orphaned", None) for n, _ in orphaned] + [
        (n, "cyclic", None) for n, _ in cyclic
    ]
    assert_same_rows(
        paths_df.selectExpr(
            "node", "status", "array_join(CAST(path AS ARRAY<STRING>), '/')"
        ),
        expected,
    )


def test_routing_parses_once_broadcasts_routes_and_avoids_python_udfs(spark, sample):
    plan = get_query_plan(dimensions.dim_route(spark, sample.folder))
    assert plan.count("parseJson(concat([, envelope") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_live_routing_uses_equi_joins_without_forcing_broadcast(
    spark, sample, sql_settings
):
    assert (
        get_query_plan(dimensions.dim_route_live(spark, sample.folder)).count(
            "BroadcastHashJoin"
        )
        == 2
    )
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(dimensions.dim_route_live(spark, sample.folder))
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_unused_columns_and_row_images_are_pruned(spark, sample):
    assert "msg_value" not in get_query_plan(
        logs.topic_offset_gaps(spark, sample.folder)
    )
    assert '["after"], MapType' in get_query_plan(
        dimensions.dim_route(spark, sample.folder)
    )
    assert '["after"], MapType' not in get_query_plan(
        changes.cdc_transactions(spark, sample.folder)
    )


def test_intermediate_results_use_checkpoint_dir_and_staged_files_are_cleaned_up(spark):
    def list_checkpoint_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))

    initial_files = list_checkpoint_files()
    materialize(spark.range(3))
    persisted_files = list_checkpoint_files()
    with staged(spark.range(3)):
        assert initial_files < persisted_files < list_checkpoint_files()
    assert list_checkpoint_files() == persisted_files


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_small(spark.range(3), 2, "rows")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
