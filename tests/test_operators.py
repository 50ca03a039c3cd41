"""Test the distributed operators against brute-force results, including on skewed keys."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from carelens.operators.components import find_connected_components
from carelens.operators.intervals import compute_peak_concurrency, count_overlaps
from carelens.operators.lookups import join_lookup
from carelens.operators.numbering import number_rows, rank_rows, stratified_sample
from carelens.operators.streaks import find_streaks
from carelens.operators.versions import changes_from
from tests.support import assert_same_rows, get_final_plan, settings, sorted_rows

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_df(spark, column_names: str, rows: list[tuple]):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), zip(*rows, strict=True), strict=True)))
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(20_000).selectExpr(
        "id AS appointment_id", "IF(id % 2 = 0, 0, id % 5001) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_join_matches_unsalted_join(spark, skewed, how, first_key):
    lookup_df = spark.range(first_key, 4000).selectExpr("id AS key", "id * 2 AS value")
    with settings(spark, NO_BROADCAST):
        assert_same_rows(
            join_lookup(skewed, lookup_df, "key", how),
            skewed.join(lookup_df, "key", how),
        )


def test_salting_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "32"}):
        joined_df = join_lookup(
            skewed, spark.range(5001).selectExpr("id AS key"), "key"
        )
        max_partition_rows = max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
    assert max_partition_rows < 20_000 / 8


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    def get_join_plan(num_keys: int) -> str:
        return get_final_plan(
            join_lookup(skewed, spark.range(num_keys).selectExpr("id AS key"), "key")
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(5000)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_is_pruned_by_semi_join_for_small_input(spark, how):
    small_df = spark.range(-5, 20).selectExpr("id AS appointment_id", "id div 2 AS key")
    lookup_df = spark.range(50_000).selectExpr("id AS key", "id * 2 AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_same_rows(
            join_lookup(small_df, lookup_df, "key", how),
            small_df.join(lookup_df, "key", how),
        )
        assert "LeftSemi, BuildRight" in get_final_plan(
            join_lookup(small_df, lookup_df, "key", how)
        )


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    ids_df = spark.range(-500, 2500).selectExpr("id * 3000000000000 AS id")
    numbered = sorted_rows(number_rows(ids_df, "id", "key", after=7))
    assert [key for key, _ in numbered] == list(range(8, 3008))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            sorted_rows(number_rows(ids_df.repartition(5), "id", "key", after=7))
            == numbered
        )


def test_ranks_follow_sort_order_across_range_partitions(spark):
    with settings(spark, NO_BROADCAST):
        ranked = sorted_rows(
            rank_rows(spark.range(5000).repartition(3), [desc("id")], "rank")
        )
    assert ranked == [(value, 5000 - value) for value in range(5000)]


def test_stratified_sample_has_exact_quotas_and_depends_only_on_seed_and_ids(spark):
    size_expr = "CASE WHEN id < 1 THEN 1 WHEN id < 21 THEN 20 WHEN id < 42 THEN 21 ELSE 4958 END AS size"
    df = spark.range(5000).selectExpr("id", size_expr)
    sample = sorted_rows(stratified_sample(df, ["size"], "id", one_in=20, seed=3))
    assert Counter(row[1:] for row in sample) == {
        (1, 1.0): 1,
        (20, 20.0): 1,
        (21, 10.5): 2,
        (4958, 4958 / 248): 248,
    }
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            sorted_rows(
                stratified_sample(
                    df.orderBy(desc("id")), ["size"], "id", one_in=20, seed=3
                )
            )
            == sample
        )
    assert (
        sorted_rows(stratified_sample(df, ["size"], "id", one_in=20, seed=4)) != sample
    )


def test_change_detection_skips_stale_and_replayed_rows_but_accepts_timestamp_ties(
    spark,
):
    columns = "id value created_at"
    stored_df = make_df(
        spark, columns, [(1, "kept", 5), (2, None, 5), (3, "old", 5), (4, "old", 5)]
    )
    incoming_df = make_df(
        spark,
        columns,
        [(1, "stale", 4), (2, None, 5), (3, None, 5), (4, "old", 6), (5, "new", 1)],
    )
    with changes_from(stored_df, incoming_df, "id") as changes:
        assert sorted_rows(changes.withdrawn) == [(3, "old", 5), (4, "old", 5)]
        assert sorted_rows(changes.added) == [
            (3, None, 5),
            (4, "old", 6),
            (5, "new", 1),
        ]


def test_overlap_counts_match_pairwise_comparison(spark):
    rng = random.Random(2)
    starts = [(rng.randrange(3), rng.randrange(-100, 100) * 7200) for _ in range(400)]
    intervals = [
        (group, start, start + rng.choice((1, 7200, 7201, 86_400, 900_000)))
        for group, start in starts
    ]
    expected = {
        (
            *row,
            sum(
                other[0] == row[0] and other[1] < row[2] and row[1] < other[2]
                for other in intervals
            )
            - 1,
        )
        for row in intervals
    }
    assert sorted_rows(
        count_overlaps(make_df(spark, "owner opens closes", intervals), "owner")
    ) == sorted(expected)


def test_adjacent_intervals_do_not_increase_peak_concurrency(spark):
    intervals = [
        (1, 0, 10),
        (1, 10, 20),
        (1, 30, 200_000),
        (1, 35, 40),
        (1, 86_399, 86_460),
    ]
    assert sorted_rows(
        compute_peak_concurrency(make_df(spark, "day opens closes", intervals), ["day"])
    ) == [(1, 5, 2, 35)]


@pytest.mark.parametrize("blocks", [1, 7, 100])
def test_streaks_are_independent_of_partition_boundaries(spark, blocks):
    rng = random.Random(3)
    owners = [rng.choice((0, rng.randrange(30))) for _ in range(900)]
    events = [
        (owner, rng.randrange(-60, 60), event_id, rng.random() < 0.7)
        for event_id, owner in enumerate(owners)
    ]
    expected = []
    for owner, owner_events in groupby(sorted(events), key=lambda event: event[0]):
        runs = [
            list(run) for _, run in groupby(owner_events, key=lambda event: event[3])
        ]
        streaks = (run for run in runs if run[0][3] and len(run) >= 2)
        expected += [
            (owner, run[0][2], run[0][1], run[-1][1], len(run), run is runs[-1])
            for run in streaks
        ]
    with settings(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": str(blocks)}):
        actual_df = find_streaks(
            make_df(spark, "owner second event_id is_hit", events),
            "owner",
            min_length=2,
        )
        assert sorted_rows(actual_df) == sorted(expected)


def test_connected_components_handle_chains_stars_and_cycles(spark):
    chain = [(node, node + 1) for node in range(600)]
    star = [(-1, node) for node in range(1000, 3000)]
    labels_df = find_connected_components(
        make_df(spark, "a b", [*chain, *star, (5000, 5001), (5001, 5000), (6000, 6000)])
    )
    components = groupby(
        sorted_rows(labels_df, "component", "node"), key=lambda row: row[0]
    )
    members = [[node for _, node in rows] for _, rows in components]
    assert sorted(members) == [[-1, *range(1000, 3000)], list(range(601)), [5000, 5001]]
