"""Tests for the operators: correctness against plain Python references and behaviour under data skew."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators.components import group_by_shared_values
from tallyhouse.operators.ordering import (
    BLOCK_COLUMN,
    BlockOrdering,
    in_sequence,
    value_positions,
)
from tallyhouse.operators.skew import find_hot_key_hashes, join_lookup, repeated
from tallyhouse.operators.totals import aggregate_totals
from tallyhouse.operators.upsert import (
    build_change_feed,
    latest_rows,
    build_stage_from_feed,
    upsert,
)
from tests import building
from tests.building import row_multiset, get_executed_plan, make_df, orders

KEYED_SCHEMA = {"a": "int", "b": "string", "value": "int"}
keyed_rows = st.lists(
    st.tuples(
        st.sampled_from([None, 0, 1]),
        st.sampled_from([None, "x", "x "]),
        st.integers(0, 1),
    )
)


def python_upsert(target, stage):
    stage_keys = {row[:2] for row in stage if None not in row[:2]}
    return [row for row in target if row[:2] not in stage_keys] + stage


@settings(max_examples=8, deadline=None, derandomize=True)
@given(keyed_rows, keyed_rows)
def test_upsert_and_change_feed_match_python_reference(spark, target, stage):
    input_dfs = make_df(spark, KEYED_SCHEMA, target), make_df(
        spark, KEYED_SCHEMA, stage
    )
    expected = Counter(python_upsert(target, stage))
    assert row_multiset(upsert(*input_dfs, ["a", "b"])) == expected

    replica = Counter(target)
    for *row, change_type, row_count in build_change_feed(
        *input_dfs, ["a", "b"]
    ).collect():
        replica[tuple(row)] += row_count if change_type == "insert" else -row_count
    assert replica == expected

    rebuilt_stage_df = build_stage_from_feed(
        input_dfs[0], build_change_feed(*input_dfs, ["a", "b"]), ["a", "b"]
    )
    assert (
        Counter(python_upsert(target, list(map(tuple, rebuilt_stage_df.collect()))))
        == expected
    )


def test_upsert_uses_delete_insert_semantics(spark):
    target_df = orders(
        spark, (1, "old"), (2, "kept"), (None, "old"), (3, "old"), (3, "older")
    )
    stage_df = orders(
        spark, (1, None), (3, "new"), (3, "new"), (None, "new"), (9, "new")
    )
    upserted_df = upsert(
        target_df, stage_df.select(*reversed(stage_df.columns)), ["uuid"]
    )
    assert upserted_df.columns == target_df.columns
    assert row_multiset(upserted_df, "uuid", "country") == Counter(
        [
            (1, None),
            (2, "kept"),
            (3, "new"),
            (3, "new"),
            (9, "new"),
            (None, "old"),
            (None, "new"),
        ]
    )
    rerun_df = upsert(upserted_df, stage_df, ["uuid"])
    assert row_multiset(rerun_df, "uuid", "country") == row_multiset(
        upserted_df, "uuid", "country"
    ) + Counter([(None, "new")])


def test_upsert_replaces_null_keys_when_nulls_match(spark):
    upserted_df = upsert(
        orders(spark, (None, "old")),
        orders(spark, (None, "new")),
        ["uuid"],
        nulls_match=True,
    )
    assert row_multiset(upserted_df, "country") == Counter([("new",)])


def test_latest_rows_keeps_ties_and_null_keys(spark):
    expected = [
        (1, "tie", 2),
        (1, "tie", 2),
        (2, "only", 0),
        (None, "old", 1),
        (None, "new", 2),
    ]
    assert row_multiset(
        latest_rows(
            make_df(spark, KEYED_SCHEMA, [(1, "old", 1), *expected]),
            "a",
            F.col("value"),
        )
    ) == Counter(expected)


def test_totals_skip_nulls_and_count_rows(spark):
    orders_df = orders(
        spark,
        {"region": "a"},
        {"total_revenue": 1, "uuid": 7},
        {"total_revenue": 2, "uuid": 7},
    )
    totals = row_multiset(
        aggregate_totals(orders_df, ["region"]),
        "region",
        "total_revenue",
        "order_count",
    )
    assert totals == Counter([("a", None, 1), (None, 3, 2)])


@pytest.fixture
def small_tasks(spark, as_if_large):
    """Lower the AQE size thresholds so that Spark splits skewed partitions in test-sized data."""
    size_configs = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    with building.settings(
        spark, {f"spark.sql.adaptive.{name}": "1k" for name in size_configs}
    ):
        yield


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("are_copies", [False, True])
def test_join_lookup_distributes_hot_key_across_partitions(spark, hot_key, are_copies):
    id_col = F.col("id")
    key_col = F.when(id_col % 2 == 0, F.lit(hot_key)).otherwise(id_col)
    df = (
        spark.range(64_000, numPartitions=64)
        .select(key_col, key_col if are_copies else id_col)
        .toDF("key", "payload")
    )
    lookup_df = spark.range(64_000).select(id_col, id_col + 1).toDF("key", "found")
    joined_df = join_lookup(
        df, lookup_df, ["key"], "left", hot=find_hot_key_hashes(df, ["key"])
    )

    count_exprs = F.count("*").alias("rows"), F.count("found").alias("found")
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(*count_exprs).collect()
    )
    assert sum(partition.rows for partition in partition_counts) == 64_000
    assert sum(partition.found for partition in partition_counts) == (
        32_000 if hot_key is None else 64_000
    )
    assert max(partition.rows for partition in partition_counts) < 64_000 / 4


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    hot_rows = [(key, "x", value) for key in (None, 0, 1) for value in range(40)]
    df = make_df(
        spark, KEYED_SCHEMA, [*hot_rows, (2, "y", 0), (3, "y", 0)]
    ).repartition(5)
    lookup_df = make_df(
        spark,
        {"a": "int", "found": "string"},
        [(None, "null"), (0, "hot"), (2, "cold"), (9, "unused")],
    )
    for hot_key_hashes in ((), find_hot_key_hashes(df, ["a"])):
        assert row_multiset(
            join_lookup(df, lookup_df, ["a"], how, hot=hot_key_hashes)
        ) == row_multiset(df.join(lookup_df, "a", how))


@pytest.mark.usefixtures("as_if_large")
def test_large_row_replication_is_split_across_partitions(spark):
    replicated_df = repeated(
        make_df(
            spark,
            KEYED_SCHEMA,
            [(1, "many", 2_000_001), (2, "none", 0), (None, "two", 2)],
        ),
        "value",
    )
    partition_counts_df = replicated_df.groupBy("b", F.spark_partition_id()).count()
    assert row_multiset(partition_counts_df.groupBy("b").sum("count")) == Counter(
        [("many", 2_000_001), ("two", 2)]
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1_000_000


@pytest.mark.usefixtures("small_tasks")
def test_upsert_uses_aqe_skew_join_for_mildly_skewed_key(spark):
    # One key has 0.09% of the rows. Pad them to several times the average partition size to mimic a job with many partitions.
    uuid = F.when(F.col("id") % 1100 == 0, 0).otherwise(F.col("id")).alias("uuid")
    padding = F.when(
        uuid == 0,
        F.expr("concat_ws('', transform(sequence(1, 500), n -> md5(concat(id, n))))"),
    )
    target_df = spark.range(200_000, numPartitions=16).select(
        uuid, padding.alias("padding")
    )
    plan = get_executed_plan(
        upsert(target_df, target_df.filter("uuid % 2 = 1"), ["uuid"]).select(
            F.max("padding")
        )
    )
    assert "skew=true" in plan


def test_upsert_broadcasts_small_stage_without_shuffling_target(spark):
    plan = get_executed_plan(upsert(spark.range(1000), spark.range(10), ["id"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_lag_lead_and_running_sum_are_correct_for_any_group_size(spark):
    rng = random.Random(1)
    group_sizes = {None: 40, 0: 150, 1: 4, 2: 3, 3: 1}
    rows = [
        (key, f"{i:03}", rng.choice([None, -1, 5]))
        for key, size in group_sizes.items()
        for i in range(size)
    ]

    def add_window_columns(group_df, ordering):
        value = F.col("value")
        lag_lead_df = ordering.with_next(
            ordering.with_previous(group_df, "previous", value), "next", value
        )
        return ordering.with_running_sum(
            lag_lead_df, "so_far", F.zeroifnull(value), total="total"
        )

    expected = []
    for _, group_rows in groupby(rows, lambda row: row[0]):
        group_rows = list(group_rows)
        values = [value for *_, value in group_rows]
        running_sums = list(accumulate(value or 0 for value in values))
        windowed_rows = zip(
            group_rows, [None, *values], [*values[1:], None], running_sums
        )
        expected += [
            (*row, *window_values, running_sums[-1])
            for row, *window_values in windowed_rows
        ]
    unordered_df = make_df(spark, KEYED_SCHEMA, rng.sample(rows, len(rows)))
    assert row_multiset(
        in_sequence(unordered_df, ["a"], ["b"], add_window_columns)
    ) == Counter(expected)


@pytest.mark.usefixtures("as_if_large")
def test_running_min_propagates_across_all_null_blocks(spark):
    values = {20: 7, 30: 9, 150: 3}
    df = make_df(
        spark,
        KEYED_SCHEMA,
        [(0, f"{i:03}", values.get(i)) for i in range(200)] + [(1, "alone", 8)],
    )

    def add_running_min(group_df, ordering):
        return ordering.with_running_min(group_df, "least", F.col("value"))

    running_mins = row_multiset(
        in_sequence(df, ["a"], ["b"], add_running_min), "a", "least"
    )
    assert running_mins == {(0, None): 20, (0, 7): 130, (0, 3): 50, (1, 8): 1}


@pytest.mark.usefixtures("as_if_large")
def test_block_ordering_splits_single_group_into_blocks(spark):
    blocks = (
        BlockOrdering([], ["id"])
        .in_blocks(spark.range(8000))
        .groupBy(BLOCK_COLUMN)
        .count()
        .collect()
    )
    assert max(block["count"] for block in blocks) < 2000


@pytest.mark.usefixtures("as_if_large")
def test_value_positions(spark):
    df = make_df(
        spark,
        KEYED_SCHEMA,
        [(1, None, value) for value in (5, 3, 5, 9, 5)] + [(None, None, 4)],
    )
    assert row_multiset(value_positions(df, ["a"], "value")) == Counter(
        [(1, 3, 1, 1, 5), (1, 5, 2, 4, 5), (1, 9, 5, 5, 5), (None, 4, 1, 1, 1)]
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(1, 501), 500)
    edges = [(member, link) for i, member in enumerate(chain) for link in (i, i + 1)]
    edges += [(member, -1) for member in range(1000, 1300)] + [
        (2000, -2),
        (2001, None),
        (2002, None),
    ]
    components_df = group_by_shared_values(
        make_df(spark, {"member": "int", "link": "int"}, edges),
        "member",
        "link",
        "head",
    )
    expected_roots = dict.fromkeys(range(2, 501), 1) | dict.fromkeys(
        range(1001, 1300), 1000
    )
    assert row_multiset(components_df) == Counter(expected_roots.items())
