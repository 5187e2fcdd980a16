"""Tests for order table maintenance: archiving, retention, star schema loads, compaction and replication."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from tallyhouse.operators.upsert import build_change_feed, upsert
from tallyhouse.plans.archive import ARCHIVE, create_archive, refresh_archive
from tallyhouse.plans.maintenance import compact_orders
from tallyhouse.plans.replica import apply_change_feed
from tallyhouse.plans.retention import COLD_ORDERS, move_orders_to_cold_storage
from tallyhouse.plans.star_schema import DIMENSIONS, ORDER_FACTS, load_star_schema
from tallyhouse.schema import TARGET_SALES
from tallyhouse.sources.extracts import STAGED_ORDERS, WAREHOUSE_ORDERS, read_extracts
from tests.building import (
    row_multiset,
    list_data_files,
    get_executed_plan,
    orders,
    upsert_orders,
)


def test_archive_refresh_rewrites_only_affected_month_partitions(spark, store):
    def make_dated_orders(*pairs):
        return orders(
            spark,
            *({"uuid": uuid, "order_date": order_date} for uuid, order_date in pairs),
        )

    create_archive(
        store,
        make_dated_orders(
            (1, "1/5/2024"), (2, "2/5/2024"), (3, "3/5/2024"), (4, "soon")
        ),
    )
    files_before = list_data_files(store.folder(ARCHIVE))
    refresh_archive(store, make_dated_orders((2, "2024-03-09")))

    unchanged_by_partition = {
        file.parent.name: file in files_before
        for file in list_data_files(store.folder(ARCHIVE))
    }
    assert unchanged_by_partition == {
        "order_month=2024-01": True,
        "order_month=2024-03": False,
        "order_month=unknown": True,
    }
    archive_df = spark.read.parquet(store.folder(ARCHIVE))
    assert row_multiset(archive_df, "uuid") == Counter(zip([1, 2, 3, 4]))
    march_df = archive_df.filter("order_month = '2024-03'")
    assert row_multiset(march_df, "uuid") == Counter(zip([2, 3]))
    assert "PartitionFilters: [isnotnull(order_month" in get_executed_plan(march_df)


def test_cold_storage_move_is_idempotent_and_keeps_order_rows_together(store):
    def make_dated_rows(*pairs):
        return ({"uuid": uuid, "order_date": order_date} for uuid, order_date in pairs)

    upsert_orders(
        store,
        *make_dated_rows(
            (1, "1/1/2020"),
            (2, "1/1/2020"),
            (2, "1/1/2022"),
            (None, "1/1/2020"),
            (None, "old"),
        ),
    )
    assert [
        move_orders_to_cold_storage(store, date(year, 1, 1))
        for year in (2021, 2021, 2023)
    ] == [2, 0, 2]
    assert row_multiset(store.read(COLD_ORDERS), "uuid") == {
        (1,): 1,
        (2,): 2,
        (None,): 1,
    }
    assert row_multiset(store.read(TARGET_SALES), "order_date") == {("old",): 1}


def test_facts_joined_to_dimensions_match_upserted_orders(
    spark, store, awkward_extract
):
    stored_df, staged_df = read_extracts(
        spark, awkward_extract, WAREHOUSE_ORDERS, STAGED_ORDERS
    )
    for batch_df in (stored_df, staged_df):
        load_star_schema(store, batch_df)
    joined_df = store.read(ORDER_FACTS)
    for dimension in DIMENSIONS:
        dimension_df = store.read(dimension.table).withColumnRenamed(
            "member_key", dimension.fact_column
        )
        joined_df = joined_df.join(
            dimension_df.drop("first_load"), dimension.fact_column
        )
    assert row_multiset(joined_df, *stored_df.columns) == row_multiset(
        upsert(stored_df, staged_df, ["uuid"])
    )


def test_compaction_removes_only_exact_duplicates(spark, warehouse):
    warehouse.fill(
        {
            TARGET_SALES: orders(
                spark, (1, "a"), (1, "a"), (1, "a "), (None,), (None,), (None,)
            )
        }
    )
    assert [compact_orders(warehouse)[1] for _ in range(2)] == [3, 0]
    assert row_multiset(
        spark.table(f"{warehouse.database}.target_sales")
    ) == row_multiset(orders(spark, (1, "a"), (1, "a "), (None,)))


def test_replica_applies_multiple_change_feeds_and_rejects_replay(spark, store):
    original_df = orders(spark, (1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"))
    first_batch_df = orders(spark, (1, "a"), (3, "a"), (None, "a"))
    second_batch_df = orders(spark, (3, "b"), (3, "b"))
    intermediate_df = upsert(original_df, first_batch_df, ["uuid"])
    changes_df = build_change_feed(original_df, first_batch_df, ["uuid"]).union(
        build_change_feed(intermediate_df, second_batch_df, ["uuid"])
    )
    store.fill({TARGET_SALES: original_df})

    apply_change_feed(store, changes_df, "catch-up")
    apply_change_feed(store, changes_df, "catch-up")
    with pytest.raises(Exception, match="this copy does not hold"):
        apply_change_feed(store, changes_df)
    assert row_multiset(store.read(TARGET_SALES)) == row_multiset(
        upsert(intermediate_df, second_batch_df, ["uuid"])
    )
