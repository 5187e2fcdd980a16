"""Tests that jobs on tables too large to broadcast shuffle only keys, not full rows."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.history import versions
from tallyhouse.history.readmission import readmit_over_wide_orders
from tallyhouse.history.rollback import roll_back_deliveries
from tallyhouse.operators import skew
from tallyhouse.operators.picking import (
    split_by_position,
    split_replaced_rows,
    with_row_positions,
)
from tallyhouse.operators.upsert import latest_rows, get_superseded_rows
from tallyhouse.plans.raw_load import run_raw_load
from tallyhouse.plans.workflow import monthly_batches, run_workflow
from tallyhouse.quality import keyless
from tallyhouse.schema import OVER_WIDE_ORDERS, TARGET_SALES
from tallyhouse.session import unsorted_writes
from tallyhouse.sources.extracts import LANDING_ROWS, UPLOADS
from tallyhouse.sources.scratch import materialize
from tests.building import (
    make_timestamp,
    row_multiset,
    make_delivery,
    make_df,
    orders,
    settings,
    upsert_orders,
    write_csv,
)


@pytest.fixture
def moved(spark, monkeypatch) -> Iterator[set[str]]:
    """Collect the columns shuffled or sorted by any Parquet write, with automatic broadcast joins disabled."""
    columns = set()
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plan = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        columns.update(
            re.findall(
                r"(\w+)#",
                "".join(re.findall(r"\) (?:Exchange|Sort)\nInput (.*)", plan)),
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield columns


@pytest.fixture
def key_shuffles(spark, monkeypatch) -> Iterator[list[int]]:
    """Count the shuffles on ``uuid`` in each row-selection write, with automatic broadcast joins disabled."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        if "_words" in writer._df.columns:
            plan = spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "simple"
            )
            shuffle_counts.append(plan.count("Exchange hashpartitioning(uuid#"))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_counts


def capture_first_args(monkeypatch, module, func_name):
    """Patch a function and return a list that records the first argument of each call."""
    captured = []
    original_func = getattr(module, func_name)
    monkeypatch.setattr(
        module,
        func_name,
        lambda df, *args: captured.append(df) or original_func(df, *args),
    )
    return captured


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_split_by_position_is_disjoint_and_complete(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = with_row_positions(
        materialize(spark.range(20_000, numPartitions=2)).filter("id > 9")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        selected, remaining = (
            row_multiset(split_df, "id")
            for split_df in split_by_position(
                df, df.filter("id % 7 = 0 AND id < 15000")
            )
        )
    assert selected == dict.fromkeys(zip(range(14, 15_000, 7)), 1)
    assert selected + remaining == dict.fromkeys(zip(range(10, 20_000)), 1)


def test_keyless_matching_builds_views_only_for_candidate_orders(spark, monkeypatch):
    view_inputs = capture_first_args(monkeypatch, keyless, "_views")
    landing_df = make_df(spark, LANDING_ROWS.columns, [(1, 1, None, "a")])
    target_df = orders(
        spark,
        (1, "b"),
        {"uuid": 2, "country": "a", "region": "x"},
        {"uuid": 3, "region": "x"},
    )
    assert row_multiset(keyless.match_keyless_records(landing_df, target_df)) == {
        (1, 1, 2, 1, 1): 1
    }
    assert row_multiset(view_inputs[-1], "uuid") == {(1,): 1, (2,): 1}


def test_unsorted_writes_restores_session_config(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            nested_value = spark.conf.get(config_key)
        assert spark.conf.get(config_key) == nested_value != "0"
    assert spark.conf.get(config_key, None) is None
    (custom_session := spark.newSession()).conf.set(config_key, "3")
    with unsorted_writes(custom_session):
        assert custom_session.conf.get(config_key) == "3"
    assert custom_session.conf.get(config_key) == "3"


def create_two_month_deliveries(spark):
    """Return landing and uploads DataFrames for one January delivery and one February delivery."""
    landing_df = make_df(
        spark,
        LANDING_ROWS.columns,
        [(1, 1, "7", "first"), (2, 1, "7", "second"), (2, 2, "8", "only")],
    )
    return landing_df, make_df(
        spark,
        UPLOADS.columns,
        [(1, "a.csv", make_timestamp(days=1)), (2, "b.csv", make_timestamp(days=40))],
    )


def test_monthly_batches_does_not_shuffle_full_rows(spark, moved):
    batches = monthly_batches(*create_two_month_deliveries(spark))
    assert {month: batch_df.count() for month, batch_df in batches.items()} == {
        "2025-01": 1,
        "2025-02": 2,
    }
    assert "ship_date" not in moved


def test_history_compares_versions_only_for_orders_with_multiple_rows(
    spark, store, monkeypatch
):
    compared_dfs, (landing_df, uploads_df) = capture_first_args(
        monkeypatch, versions, "in_sequence"
    ), create_two_month_deliveries(spark)
    versions.rebuild_order_history(
        store,
        landing_df,
        uploads_df.filter("upload_id = 1"),
        orders(spark, (9, "stored")),
    )
    versions.extend_order_history(store, landing_df, uploads_df.filter("upload_id = 2"))
    history = row_multiset(
        store.read(versions.ORDER_HISTORY),
        "country",
        "version_no",
        F.isnull("valid_to"),
    )
    assert history == {
        ("stored", 1, True): 1,
        ("first", 1, False): 1,
        ("second", 2, True): 1,
        ("only", 1, True): 1,
    }
    assert [row_multiset(df, "uuid") for df in compared_dfs] == [{}, {(7,): 2}]


def test_rollback_shuffles_only_affected_orders(spark, store, monkeypatch, moved):
    store.fill(
        {
            TARGET_SALES: materialize(
                make_delivery(spark, 40, (7, "second"), (8, "only"))
            )
        }
    )
    # latest_rows may shuffle full rows of the affected orders. Each has only one row here, so it is safe to stub.
    monkeypatch.setattr("tallyhouse.history.rollback.latest_rows", lambda df, *_: df)
    roll_back_deliveries(
        store,
        *create_two_month_deliveries(spark),
        orders(spark),
        make_timestamp(days=31),
        make_timestamp(days=59),
    )
    assert row_multiset(store.read(TARGET_SALES), "country") == {("first",): 1}
    assert moved & {"uuid", "ship_date"} == {"uuid"}


def test_readmission_does_not_shuffle_full_target_rows(spark, store, moved):
    upsert_orders(store, (1, "old"), (2, "kept"))
    store.fill(
        {
            OVER_WIDE_ORDERS: make_delivery(
                spark, 1, {"uuid": 1, "country": "new", "order_priority": "Critical"}
            )
        }
    )
    assert readmit_over_wide_orders(store) == 1
    assert row_multiset(store.read(TARGET_SALES), "country") == {
        ("new",): 1,
        ("kept",): 1,
    }
    assert moved & {"uuid", "ship_date"} == {"uuid"}


def test_sql_inserted_rows_are_partitioned_without_shuffle(spark, warehouse, moved):
    spark.sql(
        f"INSERT INTO {warehouse.name(TARGET_SALES)} (uuid, country) VALUES (1, 'old'), (2, 'kept')"
    )
    upsert_orders(warehouse, (1, "new"))
    assert row_multiset(warehouse.table(TARGET_SALES), "country") == {
        ("new",): 1,
        ("kept",): 1,
    }
    assert moved & {"uuid", "ship_date"} == {"uuid"}


def test_raw_load_does_not_shuffle_full_rows(store, landing, curated, moved):
    upsert_orders(store, (1, "old"), (2, "kept"))
    write_csv(landing / "a.csv", (1, "new"))
    run_raw_load(store, str(landing), curated)
    assert row_multiset(store.read(TARGET_SALES), "country") == {
        ("new",): 1,
        ("kept",): 1,
    }
    assert moved & {"uuid", "ship_date"} == {"uuid"}


@pytest.mark.usefixtures("as_if_large")
def test_superseded_rows_complement_latest_rows_and_keep_hot_key_distributed(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN id div 6 END AS key"
    df = spark.range(8000, numPartitions=4).selectExpr(
        "id", key_expr, "nullif(id % 7 div 3, 0) AS version"
    )
    superseded_df = get_superseded_rows(df, "key", F.col("version"))
    assert row_multiset(superseded_df) + row_multiset(
        latest_rows(df, "key", F.col("version"))
    ) == row_multiset(df)
    assert (
        len(row_multiset(superseded_df.filter("key = 0"), F.spark_partition_id())) == 4
    )


def get_compression_codecs(df) -> set[str]:
    """Return the compression codecs of the non-empty Parquet files backing ``df``."""
    footers = [pq.read_metadata(file.removeprefix("file:")) for file in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.mark.parametrize(("corrections", "stored_keys_move"), [(1, False), (50, True)])
def test_upsert_shuffles_target_keys_only_for_large_batches(
    store, monkeypatch, moved, corrections, stored_keys_move
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2000)
    upsert_orders(store, *((uuid, "old") for uuid in range(60)), (None, "old"))
    upsert_orders(store, *((uuid, "new") for uuid in range(corrections)), (None, "new"))
    assert row_multiset(store.read(TARGET_SALES), "country") == {
        ("old",): 61 - corrections,
        ("new",): corrections + 1,
    }
    assert ("_row" in moved) == stored_keys_move
    assert "ship_date" not in moved


def test_history_rebuild_finds_duplicate_keys_in_one_shuffle(
    spark, store, key_shuffles
):
    versions.rebuild_order_history(
        store, *create_two_month_deliveries(spark), orders(spark, *zip(range(8, 3008)))
    )
    assert row_multiset(store.read(versions.ORDER_VERSIONS), "version_no") == {
        (1,): 3001,
        (2,): 2,
    }
    assert key_shuffles == [1]


def test_sql_writes_use_zstd_compression(spark, warehouse):
    spark.sql(
        f"INSERT OVERWRITE {warehouse.name(TARGET_SALES)} (uuid, country) VALUES (1, 'inserted')"
    )
    assert row_multiset(warehouse.table(TARGET_SALES), "country") == {("inserted",): 1}
    assert get_compression_codecs(warehouse.read(TARGET_SALES)) == {"ZSTD"}


def test_large_run_shuffles_target_and_stage_keys_once_each(
    store, landing, curated, monkeypatch, key_shuffles
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2000)
    upsert_orders(store, *((uuid, "old") for uuid in range(60)))
    write_csv(landing / "a.csv", *((uuid, "new") for uuid in range(10, 70)))
    run_workflow(store, str(landing), curated)
    assert row_multiset(store.read(TARGET_SALES), "country") == {
        ("old",): 10,
        ("new",): 60,
    }
    # The staged keys are aliased for the join, so they are only counted if they are shuffled before it.
    assert key_shuffles == [1]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("nulls_match", [False, True])
def test_large_batch_with_duplicate_keys_replaces_only_matching_rows(
    spark, nulls_match
):
    target_keys = [0] * 50 + [1, 2, 2, -1, -1, None]
    stage_keys = [0, 0, 2, 2] + [1, None] * 500 + list(range(3, 5000))
    target_df = with_row_positions(materialize(orders(spark, *zip(target_keys))))
    replaced_df, unmatched_df = split_replaced_rows(
        target_df, materialize(orders(spark, *zip(stage_keys))), ["uuid"], nulls_match
    )
    assert row_multiset(unmatched_df, "uuid") == (
        {(-1,): 2} if nulls_match else {(-1,): 2, (None,): 1}
    )
    assert row_multiset(replaced_df, "uuid") + row_multiset(
        unmatched_df, "uuid"
    ) == row_multiset(target_df, "uuid")
