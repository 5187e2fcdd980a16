"""Tests for the batch jobs that load CSV files into tables."""

from __future__ import annotations

import threading
from collections import Counter

import pytest

from tallyhouse.plans import workflow
from tallyhouse.plans.raw_load import run_raw_load, upsert_stage
from tallyhouse.plans.workflow import run_workflow
from tallyhouse.schema import STAGE_SALES, TARGET_SALES
from tallyhouse.sources.warehouse import Warehouse
from tests.building import HEADER, row_multiset, orders, write_csv


def test_raw_load_resolves_columns_by_name(store, landing, curated):
    column_names = ["note", *reversed(HEADER.upper().split(","))]
    (landing / "a.csv").write_bytes(
        f"\ufeff{','.join(column_names)}\r\nhello{',' * 13}\"Velkia, Free\",7\r\n".encode()
    )
    run_raw_load(store, str(landing), curated)
    assert row_multiset(store.read(TARGET_SALES), "uuid", "country") == Counter(
        [(7, "Velkia, Free")]
    )


def test_raw_load_handles_different_column_order_per_file(
    spark, warehouse, landing, curated
):
    write_csv(landing / "a.csv", (1, "standard"))
    run_raw_load(warehouse, str(landing), curated)
    (landing / "b.csv").write_text(
        HEADER.replace("uuid,Country", "note,Country,uuid") + "\nhello,swapped,2"
    )
    (landing / "c.csv").touch()
    run_raw_load(Warehouse.create(spark, warehouse.database), str(landing), curated)
    for table_name in ("curated_orders", "target_sales"):
        loaded_rows = row_multiset(
            spark.table(f"{warehouse.database}.{table_name}"), "uuid", "country"
        )
        assert loaded_rows == Counter([(1, "standard"), (2, "swapped")])


def test_rollups_run_concurrently(store, landing, curated, monkeypatch):
    start_barrier = threading.Barrier(2, timeout=30)
    monkeypatch.setattr(workflow, "load_rollup", lambda *_: start_barrier.wait())
    write_csv(landing / "a.csv", (1,))
    assert sorted(run_workflow(store, str(landing), curated).groups.values()) == [0, 1]


def test_upsert_stage_preserves_stage_and_is_idempotent_per_run_id(spark, store):
    stage_df = orders(spark, (1, "new"), (None, "keyless"))
    store.fill({STAGE_SALES: stage_df, TARGET_SALES: orders(spark, (1, "old"))})
    upsert_stage(store, "repair")
    upsert_stage(store, "repair")
    assert (
        row_multiset(store.read(STAGE_SALES))
        == row_multiset(store.read(TARGET_SALES))
        == row_multiset(stage_df)
    )


def test_resumed_run_does_not_require_landing_files(store, landing, curated):
    write_csv(landing / "a.csv", (1,))
    run_raw_load(store, str(landing), curated, "nightly")
    assert run_workflow(store, str(landing / "gone"), curated, "nightly").groups == {
        "region": 1,
        "country_item": 1,
    }
