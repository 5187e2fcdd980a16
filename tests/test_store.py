"""Tests that commits are atomic, idempotent, safe under concurrency and rewrite only affected partitions."""

from __future__ import annotations

import os
from collections import Counter
from contextvars import Context
from functools import partial
from pathlib import Path

import pytest

from tallyhouse.schema import STAGE_SALES, TARGET_SALES, Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.scratch import materialize, temporary_scratch
from tallyhouse.sources.store import TableStore
from tests.building import (
    UUID_RANGE_SIZE,
    row_multiset,
    list_data_files,
    orders,
    upsert_orders,
)

COUNTER = Table("counter", {"value": "bigint"})


def test_unwritten_table_is_empty(store):
    assert store.read(TARGET_SALES).columns == list(TARGET_SALES.columns)
    assert store.read(TARGET_SALES).isEmpty()


def test_failed_transaction_commits_nothing(spark, store):
    upsert_orders(store, (1, "old"))

    def failing_change(transaction):
        transaction.replace(STAGE_SALES, orders(spark, (1, "new")))
        transaction.upsert(TARGET_SALES, orders(spark, (1, "x" * 101)))

    with pytest.raises(Exception, match="does not fit"):
        store.commit(failing_change, "doomed")
    assert row_multiset(store.read(TARGET_SALES), "country") == Counter([("old",)])
    assert store.read(STAGE_SALES).isEmpty()
    assert not store.is_done("doomed")


@pytest.mark.parametrize("moves_made", range(5))
def test_commit_is_atomic_when_interrupted_at_any_rename(
    spark, store, monkeypatch, moves_made
):
    upsert_orders(store, (1, "old"))
    original_move = FileSystem.move
    allowed_moves = iter(range(moves_made))

    def move_or_interrupt(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "move", move_or_interrupt)
        upsert_orders(store, (1, "new"), (None, "new"), step="nightly")
    reopened = TableStore(spark, store.root)
    assert row_multiset(reopened.read(TARGET_SALES), "country") == (
        {("new",): 2} if moves_made else {("old",): 1}
    )
    assert reopened.is_done("nightly") == bool(moves_made)


def test_replaced_rows_are_retained(spark, store):
    upsert_orders(store, (1, "old"))
    upsert_orders(store, (1, "new"))
    assert (
        spark.read.parquet(*map(str, list_data_files(f"{store.root}/_replaced")))
        .first()
        .country
        == "old"
    )


def test_step_is_idempotent_even_after_later_commits(spark, store):
    for step in ("run 1/a", "run 1/a", "run 1/b", "run 2/a"):
        upsert_orders(store, (None, step), step=step)
    assert (
        upsert_orders(TableStore(spark, store.root), (None, "again"), step="run 1/a")
        is None
    )
    assert row_multiset(store.read(TARGET_SALES), "country") == Counter(
        zip(["run 1/a", "run 1/b", "run 2/a"])
    )


def test_concurrent_commits_do_not_lose_updates(spark, store):
    def increment(transaction):
        transaction.replace(
            COUNTER,
            transaction.read(COUNTER).selectExpr("zeroifnull(sum(value)) + 1 AS value"),
        )

    def commit_increments(num_commits):
        for _ in range(num_commits):
            TableStore(spark, store.root).commit(increment)

    run_concurrently(spark, *[partial(commit_increments, 5)] * 6)
    assert row_multiset(store.read(COUNTER)) == {(30,): 1}


def test_expired_lock_takeover_prevents_previous_holder_from_committing(
    spark, store, tmp_path
):
    def stalled_change(transaction):
        transaction.upsert(TARGET_SALES, orders(spark, (1, "stalled")))
        os.utime(tmp_path / "store" / "_lock", (0, 0))
        Context().run(upsert_orders, TableStore(spark, store.root), (1, "successor"))

    with pytest.raises(RuntimeError, match="taken over"):
        store.commit(stalled_change)
    assert row_multiset(store.read(TARGET_SALES), "country") == {("successor",): 1}


@pytest.mark.usefixtures("as_if_large")
def test_upsert_rewrites_only_affected_partitions(store):
    upsert_orders(
        store, *((i * UUID_RANGE_SIZE // 5, "old") for i in range(40)), (None, "old")
    )
    files_before = list_data_files(store.folder(TARGET_SALES))
    upsert_orders(store, (0, "new"), (20 * UUID_RANGE_SIZE, "new"), (None, "new"))
    files_after = list_data_files(store.folder(TARGET_SALES))
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (9, 1, 3)
    assert row_multiset(store.read(TARGET_SALES), "country") == {
        ("old",): 40,
        ("new",): 3,
    }


def test_partition_count_change_is_persisted(spark, store):
    upsert_orders(store, *((i * UUID_RANGE_SIZE, "old") for i in range(6)))
    upsert_orders(
        TableStore(spark, store.root, partitions=2), (5 * UUID_RANGE_SIZE, "new")
    )
    upsert_orders(store, (4 * UUID_RANGE_SIZE, "new"))
    assert len(list_data_files(store.folder(TARGET_SALES))) == 2
    assert row_multiset(store.read(TARGET_SALES), "country") == {
        ("old",): 4,
        ("new",): 2,
    }


def test_table_note_is_invalidated_when_rows_change(store):
    def read_note():
        return store.commit(
            lambda transaction: transaction.note(TARGET_SALES, "largest")
        )

    upsert_orders(store, *zip(range(40)))
    store.commit(lambda transaction: transaction.set_note(TARGET_SALES, "largest", 39))
    assert read_note() == 39
    upsert_orders(store, (99,))
    assert read_note() is None


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_temporary_scratch_removes_only_its_own_files(spark, store):
    def write_scratch_file():
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        return Path(file.removeprefix("file:"))

    existing_file = write_scratch_file()
    with pytest.raises(InterruptedError), temporary_scratch(spark):
        temp_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        store.fill({TARGET_SALES: materialize(orders(spark, (1,)))})
        raise InterruptedError
    assert [
        file.exists() for file in (existing_file, *temp_files, write_scratch_file())
    ] == [True, False, False, True]
    assert store.read(TARGET_SALES).count() == 1
