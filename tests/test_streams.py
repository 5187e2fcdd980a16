"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tallyhouse.schema import BY_REGION, LANDED_COLUMNS, TARGET_SALES, Table
from tallyhouse.sources.extracts import UPLOAD_NOTICES, UPLOADS
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import triggers
from tallyhouse.streaming.workflow import run_on_notice
from tests.building import (
    make_timestamp,
    row_multiset,
    make_df,
    orders,
    make_payload,
    write_csv,
)

TIMED_RECORDS = Table(
    "timed_records", {"source_uploaded_at": "timestamp"} | LANDED_COLUMNS
)


class CrashAfterCommitStore(TableStore):
    """Simulates a crash after a micro-batch is committed, before Spark checkpoints it as complete."""

    def commit(self, change, step=None):
        super().commit(change, step)
        if step:
            raise InterruptedError("stopped after the commit")


class StreamSourceFolder:
    """A Parquet directory used as the streaming source for one table."""

    def __init__(self, spark, base_dir: Path, table: Table) -> None:
        self.spark = spark
        self.folder = base_dir / table.name
        self.table = table
        self.folder.mkdir()

    def with_new(self, *rows):
        if rows:
            make_df(self.spark, self.table.columns, rows).write.parquet(
                str(self.folder), mode="append"
            )
        return self.spark.readStream.schema(self.table.schema).parquet(str(self.folder))


def write_landing_file(
    landing_dir: Path, upload_id: int, *records, filename: str = "export.csv"
) -> None:
    epoch_micros = int(make_timestamp(days=upload_id).timestamp()) * 10**6
    write_csv(landing_dir / f"at{epoch_micros}_id{upload_id}_{filename}", *records)


def make_notification(
    notice_id: int, offset_seconds: float, object_key: str, sequencer: str | None = None
) -> tuple:
    return (
        notice_id,
        make_timestamp(seconds=offset_seconds),
        make_payload(object_key, sequencer),
    )


def crash_after_first_commit(start_query, store, *streams) -> None:
    with pytest.raises(StreamingQueryException, match="stopped after the commit"):
        start_query(
            CrashAfterCommitStore(store.spark, store.root), *streams
        ).awaitTermination()


def test_notification_reloads_file_overwritten_in_place(
    spark, store, tmp_path, landing, curated
):
    def start_query(target_store, notices_df):
        return run_on_notice(target_store, notices_df, str(landing), curated)

    source = StreamSourceFolder(spark, tmp_path, UPLOAD_NOTICES)
    write_csv(landing / "latest.csv", (1, "first"), ("", "keyless"))
    crash_after_first_commit(
        start_query, store, source.with_new(make_notification(1, 0, "latest.csv"))
    )
    write_csv(landing / "latest.csv", (1, "second"))
    start_query(
        store, source.with_new(make_notification(2, 9, "notes.txt"))
    ).awaitTermination()
    assert row_multiset(store.read(TARGET_SALES), "country") == Counter(
        zip(["first", "keyless"])
    )
    assert row_multiset(store.read(BY_REGION.target), "order_count") == {(2,): 1}

    start_query(
        store, source.with_new(make_notification(3, 10, "latest.csv"))
    ).awaitTermination()
    assert row_multiset(store.read(TARGET_SALES), "country") == Counter(
        zip(["second", "keyless"])
    )


def test_run_requests_are_deduplicated_per_write(spark, store, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, UPLOAD_NOTICES)
    initial_stream = source.with_new(
        make_notification(1, 9e6, "a.csv", "0A"),
        make_notification(2, 5, "a.csv"),
        make_notification(3, 5, "a.txt"),
    )
    crash_after_first_commit(triggers.follow_run_requests, store, initial_stream)
    redelivered_stream = source.with_new(
        make_notification(4, 1, "a.csv", "0A"), make_notification(5, 6, "a.csv")
    )
    triggers.follow_run_requests(store, redelivered_stream).awaitTermination()
    assert row_multiset(store.read(triggers.RUN_REQUESTS)) == Counter(
        [
            (
                "drop",
                "a.csv",
                "0A",
                make_timestamp(seconds=1),
                make_timestamp(seconds=9e6),
                2,
            ),
            (
                "drop",
                "a.csv",
                None,
                make_timestamp(seconds=5),
                make_timestamp(seconds=6),
                2,
            ),
        ]
    )
    assert not list(tmp_path.glob("store/_streams/*/state"))


def test_late_upload_merges_two_bursts(spark, store, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, UPLOADS)
    initial_stream = source.with_new(
        (1, "a.csv", make_timestamp()), (2, "a.csv", make_timestamp(seconds=600))
    )
    triggers.track_upload_bursts(store, initial_stream).awaitTermination()
    assert triggers.read_upload_bursts(store).count() == 2
    triggers.track_upload_bursts(
        store, source.with_new((3, "a.csv", make_timestamp(seconds=300)))
    ).awaitTermination()
    assert row_multiset(triggers.read_upload_bursts(store)) == Counter(
        [("a.csv", make_timestamp(), make_timestamp(seconds=600), 3, 2)]
    )
    assert not list(tmp_path.glob("store/_streams/*/state"))


def test_upload_matches_notification_in_either_arrival_order(spark, store, tmp_path):
    upload_source = StreamSourceFolder(spark, tmp_path, UPLOADS)
    notice_source = StreamSourceFolder(spark, tmp_path, UPLOAD_NOTICES)
    initial_streams = (
        upload_source.with_new(
            (1, "a.csv", make_timestamp(seconds=899)), (3, "c.csv", make_timestamp())
        ),
        notice_source.with_new(make_notification(1, 10, "b.csv")),
    )
    crash_after_first_commit(triggers.follow_missed_triggers, store, *initial_streams)
    assert row_multiset(triggers.read_missed_triggers(store), "missed") == {(True,): 2}

    late_streams = (
        upload_source.with_new((2, "b.csv", make_timestamp(seconds=10))),
        notice_source.with_new(
            make_notification(2, 1799, "a.csv"), make_notification(3, 901, "c.csv")
        ),
    )
    triggers.follow_missed_triggers(store, *late_streams).awaitTermination()
    assert row_multiset(
        triggers.read_missed_triggers(store), "upload_id", "notified_at", "missed"
    ) == Counter(
        [
            (1, make_timestamp(seconds=1799), False),
            (2, make_timestamp(seconds=10), False),
            (3, None, True),
        ]
    )
