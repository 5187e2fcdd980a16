"""Trigger monitoring: deduplicate notifications, sessionize upload bursts, and detect missed triggers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import add_seconds, time_bucket_start
from tallyhouse.operators.deliveries import is_csv
from tallyhouse.operators.ordering import Ordering, in_sequence
from tallyhouse.operators.upsert import get_replaced_rows
from tallyhouse.plans.triggers import notified_csv_objects
from tallyhouse.schema import Table
from tallyhouse.sources.notices import parse_notified_objects
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.streaming.sink import commit_each_batch, merge_groups

BURST_GAP_SECONDS = 300
NOTICE_TIMEOUT_SECONDS = 15 * 60

_WEEK_OF_SLOT = f"unix_seconds(slot) div {7 * 24 * 3600}"

RUN_REQUESTS = Table(
    "run_requests",
    {
        "bucket": "string",
        "object_key": "string",
        "sequencer": "string",
        "first_received_at": "timestamp",
        "last_received_at": "timestamp",
        "times_notified": "bigint",
    },
    keys=("bucket", "object_key", "sequencer"),
    nulls_match=True,
    partition_key="xxhash64(bucket, regexp_extract(object_key, '^(.*)/', 1))",
)
UPLOAD_SLOTS = Table(
    "upload_slots",
    {
        "object_key": "string",
        "slot": "timestamp",
        "first_uploaded_at": "timestamp",
        "last_uploaded_at": "timestamp",
        "upload_count": "bigint",
        "last_upload_id": "bigint",
    },
    keys=("object_key", "slot"),
    partition_key=_WEEK_OF_SLOT,
)
# Upload and notification events, keyed by object key and 15-minute slot. Notifications have a null upload_id.
TRIGGER_EVENTS = Table(
    "trigger_events",
    {
        "object_key": "string",
        "slot": "timestamp",
        "happened_at": "timestamp",
        "upload_id": "bigint",
        "notified_at": "timestamp",
    },
    keys=("object_key", "slot"),
    partition_key=_WEEK_OF_SLOT,
)


def follow_run_requests(
    store: TableStore, notices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate a stream of notifications into exactly one ``run_requests`` row per CSV write.

    A write is identified by bucket, key and sequencer. Its row also records the first and last notification
    times and the notification count.
    """
    received_at = F.col("received_at")
    requests = notified_csv_objects(notices).withColumns(
        {
            "first_received_at": received_at,
            "last_received_at": received_at,
            "times_notified": F.lit(1),
        }
    )
    aggregations = [
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("times_notified").alias("times_notified"),
    ]
    return _merge_each_batch(requests, store, RUN_REQUESTS, aggregations, every)


def track_upload_bursts(
    store: TableStore, uploads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Pre-aggregate a stream of CSV uploads for :func:`read_upload_bursts`.

    Uploads are bucketed into time slots as long as the maximum gap within a burst, so a key's uploads in one
    slot always belong to the same burst. A late upload therefore updates one row, even if it merges two bursts.
    """
    uploaded_at = F.col("uploaded_at")
    slot_columns = [
        "object_key",
        time_bucket_start(uploaded_at, BURST_GAP_SECONDS),
        uploaded_at,
        uploaded_at,
        F.lit(1),
        "upload_id",
    ]
    aggregations = [
        F.min("first_uploaded_at").alias("first_uploaded_at"),
        F.max("last_uploaded_at").alias("last_uploaded_at"),
        F.sum("upload_count").alias("upload_count"),
        F.max(F.struct("last_uploaded_at", "last_upload_id"))["last_upload_id"].alias(
            "last_upload_id"
        ),
    ]
    slots = uploads.filter(is_csv()).select(*slot_columns).toDF(*UPLOAD_SLOTS.columns)
    return _merge_each_batch(slots, store, UPLOAD_SLOTS, aggregations, every)


def read_upload_bursts(store: TableStore) -> DataFrame:
    """Return one row per burst of writes to a key at most five minutes apart. Only its last upload needs loading."""
    # This window holds at most one row per five minutes, regardless of how often a file is overwritten.
    slot_window = Window.partitionBy("object_key").orderBy("slot")
    previous_uploaded_at = F.lag("last_uploaded_at").over(slot_window)
    is_new_burst = F.col("first_uploaded_at") > add_seconds(
        previous_uploaded_at, BURST_GAP_SECONDS
    )
    return (
        store.read(UPLOAD_SLOTS)
        .withColumn("after_a_gap", is_new_burst)
        .withColumn("burst", F.count_if("after_a_gap").over(slot_window))
        .groupBy("object_key", "burst")
        .agg(
            F.min("first_uploaded_at").alias("first_uploaded_at"),
            F.max("last_uploaded_at").alias("last_uploaded_at"),
            F.sum("upload_count").alias("upload_count"),
            F.max_by("last_upload_id", "slot").alias("last_upload_id"),
        )
        .drop("burst")
    )


def follow_missed_triggers(
    store: TableStore, uploads: DataFrame, notices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Match a stream of uploads with a stream of notifications for :func:`read_missed_triggers`.

    A notification matches uploads of the same key from the preceding 15 minutes. It is written to both its
    own 15-minute slot and the previous one, so each upload can be matched within its own slot. Each micro-batch
    recomputes only the slots it adds to. Unlike a stream-stream join, this needs no watermark and avoids
    pairing every upload of a hot key with every notification.
    """
    slot = time_bucket_start(F.col("happened_at"), NOTICE_TIMEOUT_SECONDS)
    upload_events = (
        uploads.filter(is_csv())
        .select("object_key", F.col("uploaded_at").alias("happened_at"), "upload_id")
        .withColumn("slot", slot)
    )
    notice_events = (
        parse_notified_objects(notices)
        .filter(is_csv())
        .select("object_key", F.col("received_at").alias("happened_at"))
        .withColumn(
            "slot", F.explode(F.array(slot, add_seconds(slot, -NOTICE_TIMEOUT_SECONDS)))
        )
    )

    def recompute_slots(transaction: Transaction, batch: DataFrame) -> None:
        # Notifications with the same key and timestamp match the same uploads, so deduplicate them.
        new_events = materialize(batch.distinct())
        stored_events = transaction.read(TRIGGER_EVENTS, near=new_events).select(
            *new_events.columns
        )
        affected_events = get_replaced_rows(
            stored_events, new_events, TRIGGER_EVENTS.keys
        )
        transaction.upsert(
            TRIGGER_EVENTS, _with_next_notice(affected_events.union(new_events))
        )

    events = upload_events.unionByName(notice_events, allowMissingColumns=True)
    return commit_each_batch(events, store, TRIGGER_EVENTS.name, recompute_slots, every)


def read_missed_triggers(store: TableStore) -> DataFrame:
    """Return every CSV upload with its earliest ``notified_at``, flagged as ``missed`` if no notification matches."""
    return (
        store.read(TRIGGER_EVENTS)
        .dropna(subset="upload_id")
        .select(
            "upload_id",
            "object_key",
            F.col("happened_at").alias("uploaded_at"),
            "notified_at",
        )
        .withColumn("missed", F.isnull("notified_at"))
    )


def _merge_each_batch(
    stream: DataFrame,
    store: TableStore,
    table: Table,
    aggregations: list[Column],
    every: str | None,
) -> StreamingQuery:
    def merge_batch(transaction: Transaction, batch: DataFrame) -> None:
        merge_groups(transaction, table, batch, aggregations)

    return commit_each_batch(stream, store, table.name, merge_batch, every)


def _with_next_notice(events: DataFrame) -> DataFrame:
    """Set ``notified_at`` to the time of the next notification in the slot, if it is within the timeout.

    Each slot is scanned in descending time order, with notifications sorted first on ties.
    """
    happened_at = F.col("happened_at")
    next_notice = F.col("next_notice")

    def with_next_notice(slot_events: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.with_running_min(
            slot_events, "next_notice", F.when(F.isnull("upload_id"), happened_at)
        )

    events_with_age = events.withColumn("age", -F.unix_micros(happened_at))
    events_with_notice = in_sequence(
        events_with_age, TRIGGER_EVENTS.keys, ["age", "upload_id"], with_next_notice
    )
    is_within_timeout = next_notice <= add_seconds(happened_at, NOTICE_TIMEOUT_SECONDS)
    return events_with_notice.withColumn(
        "notified_at", F.when(is_within_timeout, next_notice)
    )
