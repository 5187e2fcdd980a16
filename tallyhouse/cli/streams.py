"""Streaming commands that process files as they arrive. Each resumes from its last checkpoint."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallyhouse.cli.command import (
    LANDING_OPTIONS,
    MULTILINE_OPTION,
    SEPARATORS_OPTION,
    SOURCE_OPTION,
    WAREHOUSE_OPTIONS,
    command,
    open_warehouse,
    option,
)
from tallyhouse.plans.raw_load import report_skipped_files
from tallyhouse.sources.extracts import stream_uploads
from tallyhouse.sources.landing import delivered, stream_deliveries
from tallyhouse.sources.notices import stream_notices
from tallyhouse.streaming import triggers
from tallyhouse.streaming.orders import follow_deliveries, follow_hourly_intake
from tallyhouse.streaming.workflow import run_on_notice

_TRIGGER_INTERVAL_OPTION = option(
    "--every",
    "how often to look for files, such as '1 minute'; by default, stop when none are left",
)
_LIVE_TOTALS_OPTION = option(
    "--live-totals", "keep both rollup tables current as well", action="store_true"
)
_MAX_FILES_OPTION = option(
    "--max-files",
    "the most files to take in one batch; the rest follow in later ones",
    type=int,
)
_NOTIFICATIONS_OPTION = option(
    "--notices",
    "the folder in which storage notifications arrive, one JSON file each",
    required=True,
)
_UPLOADS_OPTION = option(
    "--uploads",
    "the folder in which Parquet files of the upload log arrive",
    required=True,
)


@command(
    "follow",
    SOURCE_OPTION,
    MULTILINE_OPTION,
    SEPARATORS_OPTION,
    *WAREHOUSE_OPTIONS,
    _TRIGGER_INTERVAL_OPTION,
    _MAX_FILES_OPTION,
    _LIVE_TOTALS_OPTION,
)
def follow(spark: SparkSession, given: Namespace) -> None:
    """Load each new CSV file as it lands, exactly once."""
    warehouse = open_warehouse(spark, given)
    report_skipped_files(warehouse, given.source)
    file_stream = stream_deliveries(
        spark, given.source, given.multiline, given.max_files
    )
    follow_deliveries(
        warehouse, file_stream, given.live_totals, given.every, given.separators
    ).awaitTermination()


@command(
    "follow-notices",
    _NOTIFICATIONS_OPTION,
    *LANDING_OPTIONS,
    *WAREHOUSE_OPTIONS,
    _TRIGGER_INTERVAL_OPTION,
)
def follow_notices(spark: SparkSession, given: Namespace) -> None:
    """Load the landing folder, then both rollups, whenever a storage notification arrives for a CSV file."""
    warehouse = open_warehouse(spark, given)
    notifications = stream_notices(spark, given.notices)
    run_on_notice(
        warehouse,
        notifications,
        given.source,
        given.curated,
        given.multiline,
        given.every,
    ).awaitTermination()


@command(
    "watch-intake",
    SOURCE_OPTION,
    MULTILINE_OPTION,
    *WAREHOUSE_OPTIONS,
    _TRIGGER_INTERVAL_OPTION,
)
def watch_intake(spark: SparkSession, given: Namespace) -> None:
    """Maintain hourly_intake: ingestion volume and errors by hour and region."""
    warehouse = open_warehouse(spark, given)
    file_stream = stream_deliveries(spark, given.source, given.multiline, ending="")
    follow_hourly_intake(
        warehouse, file_stream, given.every, lambda lines: delivered(lines).records
    ).awaitTermination()


@command(
    "watch-requests",
    _NOTIFICATIONS_OPTION,
    *WAREHOUSE_OPTIONS,
    _TRIGGER_INTERVAL_OPTION,
)
def watch_requests(spark: SparkSession, given: Namespace) -> None:
    """Maintain run_requests: notifications deduplicated to one row per CSV write."""
    notifications = stream_notices(spark, given.notices)
    triggers.follow_run_requests(
        open_warehouse(spark, given), notifications, given.every
    ).awaitTermination()


@command("watch-bursts", _UPLOADS_OPTION, *WAREHOUSE_OPTIONS, _TRIGGER_INTERVAL_OPTION)
def watch_bursts(spark: SparkSession, given: Namespace) -> None:
    """Maintain upload_bursts: groups of rapid overwrites of the same file."""
    uploads = stream_uploads(spark, given.uploads)
    triggers.track_upload_bursts(
        open_warehouse(spark, given), uploads, given.every
    ).awaitTermination()


@command(
    "watch-triggers",
    _UPLOADS_OPTION,
    _NOTIFICATIONS_OPTION,
    *WAREHOUSE_OPTIONS,
    _TRIGGER_INTERVAL_OPTION,
)
def watch_triggers(spark: SparkSession, given: Namespace) -> None:
    """Maintain missed_triggers: each CSV upload and whether its notification arrived on time."""
    uploads = stream_uploads(spark, given.uploads)
    notifications = stream_notices(spark, given.notices)
    triggers.follow_missed_triggers(
        open_warehouse(spark, given), uploads, notifications, given.every
    ).awaitTermination()
