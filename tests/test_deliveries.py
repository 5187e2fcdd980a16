"""Tests for delivery-based loads: order version history, superseded deliveries and overlapping runs."""

from __future__ import annotations

import threading
from collections import Counter

import pytest

from tallyhouse.history.audit import delivery_survival
from tallyhouse.history.overlaps import count_run_overlaps
from tallyhouse.history.versions import (
    ORDER_HISTORY,
    extend_order_history,
    rebuild_order_history,
)
from tallyhouse.sources.extracts import LANDING_ROWS, UPLOADS, WAREHOUSE_ORDERS
from tests.building import make_timestamp, row_multiset, make_delivery, make_df, orders


def test_history_stores_full_rows_for_each_version(spark, store):
    landing_rows = [
        (1, 1, "7", "old"),
        (2, 1, "7", "new"),
        (2, 2, "7", "new"),
        (3, 1, "7", "old"),
    ]
    landing_df = make_df(spark, LANDING_ROWS.columns, landing_rows)
    uploads_df = make_df(
        spark,
        UPLOADS.columns,
        [
            (upload_id, "a.csv", make_timestamp(days=upload_id))
            for upload_id in (1, 2, 3)
        ],
    )
    rebuild_order_history(store, landing_df, uploads_df, orders(spark, (7, "old")))
    assert row_multiset(
        store.read(ORDER_HISTORY), "version_no", "country", "valid_from", "valid_to"
    ) == {
        (1, "old", None, make_timestamp(days=2)): 1,
        (2, "new", make_timestamp(days=2), make_timestamp(days=3)): 2,
        (3, "old", make_timestamp(days=3), None): 1,
    }


def test_extend_history_continues_version_numbers_and_rejects_stale_deliveries(
    spark, store
):
    def make_uploads(*upload_ids):
        return make_df(
            spark,
            UPLOADS.columns,
            [
                (upload_id, "a.csv", make_timestamp(days=upload_id))
                for upload_id in upload_ids
            ],
        )

    landing_df = make_df(
        spark,
        LANDING_ROWS.columns,
        [(1, 1, "7", "b"), (2, 1, "7", "b"), (3, 1, "7", "c")],
    )
    rebuild_order_history(
        store, landing_df, make_uploads(1), orders(spark, (7, "a"), (8, "untouched"))
    )
    extend_order_history(store, landing_df, make_uploads(2, 3))
    with pytest.raises(ValueError, match="record it afresh"):
        extend_order_history(store, landing_df, make_uploads(3))
    assert row_multiset(
        store.read(ORDER_HISTORY), "version_no", "country", "upload_id", "valid_to"
    ) == Counter(
        [
            (1, "a", None, make_timestamp(days=1)),
            (2, "b", 1, make_timestamp(days=3)),
            (3, "c", 3, None),
            (1, "untouched", None, None),
        ]
    )


def test_delivery_is_obsolete_once_all_its_orders_are_superseded(spark):
    landing_rows = [
        (1, 1, "7"),
        (1, 2, "8"),
        (2, 1, "7"),
        (2, 2, None),
        (3, 1, "8"),
        (3, 2, "7"),
    ]
    uploads_df = make_df(
        spark,
        UPLOADS.columns,
        [
            (upload_id, "a.csv", make_timestamp(days=upload_id))
            for upload_id in (1, 2, 3, 4)
        ],
    )
    survival_df = delivery_survival(
        make_df(spark, LANDING_ROWS.columns, landing_rows), uploads_df
    ).drop("object_key")
    assert row_multiset(survival_df) == Counter(
        [
            (1, 2, 0, make_timestamp(days=3)),
            (2, 2, 1, None),
            (3, 2, 2, None),
            (4, 0, 0, make_timestamp(days=4)),
        ]
    )


def test_back_to_back_runs_do_not_overlap(spark):
    offsets_seconds = [0, 0.9, 60, 86_399, 86_400]
    runs_df = make_df(
        spark,
        {"triggered_at": "timestamp"},
        [(make_timestamp(seconds=offset),) for offset in offsets_seconds],
    )
    assert row_multiset(count_run_overlaps(runs_df, 60)) == Counter(
        [
            (make_timestamp().date(), 4, 1, 1, 2),
            (make_timestamp(days=1).date(), 1, 0, 1, 2),
        ]
    )
