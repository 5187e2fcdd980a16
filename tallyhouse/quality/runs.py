"""Checks that catalog readers see rollups consistent with the order table during concurrent pipeline runs."""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import join_lookup
from tallyhouse.operators.totals import (
    ROLLUP_KEYS,
    roll_up_subtotals,
    union_rollups,
    aggregate_subtotals,
)
from tallyhouse.schema import MEASURE_COLUMNS, ROLLUPS, TARGET_SALES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def snapshot_totals(warehouse: Warehouse) -> DataFrame:
    """Read the three target tables by name under the exclusive lock, as a reader would between runs.

    Returns:
        The recomputed totals for each group, labelled by ``rollup_name``. ``is_outdated`` is true if the rollup
        table has no matching row, and ``seen_at`` is the monotonic time of the snapshot.
    """
    with warehouse.publisher.exclusive():
        subtotals = materialize(
            aggregate_subtotals(warehouse.table(TARGET_SALES), ROLLUP_KEYS)
        )
        expected = union_rollups(
            {
                rollup.name: roll_up_subtotals(subtotals, rollup.keys)
                for rollup in ROLLUPS
            }
        )
        actual = union_rollups(
            {rollup.name: warehouse.table(rollup.target) for rollup in ROLLUPS}
        )
        joined = join_lookup(
            expected,
            actual.groupBy(*expected.columns).count(),
            expected.columns,
            "left",
            nulls_match=True,
        )
        audit_columns = [
            F.isnull("count").alias("is_outdated"),
            F.lit(time.monotonic_ns()).alias("seen_at"),
        ]
        return materialize(joined.select(*expected.columns, *audit_columns))


def audit_snapshots(snapshots: Sequence[DataFrame]) -> DataFrame:
    """Summarise one or more snapshots from :func:`snapshot_totals`.

    Returns:
        The latest recomputed totals for each group, with ``times_outdated`` counting the snapshots in which its
        rollup table did not match. A group that no longer has orders is included only if it was ever outdated.
    """
    all_snapshots = reduce(DataFrame.union, snapshots)
    latest_seen_at = all_snapshots.select(F.max("seen_at")).first()[0]
    return (
        all_snapshots.groupBy("rollup_name", *ROLLUP_KEYS)
        .agg(
            F.max(F.struct("seen_at", *MEASURE_COLUMNS)).alias("last"),
            F.count_if("is_outdated").alias("times_outdated"),
        )
        .filter(
            (F.col("last.seen_at") == F.lit(latest_seen_at))
            | (F.col("times_outdated") > 0)
        )
        .select(
            "rollup_name",
            *ROLLUP_KEYS,
            *(f"last.{measure}" for measure in MEASURE_COLUMNS),
            "times_outdated",
        )
    )
