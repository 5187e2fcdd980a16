"""Measure how often runs overlap when every notification triggers one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.operators.ordering import BlockOrdering

RUN_SECONDS = 600


def count_run_overlaps(runs: DataFrame, run_seconds: int = RUN_SECONDS) -> DataFrame:
    """Count overlapping runs per UTC ``run_day``, assuming each lasts ``run_seconds`` from its ``triggered_at`` second.

    Returns ``runs_requested``; ``repeated_names`` (name collisions, since runs are named after their start second);
    ``overlapping_runs`` (runs that start while another is active); and ``peak_runs`` (the maximum concurrency at any
    of the day's start times).

    Avoids a self-join by counting starts and ends per second and computing concurrency as a running sum.
    """
    second, delta, starts, active_runs = (
        F.col(name) for name in ("second", "change", "starts", "going")
    )
    start = F.unix_seconds("triggered_at")
    events_per_second = (
        runs.select(
            F.stack(F.lit(2), start, F.lit(1), start + run_seconds, F.lit(-1)).alias(
                "second", "change"
            )
        )
        .groupBy(second)
        .agg(F.count_if(delta > 0).alias("starts"), F.sum(delta).alias("change"))
    )
    ordering = BlockOrdering((), ["second"])
    return (
        ordering.with_running_sum(ordering.in_blocks(events_per_second), "going", delta)
        .filter(starts > 0)
        .groupBy(utc_day(F.timestamp_seconds(second)).alias("run_day"))
        .agg(
            F.sum(starts).alias("runs_requested"),
            F.sum(starts - 1).alias("repeated_names"),
            F.sum(F.least(starts, active_runs - 1)).alias("overlapping_runs"),
            F.max(active_runs).alias("peak_runs"),
        )
    )
