"""Point-in-time totals for past load days, which later upserts have overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.numbers import as_money, sum_or_zero
from tallyhouse.operators.deliveries import (
    SOURCE_ORDER,
    delivery_version,
    is_csv,
    get_all_loaded_rows,
)
from tallyhouse.operators.skew import join_lookup
from tallyhouse.sources.scratch import materialize

_MEASURES = ("total_revenue", "total_profit", "total_units_sold", "order_count")


def region_totals_as_of(
    landing: DataFrame, uploads: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Return each region's totals as of the end of every UTC day with a delivery (``as_of_day``).

    No snapshots are rebuilt. Each order version adds its amounts on the day it arrives and subtracts
    them on the day it is replaced; the totals are running sums of these deltas. Null amounts count as 0.
    """
    load_days = (
        uploads.filter(is_csv())
        .select(utc_day(F.col("uploaded_at")).alias("as_of_day"))
        .distinct()
    )
    date_bounds = load_days.agg(F.min("as_of_day"), F.max("as_of_day")).first()
    first_day, last_day = (F.lit(day).cast("date") for day in date_bounds)
    order_versions = materialize(
        get_all_loaded_rows(landing, uploads, baseline)
        .groupBy("uuid", *SOURCE_ORDER, "region")
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_profit").alias("total_profit"),
            F.sum("units_sold").alias("total_units_sold"),
            F.count("*").alias("order_count"),
        )
        .withColumn("day", F.coalesce(utc_day(F.col("source_uploaded_at")), first_day))
    )

    region_window = Window.partitionBy("region").orderBy("day")
    running_totals = _daily_changes(order_versions).select(
        "region",
        F.sequence(
            "day",
            F.coalesce(F.date_sub(F.lead("day").over(region_window), 1), last_day),
        ).alias("days"),
        *(F.sum(measure).over(region_window).alias(measure) for measure in _MEASURES),
    )
    return (
        running_totals.filter(F.col("order_count") > 0)
        .select(F.explode("days").alias("as_of_day"), "region", *_MEASURES)
        .join(load_days, "as_of_day", "left_semi")
        .withColumns(
            {
                amount: as_money(F.col(amount))
                for amount in ("total_revenue", "total_profit")
            }
        )
    )


def _daily_changes(order_versions: DataFrame) -> DataFrame:
    """Compute the net change in each measure by region and day."""
    # Only an order's last version of each day counts, so each window partition has at most one row per load day.
    closing_versions = (
        order_versions.filter(F.col("uuid").isNotNull())
        .groupBy("uuid", "day")
        .agg(F.max(delivery_version()).alias("closing_version"))
        .withColumn(
            "replaced_on", F.lead("day").over(Window.partitionBy("uuid").orderBy("day"))
        )
    )
    effective_versions = join_lookup(
        order_versions, closing_versions, ["uuid", "day"], "left"
    ).filter(F.col("uuid").isNull() | (F.col("closing_version") == delivery_version()))
    events = F.stack(F.lit(2), "day", F.lit(1), "replaced_on", F.lit(-1)).alias(
        "event_day", "sign"
    )
    return (
        effective_versions.select("region", *_MEASURES, events)
        .filter(F.col("event_day").isNotNull())
        .groupBy("region", F.col("event_day").alias("day"))
        .agg(
            *(
                sum_or_zero(F.col(measure) * F.col("sign")).alias(measure)
                for measure in _MEASURES
            )
        )
    )
