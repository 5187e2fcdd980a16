"""Deterministic stratified sampling of landed records for audit, with an exact sample size per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.fields import null_if_empty
from tallyhouse.functions.numbers import ceil_div, ratio
from tallyhouse.operators.skew import join_lookup
from tallyhouse.sources.scratch import materialize

SAMPLE_ONE_IN = 100

_BAND_BITS = 16


def audit_sample(
    landing_df: DataFrame, seed: int = 0, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Uniformly sample ``ceil(n / one_in)`` of each country's ``n`` records.

    Hashes each record's key with the seed (``ticket``) and selects the lowest hashes, so the sample is
    independent of input order and partitioning. To avoid sorting a whole country, a histogram over narrow
    hash ranges (``band``) gives the number of records to take from each, and only contributing bands are ranked.

    Returns ``upload_id``, ``line_no``, ``country``, ``country_rows`` and the sampling ``weight``.
    """
    # Only small countries sample beyond twice the expected hash range, so higher hashes can share one overflow band.
    num_bands = 2**_BAND_BITS
    overflow_band = 2 * num_bands // one_in + 1 - num_bands // 2
    hashed_df = (
        landing_df.select(
            "upload_id", "line_no", null_if_empty(F.col("country")).alias("country")
        )
        .withColumn("ticket", F.xxhash64(F.lit(seed), "upload_id", "line_no"))
        .withColumn(
            "band",
            F.least(F.shiftright("ticket", 64 - _BAND_BITS), F.lit(overflow_band)),
        )
    )

    country_window = Window.partitionBy("country")
    sample_size = ceil_div(F.col("country_rows"), one_in)
    preceding_count = F.sum("count").over(country_window.orderBy("band")) - F.col(
        "count"
    )
    sampled_bands = materialize(
        hashed_df.groupBy("country", "band")
        .count()
        .withColumn("country_rows", F.sum("count").over(country_window))
        .select(
            "country",
            "band",
            "country_rows",
            (sample_size - preceding_count).alias("places_left"),
        )
        .filter(F.col("places_left") > 0)
    )
    band_window = Window.partitionBy("country", "band").orderBy(
        "ticket", "upload_id", "line_no"
    )
    return (
        join_lookup(hashed_df, sampled_bands, ["country", "band"], nulls_match=True)
        .withColumn("place", F.row_number().over(band_window))
        .filter(F.col("place") <= F.col("places_left"))
        .select(
            "upload_id",
            "line_no",
            "country",
            "country_rows",
            ratio(F.col("country_rows"), sample_size).alias("weight"),
        )
    )
