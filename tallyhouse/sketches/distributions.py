"""Approximate quantiles and heavy hitters, each computed in a single pass with fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import sketch_shard

KEY_FIELDS = ("uuid", "country", "item_type", "region")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HOT_KEY_MIN_SHARE = 0.003

# A quantile's rank error is at most its group's row count divided by this value.
_QUANTILE_ACCURACY = 2000
# Number of most frequent values (top-k) returned per shard.
_LISTED_VALUES = 5000
# Maximum count error for any value, including those outside the top-k, as a fraction of the shard's rows.
_COUNT_ERROR = 0.0005


def revenue_quantiles(orders: DataFrame) -> DataFrame:
    """Return ``value_count`` and approximate ``p50``, ``p90`` and ``p99`` revenue by region and item type.

    Estimates are not interpolated: each is the revenue of an actual order in the group.
    """
    percentiles = F.percentile_approx(
        "total_revenue", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        orders.dropna(subset="total_revenue")
        .groupBy("region", "item_type")
        .agg(
            F.count("*").alias("value_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_hot_keys(
    orders: DataFrame, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find upsert and rollup key values, including null, that account for at least ``min_share`` of the rows.

    Returns ``column_name``, ``key_value`` as a string and ``estimated_rows``, accurate to within 0.05% of the total
    row count. There are no false negatives, but values below the threshold by under 0.1% of the rows may be included.
    """
    if min_share <= _COUNT_ERROR:
        raise ValueError(f"A share of {min_share} is within the error of the sketch")
    top_k = [
        F.expr(f"approx_top_k(CAST({name} AS string), {_LISTED_VALUES})").alias(name)
        for name in KEY_FIELDS
    ]
    shard_stats = orders.groupBy(sketch_shard()).agg(F.count("*").alias("rows"), *top_k)
    # Attach each shard's row count to the first entry of each top-k array to get the total without a second scan.
    shard_row_count = F.when(F.zeroifnull("pos") == 0, F.col("rows"))
    return (
        shard_stats.unpivot("rows", KEY_FIELDS, "column_name", "frequent")
        .select("rows", "column_name", F.posexplode_outer("frequent"))
        .groupBy("column_name", F.col("col.item").alias("key_value"))
        .agg(
            F.sum("col.count").alias("estimated_rows"),
            F.sum(shard_row_count).alias("rows"),
        )
        .withColumn("rows", F.sum("rows").over(Window.partitionBy("column_name")))
        .filter(F.col("estimated_rows") >= F.col("rows") * (min_share - _COUNT_ERROR))
        .drop("rows")
    )
