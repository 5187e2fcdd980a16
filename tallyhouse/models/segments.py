"""Market segmentation: k-means over each country's item type distribution, weighted by order count.

Each iteration is one aggregation, and only order counts by segment and item type are collected to the driver.
Initialization is deterministic: the largest country is the first seed, then the one with the highest weighted error.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

NUM_SEGMENTS = 4

Counts = Mapping[str, int]


def segment_countries(orders: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster countries into ``segments`` non-empty segments, capped at the number of distinct distributions.

    Iterates until convergence. Returns each ``country`` with its ``order_count``, its ``segment`` (named after its
    first country by code point) and the squared Euclidean ``distance`` from its distribution to the segment centroid.
    """
    item_counts = (
        orders.select("country", "item_type")
        .dropna()
        .groupBy("country", "item_type")
        .count()
    )
    counts = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("item_type", "count")))
    )
    countries = materialize(
        item_counts.groupBy("country").agg(
            F.sum("count").alias("order_count"), counts.alias("counts")
        )
    )

    centroids: list[Counts] = []
    while True:
        while len(centroids) < segments and (
            seed := _find_max_error_counts(countries, centroids)
        ):
            centroids.append(seed)
        names, new_centroids = _aggregate_clusters(countries, centroids)
        if new_centroids == centroids:
            break
        centroids = new_centroids
    segment = F.get(F.lit(names).cast("array<string>"), "nearest").alias("segment")
    return _assign_clusters(countries, centroids).select(
        "country", "order_count", segment, "distance"
    )


def _assign_clusters(countries: DataFrame, centroids: Sequence[Counts]) -> DataFrame:
    """Add the index of each country's ``nearest`` centroid and the ``distance`` to it. Ties use the lowest index."""

    def squared_diff(_: Column, item_count: Column, centroid_share: Column) -> Column:
        return F.pow(
            F.zeroifnull(item_count) / F.col("order_count")
            - F.zeroifnull(centroid_share),
            2,
        )

    def squared_distance(centroid: Column) -> Column:
        return F.aggregate(
            F.map_values(F.map_zip_with("counts", centroid, squared_diff)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    shares = [
        {
            item: count / sum(centroid.values())
            for item, count in sorted(centroid.items())
        }
        for centroid in centroids
    ]
    min_distance = F.array_min("distances")
    return countries.withColumn(
        "distances",
        F.transform(
            F.from_json(F.lit(json.dumps(shares)), "array<map<string, double>>"),
            squared_distance,
        ),
    ).withColumns(
        {
            "nearest": F.array_position("distances", min_distance).cast("int") - 1,
            "distance": min_distance,
        }
    )


def _find_max_error_counts(
    countries: DataFrame, centroids: Sequence[Counts]
) -> Counts | None:
    """Return the counts of the country with the highest weighted error, or None if all match a centroid exactly."""
    error = F.col("order_count") * F.coalesce("distance", F.lit(1.0))
    max_error_row = (
        _assign_clusters(countries, centroids)
        .filter(error > 0)
        .orderBy(error.desc(), "country")
        .first()
    )
    return max_error_row and max_error_row.counts


def _aggregate_clusters(
    countries: DataFrame, centroids: Sequence[Counts]
) -> tuple[list[str], list[Counts]]:
    """Return each cluster's first country and summed item type counts. Empty clusters are dropped."""
    rows = (
        _assign_clusters(countries, centroids)
        .select("nearest", "country", F.explode("counts").alias("item_type", "orders"))
        .groupBy("nearest", "item_type")
        .agg(F.sum("orders").alias("orders"), F.min("country").alias("country"))
        .collect()
    )
    clusters = [
        cluster
        for i in range(len(centroids))
        if (cluster := [row for row in rows if row.nearest == i])
    ]
    names = [min(row.country for row in cluster) for cluster in clusters]
    return names, [
        {row.item_type: row.orders for row in cluster} for cluster in clusters
    ]
