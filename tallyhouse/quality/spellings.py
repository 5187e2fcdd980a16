"""Fuzzy matching of spelling variants that split one country across several rollup keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import normalize_name
from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.components import group_by_shared_values
from tallyhouse.operators.skew import join_lookup
from tallyhouse.sources.scratch import materialize

# Shorter names that differ by one letter are as likely to be different countries as typos.
MIN_LENGTH_FOR_TYPOS = 5


def spelling_groups(orders: DataFrame) -> DataFrame:
    """Transitively cluster country spellings that differ by case, leading or trailing spaces, or a single edit.

    Returns each ``country`` with its ``order_count``, the cluster's most frequent spelling as
    ``standard_country``, and the cluster totals ``group_orders`` and ``group_revenue``.
    """
    return group_counted_spellings(
        orders.select("country", F.lit(1).alias("count"), "total_revenue")
    )


def group_counted_spellings(order_counts: DataFrame) -> DataFrame:
    """Like :func:`spelling_groups`, but for pre-aggregated rows with the number of orders in ``count``."""
    spellings = materialize(
        order_counts.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.sum("count").alias("order_count"), F.sum("total_revenue").alias("revenue")
        )
        .withColumn("name", normalize_name("country"))
    )
    patterns = spellings.select(
        "name", F.explode(_typo_patterns(F.col("name"))).alias("pattern")
    )
    clustered = spellings.join(
        group_by_shared_values(patterns, "name", "pattern", "family"), "name", "left"
    ).withColumn("family", F.coalesce("family", "name"))
    clustered = materialize(clustered)
    cluster_totals = clustered.groupBy("family").agg(
        F.min(F.struct(-F.col("order_count"), "country"))["country"].alias(
            "standard_country"
        ),
        F.sum("order_count").alias("group_orders"),
        money_sum("revenue").alias("group_revenue"),
    )
    return join_lookup(
        clustered.select("country", "order_count", "family"), cluster_totals, ["family"]
    ).drop("family")


def _typo_patterns(name: Column) -> Column:
    """Return the patterns formed by replacing each code point with a wildcard or inserting one at each position.

    Two names share a pattern if and only if their Levenshtein distance is at most 1. Using the
    patterns as match keys avoids comparing names pairwise.
    """
    length = F.length(name)

    def build_patterns(num_replaced: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), length - num_replaced),
            lambda i: F.struct(
                F.left(name, i).alias("before"),
                F.substr(name, i + num_replaced + 1).alias("after"),
            ),
        )

    return F.when(
        length >= MIN_LENGTH_FOR_TYPOS, F.concat(build_patterns(1), build_patterns(0))
    )
