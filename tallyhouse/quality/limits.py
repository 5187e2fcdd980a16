"""Data quality thresholds that let an unattended load reject a broken export while tolerating routine bad records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.fields import exceeds_column_width
from tallyhouse.functions.numbers import ratio, sum_or_zero

# Maximum fraction of rows allowed to violate each rule.
DEFAULT_LIMITS = {
    "null_uuid": 0.02,
    "over_wide": 0.02,
    "unknown_order_date": 0.1,
    "no_revenue": 0.05,
    "commonest_uuid": 0.05,
    "rows_lost": 0.02,
}


def check_limits(
    batch: DataFrame, orders: DataFrame, limits: Mapping[str, float] = DEFAULT_LIMITS
) -> DataFrame:
    """Validate a typed batch, including rows that exceed a column width, against each rule in ``limits``.

    Four rules count batch rows with missing or invalid values. ``commonest_uuid`` counts duplicates of the most
    frequent order number, which detects placeholder values. ``rows_lost`` measures, as a fraction of ``orders``, the
    rows the upsert would delete in excess of those it inserts for the same order.

    Returns each ``rule_name`` with its ``offending_rows``, ``all_rows``, their ``share`` (0 if there are no rows),
    the ``max_share`` and whether it ``passed``. Each input is scanned once.
    """
    violation_counts = _rule_violation_counts()
    if not limits or limits.keys() - violation_counts.keys():
        raise ValueError(
            f"Give limits for one or more of these rules: {', '.join(violation_counts)}"
        )

    flags = {
        "sent": F.lit(True),
        "over_wide": exceeds_column_width(),
        "unknown_order_date": parse_date("order_date").isNull(),
        "no_revenue": F.isnull("total_revenue"),
    }
    counts_by_order = (
        batch.select("uuid", *(flag.alias(name) for name, flag in flags.items()))
        .unionByName(
            orders.select("uuid", F.lit(True).alias("stored")), allowMissingColumns=True
        )
        .groupBy("uuid")
        .agg(*(F.count_if(name).alias(name) for name in (*flags, "stored")))
    )

    def build_rule_metrics(rule: str) -> Column:
        return F.struct(
            F.lit(rule).alias("rule_name"),
            F.zeroifnull(violation_counts[rule]).alias("offending_rows"),
            sum_or_zero("stored" if rule == "rows_lost" else "sent").alias("all_rows"),
            F.lit(float(limits[rule])).alias("max_share"),
        )

    violation_rate = F.zeroifnull(ratio(F.col("offending_rows"), F.col("all_rows")))
    return (
        counts_by_order.agg(F.array(*map(build_rule_metrics, limits)).alias("rules"))
        .select(F.inline("rules"))
        .select(
            "rule_name",
            "offending_rows",
            "all_rows",
            violation_rate.alias("share"),
            "max_share",
        )
        .withColumn("passed", F.col("share") <= F.col("max_share"))
    )


def _rule_violation_counts() -> dict[str, Column]:
    """Return an expression per rule that aggregates the per-order counts into a violation count."""
    has_key = F.col("uuid").isNotNull()
    staged = F.col("sent") - F.col("over_wide")
    return {
        "null_uuid": F.sum(F.when(~has_key, F.col("sent"))),
        "over_wide": F.sum("over_wide"),
        "unknown_order_date": F.sum("unknown_order_date"),
        "no_revenue": F.sum("no_revenue"),
        "commonest_uuid": F.max(
            F.when(has_key & (F.col("sent") > 0), F.col("sent") - 1)
        ),
        "rows_lost": F.sum(
            F.when(
                has_key & staged.between(1, F.col("stored")), F.col("stored") - staged
            )
        ),
    }
