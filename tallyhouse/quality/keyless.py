"""Record linkage between landing records with no order number and the stored orders they likely duplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import cast_order_fields
from tallyhouse.operators.picking import split_by_position, with_row_positions
from tallyhouse.operators.skew import join_lookup
from tallyhouse.schema import ORDER_COLUMNS
from tallyhouse.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

_FIELDS = [name for name in ORDER_COLUMNS if name != "uuid"]
# Any two-way split gives the same result. Each key here has a location, a date and amounts, so chance matches are rare.
_FIRST_BLOCKING_KEY = [
    "country",
    "item_type",
    "sales_channel",
    "order_date",
    "units_sold",
    "unit_price",
    "total_cost",
]
_BLOCKING_KEYS = (
    _FIRST_BLOCKING_KEY,
    [name for name in _FIELDS if name not in _FIRST_BLOCKING_KEY],
)


def match_keyless_records(landing: DataFrame, orders: DataFrame) -> DataFrame:
    """Match each record whose ``uuid`` is null or 0 to the keyed ``orders`` that differ from it in at most one field.

    Two rows match if and only if they are equal with some field excluded, so joining on leave-one-out hashes
    avoids pairwise comparison. Orders with only one distinct row are also pre-aggregated before the join.

    Returns:
        ``upload_id``, ``line_no``, the number of ``candidate_orders``, and the ``matched_uuid`` with the fewest
        ``differing_fields``, with ties broken by the smallest uuid.
    """
    has_key = F.coalesce(F.col("uuid") != 0, F.lit(False))
    keyless = materialize(
        cast_order_fields(landing)
        .filter(~has_key)
        .withColumn("content", _digest(_FIELDS))
    )
    keyless_hashes = materialize(_views(keyless.dropDuplicates(["content"]), "content"))
    candidates = _find_candidate_orders(orders.filter(has_key), keyless).withColumn(
        "stored", _digest(_FIELDS)
    )
    matched_hashes = materialize(
        join_lookup(
            _views(candidates, "uuid", "stored"), keyless_hashes, ["view"], "left_semi"
        ).distinct()
    )

    # An order with several distinct rows can match a record through any of them, so give it its own group.
    multi_variant = (
        matched_hashes.groupBy("uuid")
        .agg((F.min("stored") != F.max("stored")).alias("is_varied"))
        .filter("is_varied")
    )
    grouped = join_lookup(
        matched_hashes,
        multi_variant.select("uuid", F.col("uuid").alias("group")),
        ["uuid"],
        "left",
    )
    agg_exprs = [
        F.count_distinct("uuid").alias("orders"),
        F.min("uuid").alias("matched_uuid"),
    ]
    near_matches = keyless_hashes.join(
        materialize(grouped.groupBy("view", "group").agg(*agg_exprs)), "view"
    ).drop("view")
    exact_matches = grouped.groupBy(F.col("stored").alias("content"), "group").agg(
        *agg_exprs
    )
    # An exact match joins on every leave-one-out hash, so offset its count to make it a single candidate.
    all_matches = near_matches.withColumn("differing_fields", F.lit(1)).unionByName(
        exact_matches.withColumns(
            {
                "orders": F.col("orders") * (1 - len(_FIELDS)),
                "differing_fields": F.lit(0),
            }
        )
    )
    candidate_count = F.zeroifnull(
        F.sum(F.when(F.isnull("group"), F.col("orders")))
    ) + F.count_distinct("group")
    best_match = F.min(F.struct("differing_fields", "matched_uuid"))
    match_summary = all_matches.groupBy("content").agg(
        candidate_count.alias("candidates"), best_match.alias("best")
    )
    return join_lookup(keyless, match_summary, ["content"], "left").select(
        "upload_id",
        "line_no",
        F.zeroifnull("candidates").alias("candidate_orders"),
        "best.matched_uuid",
        "best.differing_fields",
    )


def _find_candidate_orders(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Return orders that share a blocking key with any record. Rows differing in only one field always share one."""
    block_hash = F.explode(
        F.array(
            *(
                F.xxhash64(*columns, *map(F.isnull, columns))
                for columns in _BLOCKING_KEYS
            )
        )
    )
    orders = with_row_positions(
        materialize(orders.select(*ORDER_COLUMNS), compression=HIGH_COMPRESSION_CODEC)
    )
    candidates = join_lookup(
        orders.withColumn("half", block_hash),
        records.withColumn("half", block_hash),
        ["half"],
        "left_semi",
    )
    return split_by_position(orders, candidates).chosen


def _views(rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each row into one row per field, with the hash of all other fields as ``view``."""
    excluded_index = F.col("left_out")
    masked_columns = {
        name: F.when(excluded_index != index, F.col(name))
        for index, name in enumerate(_FIELDS)
    }
    exploded = rows.withColumn(
        "left_out", F.explode(F.lit(list(range(len(_FIELDS)))))
    ).withColumns(masked_columns)
    return exploded.select(
        *passthrough_columns, _digest(["left_out", *_FIELDS]).alias("view")
    )


def _digest(columns: list[str]) -> Column:
    """Return two independent 64-bit hashes of ``columns``. Null flags are included because xxhash64 skips nulls."""
    return F.struct(
        *(F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns)) for seed in (1, 2))
    )
