"""Skew-resistant operations for data in which a few keys account for a large share of the rows.

Placeholder order numbers, null keys, one very large file or one dominant country can each
account for a third of a table. A regular shuffle join would send all of those rows to one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is hot if it accounts for at least 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
# Milder skew is left to adaptive query execution (AQE).
MAX_HOT_KEYS = 1000
# Maximum size to broadcast in order to avoid shuffling a much larger table.
MAX_BROADCAST_BYTES = 64 << 20
# Maximum number of tasks that merge sketches, regardless of the number of scan tasks.
_SKETCH_SHARDS = 256
_SALTS_PER_PARTITION = 4
_SALT_COLUMN = "_salt"
_COPIES_PER_RUN = 100_000


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    hot: Sequence[int] = (),
    lookup_hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has at most one row per key.

    If ``lookup_df`` is under the session's broadcast threshold, Spark broadcasts it and ``rows`` is not shuffled.
    Otherwise AQE splits any oversized partition of ``rows``, such as one holding a hot or null key.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``. For the last two, ``lookup_df`` may
            contain duplicate keys.
        nulls_match: Whether to compare join keys with null-safe equality.
        hot: The :func:`find_hot_key_hashes` result for ``rows``, if known. These keys are salted across all tasks.
            This also handles exact duplicates, which compress too well for their partition to be detected as skewed.
        lookup_hot_hashes: The hot key hashes of a large ``lookup_df`` in a ``left_semi`` or ``left_anti`` join, if
            known. Only hot keys are then deduplicated before the join, which saves a shuffle for all other keys.
    """
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(*keys)
        lookup_df = (
            lookup_df.distinct()
            if lookup_hot_hashes is None
            else _deduplicate_hot_keys(lookup_df, [*hot, *lookup_hot_hashes])
        )
    output_cols = rows.columns + [
        name for name in lookup_df.columns if name not in keys
    ]
    if hot:
        rows, lookup_df = _salt_hot_keys(rows, lookup_df, keys, list(hot))
        keys = [*keys, _SALT_COLUMN]

    aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [
        (
            F.equal_null(key, aliases[key])
            if nulls_match
            else F.col(key) == F.col(aliases[key])
        )
        for key in keys
    ]
    # AQE splits a skewed join only if no upstream or downstream aggregation shares its shuffle. A redundant
    # join key, derived from the first key, forces a separate shuffle for the join.
    hash_condition = F.hash(keys[0]) == F.hash(
        F.col(aliases[keys[0]]).try_cast(dict(rows.dtypes)[keys[0]])
    )
    return rows.join(
        lookup_df.withColumnsRenamed(aliases), [*key_conditions, hash_condition], how
    ).select(*output_cols)


def with_key_aggregates(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add the named per-key aggregates to each row, dropping rows with a null ``key``.

    Regular keys use a window, which takes one shuffle instead of three for a group-by and join. Hot keys are
    aggregated separately and broadcast back, so their rows are not shuffled. Hot key detection runs eagerly.
    """
    non_null_df = rows.filter(F.col(key).isNotNull())
    key_window = Window.partitionBy(key)
    is_hot = F.xxhash64(key).isin(hot := find_hot_key_hashes(non_null_df, [key]))
    regular_df = non_null_df.filter(~is_hot).withColumns(
        {name: agg.over(key_window) for name, agg in aggregates.items()}
    )
    if not hot:
        return regular_df
    hot_aggs_df = (
        non_null_df.filter(is_hot)
        .groupBy(key)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    return regular_df.unionByName(
        non_null_df.filter(is_hot).join(F.broadcast(hot_aggs_df), key)
    )


def broadcast_if_small(lookup_df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``MAX_BROADCAST_BYTES``. Input should be cheap to scan."""
    return (
        F.broadcast(lookup_df) if is_broadcastable(lookup_df, row_bytes) else lookup_df
    )


def is_broadcastable(rows: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether the estimated size is within ``MAX_BROADCAST_BYTES``. Input should be cheap to scan."""
    return (rows.select(F.sum(F.lit(row_bytes))).first()[0] or 0) <= MAX_BROADCAST_BYTES


def repeated(rows: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, then drop that column.

    Each row's copies are split into chunks, which are distributed across all tasks before being exploded.
    """
    chunk_starts = F.sequence(F.lit(0), F.col(copies) - 1, F.lit(_COPIES_PER_RUN))
    chunk_size = F.least(F.col(copies) - F.col("_start"), F.lit(_COPIES_PER_RUN))
    return (
        rows.filter(F.col(copies) > 0)
        .withColumn("_start", F.explode(chunk_starts))
        # Without an explicit partition count, AQE would size the chunks in bytes and coalesce them into one task.
        .repartition(_shuffle_partitions(rows), *rows.columns, "_start")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(copies, "_start", "_copy")
    )


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key, detected in one pass with fixed-size frequent-items sketches."""
    min_count = F.greatest(F.col("size") / MAX_HOT_KEYS, F.lit(2))
    shards = (
        rows.select(F.xxhash64(*keys).alias("key_hash"))
        .groupBy(sketch_shard())
        .agg(
            F.count("*").alias("size"),
            F.expr(f"approx_top_k(key_hash, {MAX_HOT_KEYS})").alias("frequent"),
        )
        .select(
            "size",
            F.filter("frequent", lambda key: key["count"] >= min_count).alias("hot"),
        )
        .collect()
    )
    counts = sum((Counter(dict(shard.hot)) for shard in shards), Counter())
    total_rows = sum(shard.size for shard in shards)
    return [
        key_hash
        for key_hash, count in counts.items()
        if count * MAX_HOT_KEYS >= total_rows
    ]


def sketch_shard() -> Column:
    """Return a shard ID for grouping table-wide sketches, so that no single task has to merge them all."""
    return F.pmod(F.spark_partition_id(), F.lit(_SKETCH_SHARDS))


def _deduplicate_hot_keys(keys: DataFrame, hot: list[int]) -> DataFrame:
    is_hot = F.xxhash64(*keys.columns).isin(hot)
    deduplicated_df = (
        keys.filter(~is_hot).union(keys.filter(is_hot).distinct()) if hot else keys
    )
    # Duplicates compress so well that Spark might underestimate the remaining keys and broadcast them.
    return deduplicated_df.hint("merge")


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot: list[int]
) -> tuple[DataFrame, DataFrame]:
    num_salts = _SALTS_PER_PARTITION * _shuffle_partitions(rows)
    is_hot = F.xxhash64(*keys).isin(hot)
    # Salting by input partition reads no columns, spreads exact duplicates, and is stable across task retries.
    partition_salt = F.pmod(F.spark_partition_id(), F.lit(num_salts))
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return (
        rows.withColumn(_SALT_COLUMN, F.when(is_hot, partition_salt).otherwise(0)),
        lookup_df.withColumn(_SALT_COLUMN, F.explode(all_salts)),
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
