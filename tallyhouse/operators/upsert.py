"""Delete-then-insert upsert: delete the target rows that match a staged key, then insert every staged row.

This is not a ``MERGE``. Keys need not be unique on either side, duplicates are kept, and rows
are replaced in full. As in SQL, a key containing a null matches nothing unless ``nulls_match`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import join_lookup, repeated, with_key_aggregates

SIGN_COLUMN = "sign"


def upsert(
    target_df: DataFrame,
    stage_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return the result of upserting ``stage_df`` into ``target_df``, in the target's column order."""
    return get_retained_rows(target_df, stage_df, keys, nulls_match).unionByName(
        stage_df
    )


def get_retained_rows(
    target_df: DataFrame,
    stage_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
    hot_hashes: Sequence[int] = (),
) -> DataFrame:
    """Return the target rows that the upsert retains. ``hot_hashes`` identifies the target's hot keys, if known."""
    return join_lookup(target_df, stage_df, keys, "left_anti", nulls_match, hot_hashes)


def get_replaced_rows(
    target_df: DataFrame,
    stage_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
    hot_hashes: Sequence[int] = (),
    stage_hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Return the target rows that the upsert deletes. ``hot_hashes`` identifies the target's hot keys, if known.

    If ``stage_hot_hashes`` is given, the non-hot keys of a large staged batch are shuffled once instead of twice.
    """
    return join_lookup(
        target_df,
        stage_df,
        keys,
        "left_semi",
        nulls_match,
        hot_hashes,
        stage_hot_hashes,
    )


def get_signed_changes(
    target_df: DataFrame, stage_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upsert's deleted rows with ``sign`` -1 and its inserted rows with ``sign`` 1."""
    deleted_df = get_replaced_rows(target_df, stage_df, keys).withColumn(
        SIGN_COLUMN, F.lit(-1)
    )
    return deleted_df.unionByName(stage_df.withColumn(SIGN_COLUMN, F.lit(1)))


def build_change_feed(
    target_df: DataFrame, stage_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a feed of the upsert's net changes, for replicas of the table to apply.

    Returns each distinct row whose occurrence count changes, with its ``change_type``
    (``insert`` or ``delete``) and the number of ``copies``. Rows redelivered unchanged cancel out.
    """
    net_change = F.col("net")
    return (
        get_signed_changes(target_df, stage_df, keys)
        .groupBy(*target_df.columns)
        .agg(F.sum(SIGN_COLUMN).alias("net"))
        .filter(net_change != 0)
        .withColumns(
            {
                "change_type": F.when(net_change > 0, "insert").otherwise("delete"),
                "copies": F.abs(net_change),
            }
        )
        .drop("net")
    )


def build_stage_from_feed(
    replica_df: DataFrame, feed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the rows to upsert into ``replica_df`` to apply one or more consecutive change feeds.

    Only replica rows whose keys appear in the feed are compared. If the feed deletes a row that the replica lacks,
    the replica has missed a feed or applied one twice, and the job that reads the result fails.
    """
    copies = F.col("copies")
    existing_df = get_replaced_rows(replica_df, feed_df, keys).withColumn(
        "copies", F.lit(1)
    )
    signed_df = feed_df.select(
        *replica_df.columns,
        F.when(F.col("change_type") == "delete", -copies).otherwise(copies),
    )
    out_of_sync_error = F.raise_error(
        F.lit("The change feed deletes a row that this copy does not hold")
    )
    remaining_copies = F.when(F.sum(copies) < 0, out_of_sync_error).otherwise(
        F.sum(copies)
    )
    return repeated(
        existing_df.union(signed_df)
        .groupBy(*replica_df.columns)
        .agg(remaining_copies.alias("copies")),
        "copies",
    )


def latest_rows(df: DataFrame, key: str, version: Column) -> DataFrame:
    """Return the result of upserting each ``version`` of ``df`` in order, computed in one step.

    Keeps all rows with the highest version for each key, and all rows with a null key.
    """
    return _with_is_latest(df, key, version).filter("_is_latest").drop("_is_latest")


def get_superseded_rows(df: DataFrame, key: str, version: Column) -> DataFrame:
    """Return the rows that :func:`latest_rows` drops, using one shuffle. ``df`` should be cheap to scan."""
    versioned_df = df.withColumn("_version", version)
    version_range_df = with_key_aggregates(
        versioned_df, key, _earliest=F.min("_version"), _latest=F.max("_version")
    )
    return version_range_df.filter(
        "_earliest != _latest AND _version IS DISTINCT FROM _latest"
    ).select(*df.columns)


def _with_is_latest(df: DataFrame, key: str, version: Column) -> DataFrame:
    multi_version_keys_df = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(version).alias("_earliest"), F.max(version).alias("_latest"))
        .filter(F.col("_earliest") != F.col("_latest"))
        .drop("_earliest")
    )
    is_latest = F.col("_latest").isNull() | (F.col("_latest") == version)
    return (
        join_lookup(df, multi_version_keys_df, [key], "left")
        .withColumn("_is_latest", is_latest)
        .drop("_latest")
    )
