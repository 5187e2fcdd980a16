"""Filter stored rows by the result of a join without shuffling full rows through that join.

Each row is identified by its position in its Parquet file. The join shuffles only keys and positions, and its result
is encoded as a bitmap with one bit per row, which is probed during a second scan of the files. If the bitmap is too
large to broadcast, the rows are shuffled once, in equal-sized blocks that are unaffected by key skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    broadcast_if_small,
    find_hot_key_hashes,
    is_broadcastable,
)
from tallyhouse.operators.upsert import get_replaced_rows
from tallyhouse.sources.scratch import materialize

ROW_POSITION_COLUMNS = ("_file", "_row")

_ROWS_PER_WORD = 64
_WORDS_PER_BLOCK = 64
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 64
# Per-key overhead in a broadcast hash table, excluding the key's text.
_KEY_BYTES = 112


class RowSplit(NamedTuple):
    """The selected and remaining rows returned by :func:`split_by_position`."""

    chosen: DataFrame
    others: DataFrame


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` to a DataFrame read from Parquet. Must be called before any join or union."""
    return df.withColumns(
        {
            "_file": F.xxhash64("_metadata.file_path"),
            "_row": F.col("_metadata.row_index"),
        }
    )


def has_row_positions(df: DataFrame) -> bool:
    """Return whether ``df`` has the columns added by :func:`with_row_positions`."""
    return {*ROW_POSITION_COLUMNS} <= {*df.columns}


def split_by_position(df: DataFrame, selected_df: DataFrame) -> RowSplit:
    """Split ``df`` into the rows in ``selected_df`` and the rest. Both need the :func:`with_row_positions` columns.

    ``selected_df`` is evaluated eagerly, and only its row positions are read.
    """
    word_index = _word_index()
    bit_index = (F.col("_row") % _ROWS_PER_WORD).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    words_df = selected_df.groupBy(
        "_file", _block_index().alias("_block"), word_index.alias("word")
    ).agg(F.bit_or(bit_mask).alias("bits"))
    blocks_df = words_df.groupBy("_file", "_block").agg(
        F.collect_list(F.struct("word", "bits")).alias("words")
    )
    dense_words = F.transform(
        F.sequence(F.lit(0), F.lit(_WORDS_PER_BLOCK - 1)),
        lambda i: F.try_element_at("words", i),
    )
    blocks_df = blocks_df.withColumn("words", F.map_from_entries("words"))
    bitmap_df = materialize(
        blocks_df.select("_file", "_block", dense_words.alias("_words"))
    )

    joined_df = df.withColumn("_block", _block_index()).join(
        broadcast_if_small(bitmap_df, _BLOCK_BYTES), ["_file", "_block"], "left"
    )
    is_selected = F.getbit(F.get("_words", word_index), bit_index).eqNullSafe(1)
    return RowSplit(
        joined_df.filter(is_selected).select(*df.columns),
        joined_df.filter(~is_selected).select(*df.columns),
    )


def split_replaced_rows(
    target_df: DataFrame,
    stage_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
) -> RowSplit:
    """Split ``target_df``, which must have row positions, into the rows deleted by upserting ``stage_df`` and the rest.

    A small batch's keys are broadcast, so that a few corrections do not shuffle a large table's keys.
    """
    key_text = F.concat_ws("", *(F.col(key).cast("string") for key in keys))
    if is_broadcastable(stage_df, _KEY_BYTES + F.octet_length(key_text)):
        return split_by_position(
            target_df,
            get_replaced_rows(target_df, F.broadcast(stage_df), keys, nulls_match),
        )
    hot_hashes = find_hot_key_hashes(target_df, keys)
    stage_hot_hashes = find_hot_key_hashes(stage_df, keys)
    return split_by_position(
        target_df,
        get_replaced_rows(
            target_df, stage_df, keys, nulls_match, hot_hashes, stage_hot_hashes
        ),
    )


def _block_index() -> Column:
    return F.expr(f"_row div {_ROWS_PER_WORD * _WORDS_PER_BLOCK}")


def _word_index() -> Column:
    return F.expr(f"int(_row div {_ROWS_PER_WORD} % {_WORDS_PER_BLOCK})")
