"""A Bloom filter over the warehouse's order IDs, used to identify staged orders that are definitely new.

The filter grows with the warehouse, so it is stored as a table rather than broadcast as a single object. Each
order ID sets a few bits in one 256-bit block (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). The filter is built by aggregating on block and probed with a join.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schema import Table
from tallyhouse.sources.store import TableStore

# 16 bits allocated and 8 set per order ID: a false positive rate of about 1 in 700, at 2.5 stored bytes per row.
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_ORDERS_PER_BLOCK = 16

KNOWN_ORDERS = Table("known_orders", dict.fromkeys(("block", *_WORD_COLUMNS), "bigint"))
# Single-row table with the total block count, since only non-empty blocks are stored.
_FILTER_SIZE_TABLE = Table("known_orders_size", {"blocks": "bigint"})


def summarise_known_orders(store: TableStore, orders: DataFrame) -> None:
    """Build and store a Bloom filter of the non-null ``uuid`` values in ``orders``, overwriting any existing one."""
    order_ids = orders.select("uuid").dropna()
    num_blocks = order_ids.count() // _ORDERS_PER_BLOCK + 1
    word_aggs = [
        F.bit_or(_bit_mask(i)).alias(name) for i, name in enumerate(_WORD_COLUMNS)
    ]
    size_df = store.spark.range(1, numPartitions=1).select(
        F.lit(num_blocks).alias("blocks")
    )
    store.fill(
        {
            KNOWN_ORDERS: order_ids.groupBy(_block_index(num_blocks)).agg(*word_aggs),
            _FILTER_SIZE_TABLE: size_df,
        }
    )


def screen_batch(store: TableStore, batch: DataFrame) -> DataFrame:
    """Probe the Bloom filter, returning ``staged_rows`` and ``maybe_known`` for each non-null ``uuid`` in ``batch``.

    If ``maybe_known`` is false, the order is definitely new. Reads only the stored filter, not the warehouse orders.
    """
    if (size_row := store.read(_FILTER_SIZE_TABLE).first()) is None:
        raise LookupError(f"{store.root} holds no summary of known orders")
    word_matches = [
        F.col(name).bitwiseAND(_bit_mask(i)) == _bit_mask(i)
        for i, name in enumerate(_WORD_COLUMNS)
    ]
    all_bits_set = reduce(operator.and_, word_matches)
    return (
        batch.dropna(subset="uuid")
        .groupBy("uuid")
        .agg(F.count("*").alias("staged_rows"))
        .select("*", _block_index(size_row.blocks))
        .join(store.read(KNOWN_ORDERS), "block", "left")
        .select(
            "uuid",
            "staged_rows",
            F.coalesce(all_bits_set, F.lit(False)).alias("maybe_known"),
        )
    )


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("uuid"), F.lit(num_blocks)).alias("block")


def _bit_mask(word_index: int) -> Column:
    """Return the mask of the two bits an order ID sets in one word of its block, each selected by six hash bits."""
    key_hash = F.xxhash64("uuid", F.lit(1))

    def single_bit_mask(hash_index: int) -> Column:
        bit_position = F.shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    return single_bit_mask(2 * word_index).bitwiseOR(
        single_bit_mask(2 * word_index + 1)
    )
