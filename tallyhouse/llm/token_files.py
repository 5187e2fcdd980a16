"""Store a corpus as Huffman-coded token ids with random access.

A token folder contains two Parquet tables, so it works on any storage that Spark supports and is committed like any
other output:

``code``
    One row: the ``lengths`` that define the canonical Huffman code, one byte per token id, and ``block_tokens``.
``segments``
    Batches of whole documents, in ascending id order within and across files. Each has its ``start`` and ``end``
    offsets in the token stream, its ``doc_ids`` and their ``lengths``, the encoded ``payload``, the bit offset of each
    block as ``checkpoints``, and a ``crc32`` of the token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.huffman import CanonicalCode, code_lengths
from tallyhouse.llm.id_ranges import DOCUMENTS_PER_RANGE, IdRanges
from tallyhouse.llm.runtime import rows_to_batches, map_batches, batches_to_rows
from tallyhouse.llm.text_arrays import row_ranges, to_utf8_buffers
from tallyhouse.llm.token_runs import iter_token_batches
from tallyhouse.llm.tokens import TEXT_BYTES_PER_CALL, encoder_for, broadcast_vocabulary
from tallyhouse.sources.scratch import materialize

SEGMENT_TOKENS = 500_000

_LONGS = pa.list_(pa.int64())
_IDS = pa.field("ids", pa.list_(pa.int32()))
_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
)
_COUNTS_SCHEMA = pa.schema({"id": pa.int64(), "count": pa.int64()})
_SEGMENTS_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "doc_ids": _LONGS,
        "lengths": _LONGS,
        "payload": pa.binary(),
        "checkpoints": _LONGS,
        "crc32": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    (name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")
)
_SLICES_SCHEMA = pa.schema([("start", pa.int64()), _IDS])
# Rows are large and already compressed, so the writer must check its buffer size after every row.
_SEGMENT_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    documents: DataFrame,
    folder: str,
    eos_id: int,
    vocabulary_path: str | None = None,
    max_bits: int = 20,
    block_tokens: int = 256,
    documents_per_file: int = DOCUMENTS_PER_RANGE,
) -> None:
    """Tokenize ``documents`` (``doc_id``, ``text``) into a new token folder, appending ``eos_id`` to each document.

    Texts are tokenized once. The Huffman code is built from corpus-wide token counts; only those counts, one per
    vocabulary entry, and one total per file are collected to the driver.

    Null or empty texts produce only the EOS token, and long texts are not truncated. All rows are written, including
    duplicates: null ids sort first, and ties on id are broken by content. Other columns are ignored, and empty input
    produces a folder that reads back as empty.
    """
    spark = documents.sparkSession
    vocabulary_bc = broadcast_vocabulary(spark, vocabulary_path)
    vocab_size = encoder_for(vocabulary_bc.value).size
    dtype = encoder_for(vocabulary_bc.value).dtype

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_ranges(batch["text"], TEXT_BYTES_PER_CALL):
                encoded = encoder_for(vocabulary_bc.value).encode(
                    batch["text"][start:end], eos_id
                )
                columns = [
                    batch["doc_id"][start:end],
                    list(map(len, encoded)),
                    [ids.tobytes() for ids in encoded],
                ]
                yield pa.record_batch(columns, _ENCODED_SCHEMA)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    tokenized_df = materialize(
        map_batches(texts, tokenize, _ENCODED_SCHEMA), compression="zstd"
    )
    lengths = code_lengths(_count_token_ids(tokenized_df, vocab_size, dtype), max_bits)
    ranges = IdRanges.of(tokenized_df, documents_per_file)
    tokens_per_range = dict(
        tokenized_df.groupBy(ranges.number(F.col("doc_id"))).sum("n_tokens").collect()
    )
    range_offsets = [
        0,
        *accumulate(
            tokens_per_range.get(range_id, 0) for range_id in range(len(ranges))
        ),
    ]

    def encode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        code = CanonicalCode(lengths)
        for range_id, rows in groupby(batches_to_rows(batches), itemgetter(2)):
            start = range_offsets[range_id]
            for segment in iter_token_batches(
                ((doc_id, np.frombuffer(ids, dtype)) for doc_id, ids, _ in rows),
                SEGMENT_TOKENS,
            ):
                end = start + len(segment.ids)
                crc32 = zlib.crc32(segment.ids.astype("<u4"))
                yield start, end, segment.doc_ids, segment.lengths, *code.encode(
                    segment.ids, block_tokens
                ), crc32
                start = end

    sorted_df = ranges.in_order(tokenized_df.select("doc_id", "ids"), "ids")
    segments_df = map_batches(
        sorted_df,
        lambda batches: rows_to_batches(encode_segments(batches), _SEGMENTS_SCHEMA, 1),
        _SEGMENTS_SCHEMA,
    )
    segments_df.write.options(**_SEGMENT_OPTIONS).parquet(f"{folder}/segments")
    header = [
        F.lit(lengths.tobytes()).alias("lengths"),
        F.lit(block_tokens).alias("block_tokens"),
    ]
    spark.range(1, numPartitions=1).select(*header).write.parquet(f"{folder}/code")


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode a token folder. A checksum mismatch in any segment fails the job.

    Returns:
        One row per document: ``doc_id``, ``start`` offset in the token stream, ``n_tokens``, ``ids_crc32`` of its
        token ids as little-endian 32-bit integers and, if ``with_ids``, the ``ids``.
    """
    code, block_tokens = _read_huffman_code(spark, folder)
    schema = _DOCUMENTS_SCHEMA.append(_IDS) if with_ids else _DOCUMENTS_SCHEMA

    def decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (
            start,
            end,
            doc_ids,
            lengths,
            payload,
            checkpoints,
            crc32,
        ) in batches_to_rows(batches):
            ids = code.decode(payload, checkpoints, block_tokens)[: end - start].astype(
                "<i4", copy=False
            )
            if zlib.crc32(ids) != crc32:
                raise ValueError(f"The segment that starts at token {start} is damaged")
            offsets = np.cumsum([0, *lengths])
            columns = {
                "doc_id": doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": lengths,
                "ids_crc32": list(map(zlib.crc32, np.split(ids, offsets[1:-1]))),
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
            yield pa.RecordBatch.from_pydict(columns, schema)

    return map_batches(
        spark.read.parquet(f"{folder}/segments"), decode_segments, schema
    )


def read_token_range(
    spark: SparkSession, folder: str, first: int, end: int
) -> DataFrame:
    """Read stream offsets ``first`` to ``end`` (exclusive), returning one (``start``, ``ids``) row per segment.

    Only the blocks that overlap the range are decoded.
    """
    code, block_tokens = _read_huffman_code(spark, folder)

    def decode_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for segment_start, segment_end, payload, checkpoints in batches_to_rows(
            batches
        ):
            low = max(first, segment_start) - segment_start
            high = min(end, segment_end) - segment_start
            ids = code.decode(
                payload,
                checkpoints[low // block_tokens : (high - 1) // block_tokens + 1],
                block_tokens,
            )
            yield segment_start + low, ids[low % block_tokens :][: high - low]

    overlapping_df = spark.read.parquet(f"{folder}/segments").filter(
        (F.col("start") < end) & (F.col("end") > first)
    )
    payloads_df = overlapping_df.select("start", "end", "payload", "checkpoints")
    return map_batches(
        payloads_df,
        lambda batches: rows_to_batches(decode_slices(batches), _SLICES_SCHEMA, 1),
        _SLICES_SCHEMA,
    )


def _count_token_ids(tokenized_df: DataFrame, size: int, dtype: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(size, np.int64)
        for batch in batches:
            for start, end in row_ranges(batch["ids"]):
                partial_counts += np.bincount(
                    to_utf8_buffers(batch["ids"][start:end])[0].view(dtype),
                    minlength=size,
                )
        yield pa.record_batch(
            [np.flatnonzero(partial_counts), partial_counts[partial_counts > 0]],
            _COUNTS_SCHEMA,
        )

    counts = np.zeros(size, np.int64)
    for token_id, total in (
        map_batches(tokenized_df.select("ids"), count_partition, _COUNTS_SCHEMA)
        .groupBy("id")
        .sum("count")
        .collect()
    ):
        counts[token_id] = total
    return counts


def _read_huffman_code(spark: SparkSession, folder: str) -> tuple[CanonicalCode, int]:
    header = spark.read.parquet(f"{folder}/code").first()
    return CanonicalCode(np.frombuffer(header.lengths, np.uint8)), header.block_tokens
