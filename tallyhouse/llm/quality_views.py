"""Two separate feature views of a document: its text content and its publication metadata.

Each view is a fixed-length array of integer features in the range ``[0, BUCKETS)``.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import make_text_udf
from tallyhouse.llm.urls import host_suffix, url_host, url_path
from tallyhouse.operators.skew import join_lookup

BUCKETS = 4096
VIEWS = ("content", "metadata")

_NUM_TOP_WORDS = 3
_RATIO_BINS = 12
_SENTENCE_MARKS = ".,"
_BYTE_CLASSES = [
    list(characters.encode())
    for characters in (
        ascii_uppercase,
        digits,
        _SENTENCE_MARKS,
        "".join(sorted({*punctuation} - {*_SENTENCE_MARKS})),
    )
]


def extract_features(documents: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``has_words``, ``content`` and ``metadata`` per document, without shuffling text or HTML."""
    content_udf = make_text_udf(
        lambda texts: list(map(content_features, texts.to_pylist())),
        pa.list_(pa.int32()),
    )
    doc_metadata = [F.col("source"), F.col("lang"), _log2_bucket(F.col("n_chars"))]
    doc_features_df = documents.select(
        "doc_id",
        F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("has_words"),
        content_udf("text").alias("content"),
        _hash_features(doc_metadata).alias("catalogue"),
    )
    title = F.regexp_extract("html", "(?i)<title[^<>]*+>([^<]*+)", 1)
    pages_with_title = pages.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "url", "html", title.alias("title")
    )
    page_features = _page_features(F.col("url"), F.col("html"), F.col("title"))
    page_features_df = pages_with_title.groupBy("doc_id").agg(
        F.min(_hash_features(page_features)).alias("page")
    )
    metadata = F.concat(
        "catalogue", F.coalesce("page", F.array_repeat(F.lit(0), len(page_features)))
    )
    joined_df = join_lookup(doc_features_df, page_features_df, ["doc_id"], "left")
    return joined_df.select(
        "doc_id", "has_words", "content", metadata.alias("metadata")
    )


def content_features(text: str | None) -> list[int]:
    """Compute character-class, repetition, length and most-frequent-word features over the full text."""
    data = (text or "").encode()
    words = data.split() or [b""]
    lines = data.split(b"\n")
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    word_counts = Counter(words)
    top_words = word_counts.most_common(_NUM_TOP_WORDS)
    ratios = [
        *(
            byte_counts[byte_class].sum() / max(len(data), 1)
            for byte_class in _BYTE_CLASSES
        ),
        len(word_counts) / len(words),
        (top_words[0][1] - 1) / len(words),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
    ]
    return [
        *(int(_RATIO_BINS * math.sqrt(ratio)) for ratio in ratios),
        int(4 * math.log2(1 + len(data) / len(words))),
        int(math.log2(1 + len(words) / len(lines))),
        int(math.log2(len(words))),
        *(
            zlib.crc32(word) % BUCKETS
            for word, _ in (top_words * _NUM_TOP_WORDS)[:_NUM_TOP_WORDS]
        ),
    ]


def _page_features(url: Column, html: Column, title: Column) -> list[Column]:
    def bin_ratio(numerator: Column, denominator: Column) -> Column:
        return F.floor(_RATIO_BINS * F.sqrt(F.try_divide(numerator, denominator)))

    title_words = F.split(title, " ")
    return [
        url_host(url),
        host_suffix(url_host(url), 1),
        F.regexp_replace(url_path(url), "[0-9]++", "0"),
        _log2_bucket(F.octet_length(html)),
        _log2_bucket(F.regexp_count(html, F.lit(r"<[aA]\s"))),
        bin_ratio(F.regexp_count(title, F.lit(r"\p{Lu}")), F.length(title)),
        bin_ratio(F.regexp_count(title, F.lit(r"[^\p{L}\p{N}\s.,]")), F.length(title)),
        bin_ratio(F.size(F.array_distinct(title_words)), F.size(title_words)),
    ]


def _log2_bucket(size: Column) -> Column:
    return F.floor(F.log2(size.cast("double") + 1))


def _hash_features(features: list[Column]) -> Column:
    return F.array(*(F.pmod(F.hash(feature), F.lit(BUCKETS)) for feature in features))
