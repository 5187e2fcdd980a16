"""Naive Bayes model over hashed byte 4-grams that scores the likelihood of a text in each language."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import map_batches, make_text_udf
from tallyhouse.llm.text_arrays import SPACE, row_ranges, word_alphabet
from tallyhouse.operators.skew import join_lookup
from tallyhouse.sources.scratch import materialize

UNDETERMINED = "und"
# Number of languages per broadcast (52 MB). Each block takes one pass over the texts.
LANGUAGES_PER_BLOCK = 100

_BUCKET_BITS = 17
_GRAM_BYTES = 4
# Smoothing: the fraction of n-grams treated as noise, so that an unseen n-gram does not rule out a language.
_NOISE = 0.1
_ALPHABET = word_alphabet(bytes(byte for byte in range(128) if not chr(byte).isalpha()))
_COUNTS_SCHEMA = pa.schema(
    {"language": pa.int32(), "bucket": pa.int32(), "count": pa.int64()}
)


def language_code(tag: Column) -> Column:
    """Extract the lowercase primary subtag from a tag such as ``en-GB``, or null if it is invalid or undetermined."""
    code = F.regexp_extract(F.lower(F.trim(tag)), r"^([a-z]{2,3})(?:[-_]|\z)", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: its ``languages`` and a materialized table of n-gram counts by language index and hash bucket."""

    languages: tuple[str, ...]
    counts: DataFrame
    block_size: int = LANGUAGES_PER_BLOCK

    @classmethod
    def fit(
        cls, documents: DataFrame, block_size: int = LANGUAGES_PER_BLOCK
    ) -> LanguageModel:
        """Count the n-grams in the full ``text`` of every document with a valid ``lang``.

        Counts are pre-aggregated per task. At most ``block_size`` languages are held in memory at a time, during both
        fitting and scoring; the block size does not affect results.
        """
        labelled = documents.select(
            language_code(F.col("lang")).alias("lang"), "text"
        ).dropna(subset="lang")
        languages = tuple(
            sorted(row.lang for row in labelled.select("lang").distinct().collect())
        )
        language_ids = {language: index for index, language in enumerate(languages)}

        def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(int)

            def flush_counts(language: str) -> pa.RecordBatch:
                buckets = np.flatnonzero(histogram := totals.pop(language))
                return pa.record_batch(
                    [
                        np.full(len(buckets), language_ids[language]),
                        buckets,
                        histogram[buckets],
                    ],
                    _COUNTS_SCHEMA,
                )

            for batch in batches:
                for start, end in row_ranges(batch["text"]):
                    buckets_by_language = defaultdict(list)
                    for language, text in zip(*batch[start:end].to_pydict().values()):
                        buckets_by_language[language].append(_ngram_buckets(text))
                    for language, bucket_arrays in buckets_by_language.items():
                        if language not in totals and len(totals) == block_size:
                            yield flush_counts(next(reversed(totals)))
                        totals[language] += np.bincount(
                            np.concatenate(bucket_arrays), minlength=1 << _BUCKET_BITS
                        )
            yield from map(flush_counts, list(totals))

        partial_counts = map_batches(labelled, count_ngrams, _COUNTS_SCHEMA)
        counts = partial_counts.groupBy("language", "bucket").agg(
            F.sum("count").alias("count")
        )
        return cls(languages, materialize(counts), block_size)

    @property
    def classes(self) -> tuple[str, ...]:
        """The languages, followed by ``UNDETERMINED`` for text that fits no language better than random bytes."""
        return (*self.languages, UNDETERMINED)

    def scored(self, documents: DataFrame, *columns: Column | str) -> DataFrame:
        """Return ``columns`` and ``log_likelihoods``, which holds one score per class for each row's full ``text``.

        ``log_likelihoods`` is null if the text has no letters. Each block of languages is scored in a separate pass, so
        a worker holds one block at a time. The joins carry scores rather than text.
        """
        digest = F.sha2("text", 256).alias("text_digest")
        scored_df = documents.select(
            F.struct(*columns).alias("row"),
            digest,
            self._block_figures(0).alias("from_0"),
        )
        block_starts = range(0, max(len(self.languages), 1), self.block_size)
        for start in block_starts[1:]:
            block_df = documents.select(
                digest, self._block_figures(start).alias(f"from_{start}")
            )
            scored_df = join_lookup(
                scored_df,
                materialize(block_df.dropDuplicates(["text_digest"])),
                ["text_digest"],
                "left",
            )
        log_likelihoods = F.concat(
            *(f"from_{start}" for start in block_starts), F.array(F.lit(0.0))
        )
        return scored_df.select("row.*", log_likelihoods.alias("log_likelihoods"))

    def _log_odds(self, start: int) -> np.ndarray:
        """Return the log-likelihood ratio against random bytes for each bucket and each language in a block."""
        num_languages = len(self.languages[start : start + self.block_size])
        in_block = F.col("language").between(start, start + num_languages - 1)
        language_ids, buckets, totals = self.counts.filter(in_block).toArrow().columns
        counts = np.zeros((1 << _BUCKET_BITS, num_languages), np.float32)
        counts[buckets.to_numpy(), language_ids.to_numpy() - start] = totals.to_numpy()
        likelihood_ratios = (
            counts
            * (1 << _BUCKET_BITS)
            / np.maximum(counts.sum(axis=0, dtype=np.float64), 1)
        )
        return np.log((1 - _NOISE) * likelihood_ratios + _NOISE).astype(np.float32)

    def _block_figures(self, start: int) -> Column:
        """Score ``text`` for each language in a block, dividing by the n-gram length to correct for overlap."""
        log_odds_bc = self.counts.sparkSession.sparkContext.broadcast(
            self._log_odds(start)
        )

        def score_text(text: str | None) -> list[float] | None:
            if not len(buckets := _ngram_buckets(text)):
                return None
            weights = np.full(len(buckets), 1 / _GRAM_BYTES, np.float32)
            if len(buckets) > 1 << _BUCKET_BITS:
                return (
                    np.bincount(buckets, weights, 1 << _BUCKET_BITS) @ log_odds_bc.value
                ).tolist()
            return (weights @ log_odds_bc.value.take(buckets, axis=0)).tolist()

        return make_text_udf(
            lambda texts: list(map(score_text, texts.to_pylist())),
            pa.list_(pa.float64()),
        )("text")


def _ngram_buckets(text: str | None) -> np.ndarray:
    """Return the hash bucket of the n-gram around each byte of each word."""
    normalized = f" {text or ''}   ".lower().encode().translate(_ALPHABET)
    hashes = np.ndarray(
        len(normalized) - _GRAM_BYTES + 1, "<u4", normalized, strides=1
    ) * np.uint32(0x9E3779B1)
    return hashes[np.frombuffer(normalized, np.uint8)[1:-2] != SPACE] >> np.uint32(
        32 - _BUCKET_BITS
    )
