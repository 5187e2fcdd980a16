"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton and broadcast to the executors, so documents are scanned without
a shuffle. Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyhouse.llm.runtime import (
    rows_to_batches,
    broadcast_if_small,
    ship_library,
    make_text_udf,
)
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.text_arrays import row_ranges, split_words, word_alphabet
from tallyhouse.llm.window_screen import WindowBloomFilter
from tallyhouse.sources.scratch import materialize

WINDOW = 10
MAX_COVERAGE = 0.5
# Benchmarks with more text than this are sharded across several automata.
AUTOMATON_BYTES = 1 << 20
# Number of automata that share one Bloom filter, and so one pass over the corpus. This caps each filter at 32 MB.
AUTOMATA_PER_SCREEN = 32
# Approximate size per task of the text that passes a Bloom filter. Each task builds that filter's automata in turn.
SHARE_BYTES = 16 << 20

CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(
            pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})
        ),
        "cleaned_text": pa.string(),
    }
)

_MATCH_TYPE = pa.struct(
    [CONTAMINATION_TYPE.field(name) for name in ("longest_match", "item_ids", "spans")]
)
_HITS_SCHEMA = pa.schema({"digest": pa.string(), "found": _MATCH_TYPE})
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_ALPHABET = word_alphabet(
    bytes(byte for byte in range(128) if not _WORD.match(chr(byte)))
)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add a ``contamination`` struct column describing the overlap between each full ``text`` and ``benchmark``.

    A word is contaminated if it is part of a match of at least ``window`` words with an item, or of a full match with
    a shorter item. The struct has ``n_words``, ``n_hit`` (the contaminated word count), the ``longest_match`` ending on
    a contaminated word, the distinct ``item_ids`` as sorted strings, the ``spans`` of contaminated words, and the
    ``cleaned_text`` with those spans removed (null if there are none).

    Null and empty texts have no words, in both inputs. Items with a null id still match but are not listed, and
    duplicate items count once. Duplicate documents are preserved, an empty benchmark matches nothing, and an existing
    ``contamination`` column is replaced.
    """
    sc = documents.sparkSession.sparkContext
    shards = _split_benchmark(benchmark, automaton_bytes)
    text, digest = F.col("text"), F.md5("text")

    def match_shard(items: DataFrame, prior_hits: Column) -> Column:
        return _find_contamination(
            sc.broadcast(_Matcher(items.toArrow(), window)), text, prior_hits
        )

    no_hits = F.lit(None).cast(from_arrow_type(pa.list_(CONTAMINATION_TYPE)))
    if len(shards) == 1:
        return documents.withColumn("contamination", match_shard(shards[0], no_hits))

    # Workers hold one automaton at a time. All shards but the first search only texts that pass the Bloom filter;
    # their hits are merged in during the first shard's full scan.
    def search_remaining_shards() -> Iterator[DataFrame]:
        for start in range(1, len(shards), AUTOMATA_PER_SCREEN):
            shard_group = shards[start : start + AUTOMATA_PER_SCREEN]
            group_bytes = len(shard_group) * min(automaton_bytes, AUTOMATON_BYTES)
            bloom_filter = WindowBloomFilter.of(
                reduce(DataFrame.union, shard_group), window, _ALPHABET, group_bytes
            )
            candidates = materialize(
                documents.select(text).where(bloom_filter.is_suspect(text)).distinct()
            )
            yield materialize(_search_on_executors(candidates, shard_group, window))

    prior_hits = (
        reduce(DataFrame.union, search_remaining_shards())
        .groupBy("digest")
        .agg(F.collect_set("found").alias("all"))
    )
    prior_hits = broadcast_if_small(
        materialize(prior_hits), F.octet_length(F.to_json(F.struct("*")))
    )
    joined = documents.join(prior_hits, digest == prior_hits["digest"], "left")
    return joined.withColumn(
        "contamination", match_shard(shards[0], prior_hits["all"])
    ).drop(prior_hits["digest"], prior_hits["all"])


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: float = MAX_COVERAGE,
) -> DataFrame:
    """Remove contaminated spans from ``text``, and drop documents with over ``max_coverage`` of their words in them.

    Other rows, including those with null or empty text, are unchanged. See :func:`with_contamination` for match rules.
    """
    packed = documents.select(F.struct("*").alias("row"), "text")
    overlap = F.col("contamination")
    filtered = with_contamination(packed, benchmark, window).where(
        overlap["n_hit"] <= max_coverage * overlap["n_words"]
    )
    cleaned = F.col("row").withField(
        "text", F.coalesce(overlap["cleaned_text"], "text")
    )
    return filtered.select(cleaned.alias("row")).select("row.*")


@dataclass
class _Hits:
    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)
    longest_match: int = 0


class _Matcher:
    """A suffix automaton over a shard of benchmark items, with the vocabulary that maps their words to ids."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks(), _ALPHABET)
        encoded_items = [
            words.codes[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._vocabulary = words.distinct
        self._automaton = SuffixAutomaton(
            list(zip(items["item_id"].to_pylist(), encoded_items)), window
        )
        self._shortest_window = min([window, *filter(None, map(len, encoded_items))])

    def search(self, texts: pa.Array) -> tuple[list[int], list[_Hits]]:
        """Return the word count and the hits for each text."""
        words = split_words(texts, _ALPHABET)
        word_ids = (
            pc.index_in(words.distinct, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        # Out-of-vocabulary words reset the automaton, so segments shorter than a window can be skipped.
        word_ids = np.insert(word_ids, words.offsets, -1)
        text_starts = words.offsets + np.arange(len(words.offsets))
        resets = np.flatnonzero(word_ids < 0)
        eligible = np.flatnonzero(np.diff(resets) > self._shortest_window)
        rows = np.searchsorted(text_starts, resets[eligible], "right") - 1
        segments = np.column_stack(
            (
                rows,
                resets[eligible] - text_starts[rows],
                resets[eligible] + 1,
                resets[eligible + 1],
            )
        )

        hits = [_Hits() for _ in range(len(texts))]
        matched_states = set()
        for row, word_offset, start, stop in segments.tolist():
            for end, state, match_length in self._automaton.occurrences(
                word_ids[start:stop].tolist()
            ):
                hits[row].spans.append(
                    (
                        word_offset + end - self._automaton.window_size[state],
                        word_offset + end,
                    )
                )
                hits[row].longest_match = max(hits[row].longest_match, match_length)
                matched_states.add((row, state))
        for row, state in matched_states:
            hits[row].item_ids |= self._automaton.items[state]
        return np.diff(words.offsets).tolist(), hits

    def cleaned(self, text: str, spans: list[tuple[int, int]]) -> str:
        """Remove the words in ``spans`` from ``text``, repeating until the removal creates no new matches."""
        while spans:
            offsets = [word.span() for word in _WORD.finditer(text)]
            bounds = [
                0,
                *(
                    pos
                    for start, end in spans
                    for pos in (offsets[start][0], offsets[end - 1][1])
                ),
                len(text),
            ]
            text = "".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            spans = _merge_spans(self.search(pa.array([text]))[1][0].spans)
        return text


def _find_contamination(
    matcher: Broadcast[_Matcher], text: Column, prior_hits: Column
) -> Column:
    def search(texts: pa.Array, batch_prior_hits: pa.Array) -> list[tuple]:
        word_counts, hits = matcher.value.search(texts)
        for doc_hits, doc_prior_hits in zip(hits, batch_prior_hits.to_pylist()):
            for shard_hits in doc_prior_hits or ():
                doc_hits.spans += [
                    (span["first_word"], span["end_word"])
                    for span in shard_hits["spans"]
                ]
                doc_hits.item_ids.update(shard_hits["item_ids"])
                doc_hits.longest_match = max(
                    doc_hits.longest_match, shard_hits["longest_match"]
                )
        results = []
        for doc_text, n_words, doc_hits in zip(texts, word_counts, hits):
            spans = _merge_spans(doc_hits.spans)
            cleaned = matcher.value.cleaned(doc_text.as_py(), spans) if spans else None
            n_hit = sum(end - start for start, end in spans)
            results.append(
                (
                    n_words,
                    n_hit,
                    doc_hits.longest_match,
                    sorted(doc_hits.item_ids - {None}),
                    spans,
                    cleaned,
                )
            )
        return results

    return make_text_udf(search, CONTAMINATION_TYPE)(text, prior_hits)


def _search_on_executors(
    candidates: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Return each text's ``digest`` and hits (``found``) per matching shard. Automata are built on the executors."""

    def iter_hits(texts: pa.Table, items: pa.Table) -> Iterator[tuple]:
        slices = [
            batch[start:end]
            for batch in texts.to_batches()
            for start, end in row_ranges(batch["text"])
        ]
        for shard_id in pc.unique(items["portion"]) if slices else ():
            matcher = _Matcher(
                items.filter(pc.equal(items["portion"], shard_id)), window
            )
            for rows in slices:
                for digest, hits in zip(
                    rows["digest"].to_pylist(), matcher.search(rows["text"])[1]
                ):
                    if hits.spans:
                        yield digest, (
                            hits.longest_match,
                            sorted(hits.item_ids - {None}),
                            _merge_spans(hits.spans),
                        )
            del matcher

    def search(texts: pa.Table, items: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            rows_to_batches(iter_hits(texts, items), _HITS_SCHEMA), _HITS_SCHEMA
        )

    ship_library(candidates.sparkSession)
    num_buckets = math.ceil(
        (candidates.select(F.sum(F.octet_length("text"))).first()[0] or 1) / SHARE_BYTES
    )
    bucket = F.pmod(F.xxhash64("text"), F.lit(num_buckets)).cast("int")
    texts = candidates.withColumns({"digest": F.md5("text"), "share": bucket})
    items = reduce(
        DataFrame.union,
        (
            shard.withColumn("portion", F.lit(index))
            for index, shard in enumerate(shards)
        ),
    )
    items = items.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return (
        texts.groupBy("share")
        .cogroup(items.groupBy("share"))
        .applyInArrow(search, from_arrow_schema(_HITS_SCHEMA))
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _split_benchmark(benchmark: DataFrame, automaton_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards of about ``automaton_bytes``, each small enough to collect."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(
        F.length("text") > 0
    )
    total_bytes = items.select(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / automaton_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    return [items.where(shard_id == index).distinct() for index in range(num_shards)]
