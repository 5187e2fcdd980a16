"""An exact Jaccard self-join on word shingles that uses parity sketches to group documents into connected components.

1. Prefix filtering: each set keeps just enough of its rarest signatures that two similar sets must share one.
2. Identical sets are deduplicated, as are signatures with identical posting lists (the documents that contain them).
3. Each set is compared with its pivot, the smallest document id with which it shares a signature. This resolves most
   near-duplicate clusters with one comparison per member.
4. Where a signature still spans several groups, their members are compared across groups.

Comparisons run between cells, which are bounded batches of related sets. A set is therefore shuffled once per cell it
is compared with, no task holds an entire cluster, and only :func:`jaccard_links` emits all matching pairs as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.parity_sketch import SimilarityConfig
from tallyhouse.llm.rare_signatures import profile_sets
from tallyhouse.llm.runtime import (
    rows_to_batches,
    broadcast_if_small,
    map_batches,
    make_text_udf,
    batches_to_rows,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.sources.scratch import materialize

# Approximate cell capacity, in shingles or, when the sets are small, in sets.
CELL_SHINGLES = 1 << 17
SETS_PER_CELL = 512

_EDGES_SCHEMA = pa.schema({"one": pa.int64(), "other": pa.int64()})
_SCORED_EDGES_SCHEMA = _EDGES_SCHEMA.append(pa.field("similarity", pa.float64()))


class JaccardLinks(NamedTuple):
    """The full join result, with identical sets mapped to a representative instead of expanded into pairs.

    Attributes:
        members: Each ``doc_id`` that has words, and its ``representative``: the smallest id with an identical set.
        links: One row per matching pair of representatives, with ``one`` < ``other``, and its exact ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for each input row.

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. There are no false positives or false
    negatives, barring a 64-bit hash collision.

    A text that is null or has no words matches nothing. Rows sharing an id are treated as one document, which can
    match through any of its texts. A row with a null id matches nothing and has a null component. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    profiles = profile_sets(texts, similarity)
    valid_profiles = _with_representatives(profiles)
    postings = materialize(_shared_signatures(valid_profiles))
    candidates = materialize(
        postings.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles"), F.min("first").alias("pivot")
        )
    )
    shingle_sets = materialize(_shingle_sets(texts, candidates, similarity).distinct())

    pivot_edges = _compute_edges(
        _assign_pivot_comparisons(candidates),
        shingle_sets,
        similarity.spanning_links,
        _EDGES_SCHEMA,
    )
    initial_edges = pivot_edges.union(valid_profiles.select("original", "doc_id"))
    groups = broadcast_if_small(connected_components(initial_edges, "doc_id", "group"))
    cross_group_edges = _compute_edges(
        _assign_cross_group_comparisons(_with_group(postings, groups)),
        shingle_sets,
        similarity.spanning_links,
        _EDGES_SCHEMA,
    )
    merged_groups = broadcast_if_small(
        connected_components(cross_group_edges, "group", "merged")
    )
    component_id = F.coalesce("merged", "group").alias("component_id")
    return (
        _with_group(profiles, groups)
        .join(merged_groups, "group", "left")
        .select("doc_id", "n_shingles", component_id)
    )


def jaccard_links(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardLinks:
    """Return all matching pairs behind :func:`jaccard_components`, to explain a grouping or try a higher threshold.

    Output is quadratic in the size of a cluster of distinct but similar texts, so prefer components when they suffice.

    Rows with a null id or no words are excluded, and duplicate rows count once. If an id has several sets, a pair's
    similarity is the maximum over those sets. Other columns are ignored, and empty input returns two empty DataFrames.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    valid_profiles = _with_representatives(profile_sets(texts, similarity))
    postings = materialize(_shared_signatures(valid_profiles))
    shingle_sets = _shingle_sets(
        texts, materialize(postings.select("doc_id").distinct()), similarity
    )
    shingle_sets = materialize(
        shingle_sets.groupBy("shingles").agg(F.min("doc_id").alias("doc_id"))
    )
    assignments = _assign_cross_group_comparisons(
        postings.withColumn("group", F.col("doc_id"))
    )
    members = valid_profiles.select(
        "doc_id", F.col("original").alias("representative")
    ).distinct()
    return JaccardLinks(
        members,
        _compute_edges(
            assignments, shingle_sets, similarity.all_links, _SCORED_EDGES_SCHEMA
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component of :func:`jaccard_components`, preserving all columns.

    The row with the smallest id is kept, with ties broken by longest text. All rows with a null id are retained.
    """
    row_counts = (
        jaccard_components(documents, similarity)
        .dropna()
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicate_ids = materialize(row_counts.filter(~is_canonical | (F.col("count") > 1)))
    unaffected_rows = documents.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    tied_rows = documents.join(
        broadcast_if_small(duplicate_ids.filter(is_canonical).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    row_struct = F.struct(*(f"`{name}`" for name in documents.columns))
    longest_row = F.max_by(
        row_struct, F.struct(F.length("text"), F.to_json(row_struct))
    )
    return (
        tied_rows.groupBy("doc_id")
        .agg(longest_row.alias("row"))
        .select("row.*")
        .unionByName(unaffected_rows)
    )


def _shingle_sets(
    texts: DataFrame, wanted: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    shingle_udf = make_text_udf(
        lambda text_batch: [
            shingles.tobytes() for shingles in similarity.shingle_sets(text_batch)
        ],
        pa.binary(),
    )
    candidate_texts = texts.join(
        broadcast_if_small(wanted.select("doc_id")), "doc_id", "left_semi"
    )
    return candidate_texts.select("doc_id", shingle_udf("text").alias("shingles"))


def _with_representatives(profiles: DataFrame) -> DataFrame:
    """Keep profiles that have an id and words, and add ``original``, the smallest id with an identical set."""
    valid_profiles = profiles.dropna().filter(F.col("n_shingles") > 0)
    representatives = valid_profiles.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_digests = broadcast_if_small(
        materialize(representatives.filter(F.col("copies") > 1).drop("copies"))
    )
    return valid_profiles.join(duplicate_digests, "digest", "left").withColumn(
        "original", F.coalesce("original", "doc_id")
    )


def _shared_signatures(profiles: DataFrame) -> DataFrame:
    """Return the postings of signatures shared by two or more representatives.

    One ``signature`` is kept per distinct posting list, and ``first`` is the smallest id in that list.
    """
    representatives = profiles.filter(F.col("doc_id") == F.col("original"))
    postings = representatives.select(
        "doc_id", "n_shingles", F.explode("signatures").alias("signature")
    )
    posting_list_hash = F.sum(F.xxhash64("doc_id").cast("decimal(28,0)"))
    shared_signatures = (
        postings.groupBy("signature")
        .agg(
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
            posting_list_hash.alias("circle"),
        )
        .filter(F.col("first") < F.col("last"))
        .groupBy("first", "circle")
        .agg(F.min("signature").alias("signature"))
    )
    return postings.join(
        broadcast_if_small(materialize(shared_signatures.drop("circle"))), "signature"
    )


def _assign_pivot_comparisons(candidates: DataFrame) -> DataFrame:
    pivot_pairs = candidates.filter(F.col("pivot") < F.col("doc_id"))
    both_sides = F.posexplode(F.array("pivot", "doc_id")).alias("side", "doc_id")
    assignments = _assign_cells(pivot_pairs, "pivot").select("cell", both_sides)
    return assignments.distinct().select(
        F.col("cell").alias("meeting"),
        "doc_id",
        F.col("doc_id").alias("group"),
        (F.col("side") == 0).alias("is_ours"),
        (F.col("side") == 1).alias("is_theirs"),
    )


def _assign_cross_group_comparisons(postings: DataFrame) -> DataFrame:
    """Assign documents to comparisons between cells that share a signature.

    A signature does not trigger a comparison if all its documents in both cells belong to its largest group.
    """
    signature_stats = (
        postings.groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg(
            F.count("*").alias("groups"),
            F.min_by("group", F.struct(-F.col("count"), "group")).alias("largest"),
        )
    )
    cross_group_signatures = broadcast_if_small(
        materialize(signature_stats.filter(F.col("groups") > 1).drop("groups"))
    )
    cross_group_postings = postings.join(cross_group_signatures, "signature")
    candidates = cross_group_postings.groupBy("doc_id", "group").agg(
        F.max("n_shingles").alias("n_shingles"), F.min("largest").alias("pivot")
    )
    candidates = materialize(
        candidates.withColumn("is_settled", F.col("group") == F.col("pivot"))
    )
    cells = _assign_cells(candidates, "pivot", "is_settled")
    cells = broadcast_if_small(cells.select("doc_id", "group", "cell"))

    signature_cells = materialize(
        cross_group_postings.join(cells.drop("group"), "doc_id")
        .groupBy("signature", "cell")
        .agg(F.bool_or(F.col("group") != F.col("largest")).alias("has_outsider"))
    )
    minority_group_cells = signature_cells.filter("has_outsider").select(
        "signature", F.col("cell").alias("other")
    )
    cell_pairs = signature_cells.join(minority_group_cells, "signature").select(
        F.least("cell", "other").alias("ours"),
        F.greatest("cell", "other").alias("theirs"),
    )
    return (
        cell_pairs.distinct()
        .withColumn("cell", F.explode(F.array_distinct(F.array("ours", "theirs"))))
        .join(cells, "cell")
        .select(
            F.xxhash64("ours", "theirs").alias("meeting"),
            "doc_id",
            "group",
            (F.col("cell") == F.col("ours")).alias("is_ours"),
            (F.col("cell") == F.col("theirs")).alias("is_theirs"),
        )
    )


def _assign_cells(members: DataFrame, *keys: str) -> DataFrame:
    """Add a ``cell`` to the materialized ``members`` by hashing ``keys``, salting large keys in proportion to size."""
    weight = F.greatest("n_shingles", F.lit(CELL_SHINGLES // SETS_PER_CELL))
    cell_counts = members.groupBy(*keys).agg(
        F.ceil(F.sum(weight) / CELL_SHINGLES).alias("cells")
    )
    oversized_keys = broadcast_if_small(
        materialize(cell_counts.filter(F.col("cells") > 1))
    )
    cell_id = F.xxhash64(*keys, F.pmod(F.xxhash64("doc_id"), F.col("cells")))
    return members.join(oversized_keys, list(keys), "left").withColumn("cell", cell_id)


def _compute_edges(
    assignments: DataFrame,
    shingle_sets: DataFrame,
    link: Callable[..., Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Join shingle sets to their assignments and apply ``link`` to the two sides of each comparison (``meeting``)."""

    def compare_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            _, groups, is_left, is_right, serialized_sets = zip(*rows)
            shingle_arrays = [
                np.frombuffer(shingles, np.uint64) for shingles in serialized_sets
            ]
            yield from link(
                shingle_arrays,
                groups,
                np.flatnonzero(is_left),
                np.flatnonzero(is_right),
            )

    assigned_sets = shingle_sets.join(
        broadcast_if_small(materialize(assignments)), "doc_id"
    )
    partitioned_sets = assigned_sets.select(
        "meeting", "group", "is_ours", "is_theirs", "shingles"
    ).repartition("meeting")
    sorted_sets = partitioned_sets.sortWithinPartitions("meeting", "group")
    return map_batches(
        sorted_sets,
        lambda batches: rows_to_batches(compare_cells(batches), schema),
        schema,
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")
    )
