"""Queries that run the corpus operators with production settings. Each takes a SparkSession and an input folder.

The folder holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as Parquet; see :mod:`tallyhouse.llm.corpus`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.cotraining import score_quality
from tallyhouse.llm.decontamination import with_contamination
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.language_id import identify_languages
from tallyhouse.llm.language_model import LanguageModel
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pii import BASE_RECOGNIZERS, with_pii_spans
from tallyhouse.llm.token_files import read_tokens, write_tokens
from tallyhouse.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tallyhouse.operators.skew import join_lookup
from tallyhouse.sources.scratch import scratch_folder

# EOS token ids appended to each document in packed sequences and in token files.
PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2

# URL allow and block rules that take precedence over labels.
URL_RULES = (
    Rule(ALLOW, "org/"),
    Rule(BLOCK, "example.org/es/"),
    Rule(BLOCK, "example.org/en/1"),
    Rule(ALLOW, "com/fr/"),
    Rule(BLOCK, "com/de/"),
)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    return pack_documents(
        corpus.documents(spark, folder), PACKING_END_ID, with_ids=False
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its email, IP address, card and phone spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return with_pii_spans(corpus.documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read back each document's position, length and checksum."""
    token_folder = scratch_folder(spark, "tokens")
    write_tokens(corpus.documents(spark, folder), token_folder, TOKEN_FILE_END_ID)
    return read_tokens(spark, token_folder, with_ids=False)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words per document covered by benchmark 10-grams, and a digest of the matched item ids."""
    contamination_df = with_contamination(
        corpus.documents(spark, folder), corpus.read_benchmark(spark, folder)
    )
    return contamination_df.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at a 75% Jaccard threshold."""
    return jaccard_components(corpus.documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language from its text, page and host, using a text model fitted to the corpus."""
    documents = corpus.documents(spark, folder)
    return identify_languages(
        documents, corpus.read_pages(spark, folder), LanguageModel.fit(documents)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(corpus.read_pages(spark, folder).drop("doc_id"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page URL as allowed or blocked. A page is good if its document is labelled high quality and not toxic."""
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    labels = (
        corpus.read_labels(spark, folder)
        .groupBy("doc_id")
        .agg(F.avg(is_good.cast("int")).alias("good"))
    )
    return classify_urls(
        join_lookup(corpus.read_pages(spark, folder), labels, ["doc_id"], "left"),
        URL_RULES,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, from co-trained content and metadata classifiers."""
    return score_quality(
        corpus.documents(spark, folder),
        corpus.read_pages(spark, folder),
        corpus.read_labels(spark, folder),
    )
