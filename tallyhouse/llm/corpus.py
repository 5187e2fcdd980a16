"""Readers for the corpus tables, stored as Parquet in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.urls import url_path


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, the recorded ``lang`` and ``source``, and ``n_chars``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html``, and parse ``doc_id`` from the URL path's trailing number, if any.

    Sites publish each document under its id, so ``doc_id`` is the join key from pages to documents and labels.
    """
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]++)(?:/|\.html?)?\z", 1
    ).try_cast("long")
    return spark.read.parquet(f"{corpus_dir}/pages.parquet").select(
        "page_id", "url", "html", doc_id.alias("doc_id")
    )


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1), which cover a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``item_id`` and ``text`` of the benchmark items that must be excluded from training data."""
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
