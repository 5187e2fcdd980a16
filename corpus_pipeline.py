"""Build packed training sequences from a raw corpus in five stages, each processing the previous one's full output."""

from __future__ import annotations

import hashlib
import logging
import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language_id import filter_by_language
from tallyhouse.llm.language_model import LanguageModel
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pii import redact
from tallyhouse.llm.queries import PACKING_END_ID
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.scratch import scratch_folder, temporary_scratch

log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's languages. Null and empty texts are dropped."""
    return filter_by_language(
        docs.select(*DOCUMENT_COLUMNS),
        corpus.read_pages(spark, sf_dir),
        LanguageModel.fit(docs),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Rows with no id or no words are not clustered."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly contaminated. Null texts pass through unchanged."""
    return _with_char_count(
        decontaminate(
            docs.select(*DOCUMENT_COLUMNS), corpus.read_benchmark(spark, sf_dir)
        )
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. No rows are dropped, and null texts pass through unchanged."""
    return _with_char_count(redact(docs.select(*DOCUMENT_COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments packed into sequences of 2048 token ids. Null text is treated as empty."""
    return pack_documents(docs, PACKING_END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the packed segments with their token ids.

    Each stage's output is written to shared storage and read back, so losing an executor does not recompute earlier
    stages. A stage's scratch data is deleted as soon as it ends. Columns outside ``DOCUMENT_COLUMNS`` are dropped, and
    empty input produces empty output.

    Args:
        work_folder: Where to persist stage outputs; defaults to the checkpoint folder. Rerunning with the same
            folder resumes after the last completed stage, so use a new one whenever the corpus tables change.
    """
    work_fs = FileSystem(spark, work_folder or scratch_folder(spark, "pipeline"))
    docs = corpus.documents(spark, sf_dir)
    docs_path = str(sf_dir)
    for name, stage in STAGES:
        # Key each output by a hash of its input path, so it is never reused for a different input.
        attempts_dir = f"{work_fs.root}/{name}-{hashlib.sha256(docs_path.encode()).hexdigest()[:16]}"
        completed = [
            folder
            for folder in work_fs.children(attempts_dir)
            if work_fs.exists(f"{folder}/_SUCCESS")
        ]
        docs_path = completed[0] if completed else f"{attempts_dir}/{uuid.uuid4().hex}"
        if not completed:
            with temporary_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(docs_path)
        log.info("Stage %s is in %s", name, docs_path)
        docs = spark.read.parquet(docs_path)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder with documents, pages and benchmark")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-folder",
        help="keep each stage's result here, and go on after the last finished one",
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("tallyhouse corpus pipeline").getOrCreate()
    with temporary_scratch(spark):
        run(spark, args.corpus, args.work_folder).write.parquet(args.output)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


if __name__ == "__main__":
    main()
