"""Read and parse the JSON event notifications that object storage sends for uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RECORD_SCHEMA = "s3 struct<bucket: struct<name: string>, object: struct<key: string, sequencer: string>>"


def stream_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream notifications from ``folder``, one per file, as ``received_at`` and ``payload`` columns."""
    raw_df = spark.readStream.text(folder, wholetext=True, recursiveFileLookup=True)
    return raw_df.select(
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    )


def parse_notified_objects(notifications: DataFrame) -> DataFrame:
    """Explode each payload's ``Records`` array into one row per record. Supports batch and streaming input.

    Replaces ``payload`` with ``record_no`` (1-based), ``bucket``, ``object_key`` and ``sequencer``.
    Missing fields are null. Payloads that are not valid JSON produce no rows.
    """
    # from_json ignores trailing content, so wrap the payload in an array followed by its own digest, which it cannot
    # contain. The digest is the second element only if the payload is exactly one JSON value.
    digest = F.sha2("payload", 256)
    wrapped = F.from_json(
        F.format_string('[%s,"%s"]', "payload", digest),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    records = F.when(
        F.get(wrapped, 1) == digest,
        F.from_json("payload", "Records array<string>")["Records"],
    )
    passthrough_columns = notifications.drop("payload").columns
    return (
        notifications.select(
            *passthrough_columns, F.posexplode(records).alias("index", "entry")
        )
        # Parse records individually so that a schema mismatch in one does not affect the others.
        .withColumn("s3", F.from_json("entry", _RECORD_SCHEMA)["s3"]).select(
            *passthrough_columns,
            (F.col("index") + 1).alias("record_no"),
            F.col("s3.bucket.name").alias("bucket"),
            F.col("s3.object.key").alias("object_key"),
            F.col("s3.object.sequencer").alias("sequencer"),
        )
    )
