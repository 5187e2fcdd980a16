"""Queries that run the data quality checks on an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.fields import exceeds_column_width, cast_order_fields
from tallyhouse.plans.workflow import run_records
from tallyhouse.quality import batches, corrections, files, orders, records, uploads
from tallyhouse.quality.keyless import match_keyless_records
from tallyhouse.quality.limits import check_limits
from tallyhouse.quality.reconciliation import capture_opening_snapshot, reconcile_run
from tallyhouse.quality.spellings import spelling_groups
from tallyhouse.quality.standard_orders import standardise
from tallyhouse.schema import BY_COUNTRY_ITEM, TARGET_TABLES
from tallyhouse.sources.extracts import (
    CSV_FILES,
    LANDING_ROWS,
    OLD_COUNTRY_ITEM_TOTALS,
    STAGED_ORDERS,
    UPLOADS,
    WAREHOUSE_ORDERS,
    read_extract,
    read_extracts,
    create_scratch_store,
    create_seeded_store,
)
from tallyhouse.sources.scratch import scratch_folder


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's header against the expected columns."""
    return files.check_headers(_read_raw_files(spark, data_dir)).withColumnRenamed(
        "file", "file_id"
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw file records whose field count differs from their header's."""
    store = create_scratch_store(spark)
    files.quarantine_malformed_lines(store, _read_raw_files(spark, data_dir))
    quarantined = store.read(files.MALFORMED_LINES)
    return quarantined.withColumn(
        "file", F.col("file").cast("bigint")
    ).withColumnRenamed("file", "file_id")


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation error that causes a landing record to be quarantined."""
    store = create_scratch_store(spark)
    records.validate_landing(store, read_extract(spark, data_dir, LANDING_ROWS))
    return records.read_faults(store)


def faulty_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group quarantined values by format pattern and count the rows each pattern affects."""
    return records.summarise_fault_patterns(landing_quarantine(spark, data_dir))


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, distinct and invalid values in each landing column."""
    return records.profile_columns(read_extract(spark, data_dir, LANDING_ROWS))


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's invalid record rate and flag rates too high to be due to chance."""
    return uploads.upload_quality(
        *read_extracts(spark, data_dir, LANDING_ROWS, UPLOADS)
    )


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate the content of an earlier upload."""
    return uploads.resent_uploads(
        *read_extracts(spark, data_dir, LANDING_ROWS, UPLOADS)
    )


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay of late-arriving orders by delivery month and order month."""
    return uploads.late_orders(*read_extracts(spark, data_dir, LANDING_ROWS, UPLOADS))


def raw_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landing order as new, changed or unchanged, and report its revenue impact."""
    landing, stored_orders = read_extracts(
        spark, data_dir, LANDING_ROWS, WAREHOUSE_ORDERS
    )
    return batches.preview_upsert(
        cast_order_fields(landing.filter(~exceeds_column_width())), stored_orders
    )


def load_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the landing data, as a single batch, against the thresholds for an unattended load."""
    landing, stored_orders = read_extracts(
        spark, data_dir, LANDING_ROWS, WAREHOUSE_ORDERS
    )
    return check_limits(cast_order_fields(landing), stored_orders)


def region_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the staged batch's new, corrected and moved orders change each region's revenue."""
    return corrections.revenue_roll_forward(
        *read_extracts(spark, data_dir, STAGED_ORDERS, WAREHOUSE_ORDERS)
    )


def correction_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields the staged batch changes, populates or sets to null in resent orders."""
    return corrections.corrected_fields(
        *read_extracts(spark, data_dir, STAGED_ORDERS, WAREHOUSE_ORDERS)
    )


def stage_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical distribution drift between the staged batch and the order table."""
    return batches.category_drift(
        *read_extracts(spark, data_dir, STAGED_ORDERS, WAREHOUSE_ORDERS)
    )


def uuid_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order numbers and the fields in which their rows conflict."""
    return orders.uuid_conflicts(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def amount_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose totals are inconsistent with their units, price and cost."""
    return orders.inconsistent_amounts(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def country_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise orders whose region differs from their country's most frequent region."""
    return orders.region_conflicts(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced far from the median for their item type and country."""
    return orders.price_outliers(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def rollup_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale, missing, duplicate and outdated groups in the stored country and item rollup."""
    stored_orders, stored_totals = read_extracts(
        spark, data_dir, WAREHOUSE_ORDERS, OLD_COUNTRY_ITEM_TOTALS
    )
    return orders.rollup_drift(stored_orders, stored_totals, BY_COUNTRY_ITEM)


def country_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each country and report their combined totals."""
    return spelling_groups(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def standard_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with standardised spellings, their country's most frequent region and parsed dates."""
    return standardise(read_extract(spark, data_dir, WAREHOUSE_ORDERS))


def keyless_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each landing record with no order number to the stored order it likely duplicates."""
    return match_keyless_records(
        *read_extracts(spark, data_dir, LANDING_ROWS, WAREHOUSE_ORDERS)
    )


def _read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, CSV_FILES).select(
        F.col("file_id").alias("file"), "body"
    )
