"""Tests for loading CSV files with differing headers. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tallyhouse.plans.raw_load import (
    UNREADABLE_FILES,
    UNREADABLE_LINES,
    mixed_layout_load,
)
from tallyhouse.schema import OVER_WIDE_ORDERS, TARGET_SALES
from tallyhouse.sources.extracts import CSV_FILES
from tests.building import HEADER, row_multiset, settings, write_csv


def file_name(path_column: str):
    return F.substring_index(path_column, "/", -1)


def test_mixed_layout_load_quarantines_invalid_rows_and_files(store, tmp_path):
    landing_dir = write_csv(
        tmp_path / "the drop" / "standard.csv", (1, "Velkia"), (2, "x" * 101)
    ).parent
    (landing_dir / "swapped é.txt").write_text(
        HEADER.replace("uuid,Country", "COUNTRY,uuid") + "\nOrnbia,3"
    )
    (landing_dir / "semicolons.csv").write_text(HEADER.replace(",", ";") + "\n4;Velkia")
    (landing_dir / "empty.csv").touch()
    mixed_layout_load(store, str(landing_dir))

    loaded_df = store.read_stored(TARGET_SALES)
    assert row_multiset(loaded_df, "uuid", "country", "source_line_no") == Counter(
        [(1, "Velkia", 2), (3, "Ornbia", 2)]
    )
    assert row_multiset(store.read(OVER_WIDE_ORDERS), "uuid") == Counter([(2,)])
    unreadable_files_df = store.read(UNREADABLE_FILES).select(
        file_name("file").alias("name")
    )
    assert row_multiset(unreadable_files_df) == Counter(
        zip(["semicolons.csv", "empty.csv"])
    )
    quarantined_lines = row_multiset(store.read(UNREADABLE_LINES), "line_no", "line")
    assert quarantined_lines == Counter(
        [(1, HEADER.replace(",", ";")), (2, "4;Velkia")]
    )
