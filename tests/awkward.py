"""Generate a small edge-case extract with key collisions, missing values and malformed records.

All data is synthetic, including the corrupted text. Values are sampled from short lists so that
ties, duplicates and null keys are common.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.schema import CSV_HEADERS, MEASURE_COLUMNS, ORDER_COLUMNS, Table
from tallyhouse.sources import extracts
from tests.building import make_arrow_table, make_timestamp

DATES = [
    *[
        "1/5/2023",
        "01/05/2023",
        "2023-01-05",
        "2/1/2023",
        "2/2/2023",
        "12/31/2023",
        "1/5/2024",
        "2/29/2024",
    ],
    *["2024-07-01", "2024-10-15", "1/2/2025", "1/1/1950", "12/31/2099"],
    *[
        "2/29/2023",
        "2023-1-5",
        "1/5/2023 ",
        "1/5/2023\n",
        "12/31/1949",
        "12/31/9999",
        "",
        None,
    ],
]
AMOUNTS = [None, 0, "0.01", 1, 2, 2, "2.50", 10, "10.01", 50, -10, "99999999.99"]
STORED_VALUES = {
    "uuid": [
        None,
        None,
        None,
        0,
        0,
        0,
        0,
        -1,
        2**53 + 1,
        2**63 - 1,
        -(2**63),
        *range(1, 40),
    ],
    "country": [
        *[
            "Velkia",
            "Velkia",
            "Velkia",
            "velkia",
            "Velkia ",
            "Velkie",
            "Velki",
            "Velk",
            "Belkie",
            "Vlekia",
        ],
        *[
            "São Tavl",
            "São Tavl",
            'A "B", C',
            "back\\slash",
            'end\\",\\',
            "two\nlines",
            "x" * 100,
            "",
            None,
        ],
    ],
    "item_type": ["Tea", "Tea", "tea", "Tea ", "Nuts, Dried", "～", "\U0001f4e6", None],
    "sales_channel": ["Online", "Offline", " ", None],
    "order_priority": ["H", "L", "\U0001f4e6" * 5, None],
    "order_date": DATES,
    "region": ["North", "North", "North ", "north", "South", None],
    "ship_date": DATES,
    "units_sold": [None, 0, 1, 1, 5, 5, 20, -1, 2**31 - 1, -(2**31)],
    **dict.fromkeys(
        ["unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit"],
        AMOUNTS,
    ),
}
BAD_NUMBERS = [
    "",
    " ",
    " 7 ",
    "+7",
    "7.9",
    "007",
    ".",
    "-.5",
    "1e3",
    "1.005",
    "1,000",
    "NaN",
    "٧",
    "9" * 19,
    "7\t",
]
OVER_WIDE_VALUES = ["y" * 101, "H     ", "\U0001f4e6" * 6, "1/5/2023" + " " * 13]
OBJECT_KEYS = ["raw/latest.csv"] * 4 + [
    "raw/a b%.csv",
    "raw/b.csv",
    "raw/Latest.csv",
    "raw/c.CSV",
    "raw/d.txt",
    "raw/e_csv",
]


def write_edge_case_extract(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    stored_orders = [_random_order(rng) for _ in range(150)]
    stored_orders += rng.choices(stored_orders, k=30) + [
        _random_order(rng) | {"uuid": uuid} for uuid in range(100, 130)
    ]
    uploads = _random_uploads(rng)
    return write_extract(
        folder,
        {
            extracts.WAREHOUSE_ORDERS: stored_orders,
            extracts.STAGED_ORDERS: [_random_order(rng) for _ in range(25)]
            + rng.choices(stored_orders, k=15)
            + stored_orders[-5:],
            extracts.OLD_REGION_TOTALS: [_random_old_totals(rng) for _ in range(10)],
            extracts.OLD_COUNTRY_ITEM_TOTALS: [
                _random_old_totals(rng) for _ in range(80)
            ],
            extracts.UPLOADS: uploads,
            extracts.LANDING_ROWS: _random_landing_rows(rng, uploads, stored_orders),
            extracts.UPLOAD_NOTICES: _random_notices(rng, uploads),
            extracts.CSV_FILES: [
                (index - 3, rng.choice(OBJECT_KEYS), _random_csv_body(rng, separator))
                for index, separator in enumerate("," * 60 + ";" * 15)
            ],
        },
    )


def write_extract(folder: Path, rows_by_table: Mapping[Table, Iterable]) -> str:
    """Write the given rows as a Parquet extract and return its path. Omitted tables are written empty."""
    for table in extracts.EXTRACTS:
        pq.write_table(
            make_arrow_table(table.columns, rows_by_table.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def _random_order(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in STORED_VALUES.items()}


def _to_landed_record(order: Mapping[str, object]) -> dict:
    return {
        name: None if value is None else str(value) for name, value in order.items()
    }


def _random_dirty_record(rng: random.Random) -> dict:
    record = _to_landed_record(_random_order(rng))
    if rng.random() < 0.5:
        name = rng.choice(list(ORDER_COLUMNS))
        record[name] = rng.choice(
            OVER_WIDE_VALUES if "char" in ORDER_COLUMNS[name] else BAD_NUMBERS
        )
    return record


def _random_old_totals(rng: random.Random) -> dict:
    keys = _random_order(rng) | rng.choice(
        [{}, {}, {"region": "South  ", "country": "Velk  "}]
    )
    return keys | {measure: rng.choice([None, 1, 2]) for measure in MEASURE_COLUMNS}


def _random_uploads(rng: random.Random) -> list[tuple]:
    """Generate uploads around month boundaries, with tied timestamps and gaps of exactly five minutes."""
    upload_ids = rng.sample(range(-5, 200), 70)
    offsets = [-1e-6, 0, 0, 300, 600, 600.000001, 900.000002, 1200, 4000]
    days = [0, 1, 31, 40, 59]
    return [
        (
            upload_id,
            rng.choice(OBJECT_KEYS),
            make_timestamp(days=rng.choice(days), seconds=rng.choice(offsets)),
        )
        for upload_id in upload_ids
    ]


def _random_landing_rows(
    rng: random.Random, uploads: list[tuple], stored_orders: list[dict]
) -> list[dict]:
    """Generate rows for files that are empty, reordered resends, warehouse duplicates, new, or missing an upload."""
    files: list[list[dict]] = [[]]
    rows = []
    for upload_id in [upload[0] for upload in uploads] + [999]:
        earlier_file = rng.choice(files)
        variants = [
            [_random_dirty_record(rng) for _ in range(rng.randrange(12))],
            rng.sample(earlier_file, len(earlier_file)),
            [_to_landed_record(rng.choice(stored_orders[-30:]))]
            * rng.choice([1, 1, 2]),
        ]
        files.append(rng.choices(variants, [4, 1, 2])[0])
        rows += [
            {"upload_id": upload_id, "line_no": line_no, **record}
            for line_no, record in enumerate(files[-1], 1)
        ]
    return rows


def _random_notices(rng: random.Random, uploads: list[tuple]) -> list[tuple]:
    def make_record(key: str) -> object:
        s3_object = {"key": key} | rng.choice(
            [{"sequencer": "0A"}, {"sequencer": "0a"}, {}]
        )
        valid_record = {
            "s3": {
                "bucket": {"name": rng.choice(["drop", "Drop"])},
                "object": s3_object,
            }
        }
        return rng.choice(
            [valid_record] * 6
            + [
                {"s3": {"object": s3_object}},
                {"s3": {"bucket": {"name": "drop"}}},
                None,
                7,
            ]
        )

    notices = []
    for notice_id, (_, key, uploaded_at) in enumerate(rng.choices(uploads, k=70)):
        records = [make_record(key) for _ in range(rng.choice([0, 1, 1, 1, 3]))]
        payload = json.dumps({"Records": records}, indent=rng.choice([None, 1]))
        invalid_payloads = [
            payload[:-1],
            payload + "}",
            payload + " x",
            payload.replace('"', "'"),
            f"[{payload}]",
            '{"Event": "Test"}',
            "",
        ]
        delay = timedelta(seconds=rng.choice([-1e-6, 0, 0.5, 900, 900.000001, 7200]))
        notices.append(
            (
                notice_id,
                uploaded_at + delay,
                payload if rng.random() < 0.75 else rng.choice(invalid_payloads),
            )
        )
    return notices


def _random_csv_body(rng: random.Random, separator: str) -> str:
    def format_field(value: str | None) -> str:
        value = (value or "").replace("\n", " ").replace("\\", "/")
        needs_quotes = "," in value or '"' in value or rng.random() < 0.1
        return (
            '"' + value.replace('"', '\\"') + '"'
            if needs_quotes
            else rng.choice([value] * 50 + ['"3/4"" pipe"'])
        )

    standard = list(CSV_HEADERS)
    shuffled = rng.sample(standard, len(standard))
    invalid_layouts = [shuffled[2:], [*standard, "region"]]
    columns = rng.choice(
        [standard, standard, shuffled, ["note", *shuffled, "note"], *invalid_layouts]
    )
    format_header = rng.choice(
        [str, str, str.upper, '"{}"'.format, str, str, "{} ".format]
    )
    lines = [
        separator.join(format_header(CSV_HEADERS.get(name, name)) for name in columns)
    ]
    for _ in range(rng.randrange(8)):
        record = _random_dirty_record(rng)
        fields = [format_field(record.get(name)) for name in columns]
        fields = rng.choice([fields, fields, fields, fields[:5], [*fields, ""], ["\t"]])
        lines += [separator.join(fields)] * rng.choice([1, 1, 2])
    lines = rng.choice(
        [lines] * 10 + [[], ["Dear team,", "see attached"], [*lines, lines[0]]]
    )
    for _ in range(rng.randrange(3)):
        lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", "  "]))
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
