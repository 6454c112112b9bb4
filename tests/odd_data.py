"""Synthetic edge-case datasets with many nulls, ties, duplicates and extreme values."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.datasets import DATASETS
from tillhouse.sources.landing import STANDARD_HEADER

EDGE_CASE_VALUES = {
    "invoice": [None, "", "c7", "A1", "C"],
    "stockcode": [None, "", " ", " p1 ", "é", "😀", "～"],
    "description": [
        None,
        "",
        "  ",
        "NO DESCRIPTION",
        "no description",
        'ß, "8"',
        "x" * 5000,
    ],
    "quantity": [None, 0, -1, 2**31 - 1, -(2**31)],
    # The last value falls in the DST gap of the test session's time zone.
    "invoicedate": [
        None,
        datetime(2021, 12, 31, 23, 59, 59, 999999),
        datetime(2023, 3, 12, 2, 30),
    ],
    "price": [
        None,
        0.0,
        -1.0,
        math.nan,
        math.inf,
        -math.inf,
        0.00004,
        1.005,
        1.00005,
        12.5,
        99.0,
    ],
    "customer_id": [None, -1.0, -1.5, -0.5, 3.9, math.nan, math.inf, 3e9],
    "country": [None, "", "uk", "UK "],
}


def make_edge_case_datasets() -> dict[str, list[dict]]:
    """Generate deterministic edge-case rows, keyed by dataset name."""
    rng = random.Random(7)
    bronze_rows = _make_bronze_lines(rng)
    copied_rows = [
        row | {"stock_code": row["stockcode"], "invoice_date": row["invoicedate"]}
        for row in (
            _inject_edge_cases(rng, row) for row in rng.choices(bronze_rows, k=400)
        )
    ]
    changes = [
        _inject_edge_cases(rng, row)
        | {
            "change_id": change_id,
            "changed_at": datetime(2024, 1, rng.randint(1, 3)),
            "change_type": rng.choice(["upsert", "upsert", "delete", "DELETE", None]),
        }
        for change_id, row in enumerate(rng.choices(bronze_rows[:120], k=300))
    ]
    return {
        "bronze_lines": bronze_rows,
        "copied_lines": copied_rows,
        "line_corrections": changes + changes[:40],
        "landing_files": _make_landing_files(),
        "landing_lines": [
            {"line_id": line_id, "file_id": rng.randrange(9), "line_text": text}
            for line_id, text in enumerate(rng.choices([*"abcA ", "", "a "], k=60))
        ],
    }


def write_datasets(data_dir: Path, datasets: dict[str, list[dict]]) -> str:
    """Write all datasets to ``data_dir`` as Parquet, using empty tables for any not provided."""
    for name, schema in DATASETS.items():
        table = pa.Table.from_pylist(datasets.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _make_bronze_lines(rng: random.Random) -> list[dict]:
    rows = []
    for invoice in range(260):
        order = {
            "invoice": str(invoice),
            "invoicedate": datetime(2022, 10, 1)
            + timedelta(hours=rng.randrange(456 * 24)),
            "customer_id": float(rng.choice([1, rng.randrange(40), rng.randrange(40)])),
            "country": rng.choice(["UK", "UK", "France", "Île"]),
        }
        for code in rng.choices(range(12), k=rng.randint(1, 7)):
            sale = order | {
                "stockcode": f"P{code}",
                "description": f"NAME {code + rng.randrange(2) * (code % 3 > 0)}",
                "quantity": rng.randint(1, 3),
                "price": rng.choice([2.5, 2.5, 2.5, 0.5, 2.675]),
            }
            rows.append(
                _add_ingestion_metadata(
                    rng, _inject_edge_cases(rng, sale), order["invoicedate"]
                )
            )
            if rng.random() < 0.1:
                cancelled_at = order["invoicedate"] + timedelta(
                    minutes=rng.choice([-1, 0, 60, 61, 9000])
                )
                cancellation = sale | {
                    "invoice": f"C{invoice}",
                    "invoicedate": cancelled_at,
                }
                cancellation["quantity"] *= rng.choice([-1, -1, 1])
                rows.append(
                    _add_ingestion_metadata(
                        rng, _inject_edge_cases(rng, cancellation), cancelled_at
                    )
                )
    rows += [
        _add_ingestion_metadata(rng, row, datetime(2023, 12, 10))
        for row in rng.sample(rows, 60)
    ]
    rows += rng.choices(rows, k=100) + [rows[0]] * 200
    rng.shuffle(rows)
    return rows


def _inject_edge_cases(rng: random.Random, row: dict) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.06
    }


def _add_ingestion_metadata(rng: random.Random, row: dict, base_time: datetime) -> dict:
    loaded_at = (base_time + timedelta(days=rng.choice([0, 1, 1, 1, 2, 40]))).replace(
        hour=6, minute=0
    )
    return row | {
        "_ingestion_timestamp": loaded_at,
        "_source_file": f"{loaded_at:%b}_{rng.randrange(2)}.csv",
        "_ingestion_date": loaded_at.date(),
    }


def _make_landing_files() -> list[dict]:
    headers = {
        "ok.csv": STANDARD_HEADER,
        "sub/piped.csv": STANDARD_HEADER.upper().replace(",", "|"),
        "moved.csv": ",".join(reversed(STANDARD_HEADER.split(","))),
        "twice.csv": STANDARD_HEADER + ",Customer-ID,z.z,Z Z,",
        "extra.csv": STANDARD_HEADER + ",Note",
        "short.csv": "Invoice, Price",
        "empty.csv": None,
        "OTHER.CSV": STANDARD_HEADER,
    }
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "modified_at": datetime(2024, 1, 1 + file_id % 3),
            "header_line": header,
            "field_sep": "|" if "piped" in name else ",",
            "escape_char": "\\",
        }
        for file_id, (name, header) in enumerate(headers.items())
    ]
