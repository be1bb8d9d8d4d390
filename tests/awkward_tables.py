"""Synthetic input tables covering the edge cases that the declared schemas allow.

Values are sampled from small pools, so ties and duplicates are common. The data is skewed: one
order makes up a third of the change feed and warehouse, and one business key a third of the source.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from typing import Any

import pyarrow.parquet as pq

from ordertide.functions.orders import STATUSES
from ordertide.sources.inputs import INPUT_SCHEMAS
from tests.rows import Record, make_arrow_table

_NUM_FILES = 3
_HOT_ORDER_ID = 7
_ORDER_IDS = [*range(1, 1500), -5, 0, *(2**power for power in range(27, 63, 5))]
_EDGE_CASE_STATUSES = [
    " PENDING ",
    "Shipped",
    "canceled",
    "CANCELED ",
    "done",
    " Complete",
    "",
    " ",
]
_EDGE_CASE_STATUSES += [
    "\tpending",
    "pending\xa0",
    "ОТМЕНЁН",
    'say "hi"\\',
    "two\nlines",
    "null",
]
_PRICES = [Decimal(text) for text in ("0.01", "9.99", "19.95", "250.00")]
_EDGE_CASE_PRICES = [
    Decimal(text) for text in ("0.00", "-0.01", "-12.50", "99999999.99")
]
_EDGE_CASE_NUMBERS = [
    " 12 ",
    "+7",
    "-3",
    "007",
    "",
    " ",
    "1.0",
    "1e3",
    "x1",
    "\t5",
    "٣",
    "9" * 20,
]
_EDGE_CASE_NUMBERS += [str(2**31), str(2**63 - 1), None]

# Timestamps at or next to query cutoffs, plus one in New York's daylight saving time gap.
_BOUNDARY_TIMESTAMPS = [
    datetime(2024, 12, 16),
    datetime(2025, 1, 15),
    datetime(2025, 2, 1),
    datetime(2025, 2, 28, 23, 59, 59, 999999),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 14, 22),
    datetime(2025, 4, 15),
    datetime(2025, 4, 15, 0, 0, 0, 1),
]
_EDGE_CASE_TIMESTAMPS = [
    *_BOUNDARY_TIMESTAMPS,
    datetime(1969, 12, 31, 23, 30),
    datetime(1970, 1, 1),
    datetime(2031, 6, 1),
]
_DAYS = [datetime(2024, 11, 2) + timedelta(days=18 * step) for step in range(10)]
_BATCH_TIMESTAMPS = [
    *_BOUNDARY_TIMESTAMPS[2:6],
    datetime(2025, 2, 1, 12),
    datetime(2025, 3, 15),
    datetime(2025, 4, 2),
]
_LOAD_TIMESTAMPS = [
    *_DAYS[:5],
    datetime(2024, 11, 15),
    datetime(2024, 12, 1, 12),
    datetime(2025, 1, 15, 1),
]
_RUN_IDS = ["run_a", "run_b", "run_c", "RUN_A", "run_a "]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all input tables with deterministic edge-case data."""
    generator = _RecordGenerator(20250309)
    tables = {
        "source_orders": [
            generator.source_order(order_id)
            for order_id in sorted({*_ORDER_IDS, *range(9000)})
        ],
        "order_changes": generator.with_copies(
            [generator.change() for _ in range(10000)]
        ),
        "warehouse_orders": generator.with_copies(
            [generator.loaded() for _ in range(10000)]
        ),
        "warehouse_rejects": generator.with_copies(
            [generator.reject() for _ in range(300)]
        ),
        "order_log": generator.with_copies(
            [generator.event(log_pos) for log_pos in range(3000)]
        ),
        "stage_orders": generator.with_copies([generator.staged() for _ in range(500)]),
        "raw_lines": generator.with_copies([generator.line() for _ in range(1500)]),
        "run_audit": [generator.audit(audit_id) for audit_id in range(3, 30, 3)],
    }
    _write(data_dir, tables)


def write_empty_tables(data_dir: Path) -> None:
    """Write all input tables without rows."""
    _write(data_dir, dict.fromkeys(INPUT_SCHEMAS, []))


def _write(data_dir: Path, tables: dict[str, list[Record]]) -> None:
    """Write each table as a directory of several unordered part files, unlike the sample data."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(_NUM_FILES):
            table = make_arrow_table(INPUT_SCHEMAS[name], rows[part::_NUM_FILES])
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")


class _RecordGenerator(Random):
    def mostly(self, typical_values: Any, edge_cases: Any) -> Any:
        return self.choice(edge_cases if self.random() < 0.12 else typical_values)

    def is_hot(self) -> bool:
        return self.random() < 1 / 3

    def with_copies(self, rows: list[Record]) -> list[Record]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def time(self, *null_values: None) -> datetime | None:
        typical_ts = self.choice(_DAYS) + timedelta(minutes=self.randrange(0, 1440, 37))
        return self.mostly([typical_ts], [*_EDGE_CASE_TIMESTAMPS, *null_values])

    def order(self, *null_values: None) -> Record:
        return {
            "order_id": _HOT_ORDER_ID if self.is_hot() else self.choice(_ORDER_IDS),
            "customer_id": self.mostly(
                [777, *range(300)], [777, -1, 2**62, *null_values]
            ),
            "product_id": self.mostly(
                [1, 50, 51, 150, 151, 200], [0, 201, 1000, 2**40, *null_values]
            ),
            "quantity": self.mostly([1, 2, 20], [0, -3, 2**31 - 1, *null_values]),
            "unit_price": self.mostly(_PRICES, [*_EDGE_CASE_PRICES, *null_values]),
            "status": self.mostly(STATUSES, [*_EDGE_CASE_STATUSES, *null_values]),
            "created_at": self.time(*null_values),
            "updated_at": self.time(*null_values),
        }

    def source_order(self, order_id: int) -> Record:
        business_key = {
            "customer_id": 777,
            "product_id": 1,
            "quantity": 1,
            "unit_price": _PRICES[1],
        }
        hot_key_overrides = (
            business_key | {"status": "delivered"} if self.is_hot() else {}
        )
        return self.order() | hot_key_overrides | {"order_id": order_id}

    def change(self) -> Record:
        overrides = self.mostly(
            [{}], [{"order_id": None}, {"product_id": 5000}, {"status": "x" * 5000}]
        )
        return (
            self.order(None) | overrides | {"batch_ts": self.choice(_BATCH_TIMESTAMPS)}
        )

    def loaded(self) -> Record:
        row, order_ts = self.order(None), self.time(None)
        amount = float((row["quantity"] or 0) * (row["unit_price"] or 0))
        invalid_amounts = [
            amount + 0.01,
            amount - 0.02,
            float("nan"),
            float("inf"),
            None,
        ]
        return row | {
            "order_date": order_ts and order_ts.date(),
            "hour_of_day": self.choice([0, 23, None]),
            "is_weekend": self.choice([True, False, None]),
            "record_type": self.mostly(
                ["INSERT", "UPDATE"], [" insert", "Update ", "X", "", None]
            ),
            "run_id": self.mostly(_RUN_IDS, ["run_rare", "", None]),
            "extracted_at": self.choice(_LOAD_TIMESTAMPS),
            "total_amount": self.mostly([amount], invalid_amounts),
        }

    def reject(self) -> Record:
        reasons = ["invalid_quantity_or_price", "invalid_status", "missing_order_id"]
        return self.order(None) | {
            "rejection_reason": self.mostly(reasons, ["Invalid_Status", "", None]),
            "run_id": self.mostly(_RUN_IDS[:3], ["run_without_orders", "", None]),
        }

    def event(self, log_pos: int) -> Record:
        row = self.order(None)
        return {
            "log_pos": log_pos,
            "commit_ts": self.choice(_DAYS[:4]) + timedelta(seconds=log_pos),
            "op_code": self.mostly("cuud", ["D", " d", "r"]),
            "order_id": self.mostly([row["order_id"]], range(20000, 20050)),
            "new_row": self.mostly([row], [None]),
        }

    def staged(self) -> Record:
        row = self.order(None)
        integer_columns = ("order_id", "customer_id", "product_id", "quantity")
        row |= {
            name: self.mostly([str(row[name] or 1)], _EDGE_CASE_NUMBERS)
            for name in integer_columns
        }
        price = self.mostly([9.99], [-1.0, float("nan"), None])
        return row | {
            "order_id": row["order_id"] or "",
            "unit_price": price,
            "run_id": "run_a",
        }

    def line(self) -> Record:
        fields = self.order(None)
        fields["unit_price"] = fields["unit_price"] and float(fields["unit_price"]) or 0
        for name in ("created_at", "updated_at"):
            offset = self.mostly(["+00:00"], ["", "Z", "+05:30", "-08:00"])
            fields[name] = fields[name] and fields[name].isoformat() + offset
        type_mismatches = [
            {"quantity": "2"},
            {"quantity": 1.5},
            {"status": 5},
            {"created_at": "today"},
        ]
        schema_variants = [
            {"order_id": "A-1"},
            {"order_id": None},
            {"STATUS": "x"},
            {"tags": [{"a": 1}]},
        ]
        text = json.dumps(fields | self.mostly([{}], type_mismatches + schema_variants))
        invalid_lines = [
            text[:40],
            text + " x",
            f"[{text}]",
            "",
            "  ",
            "{}",
            "null",
            "not json",
        ]
        return {
            "batch_ts": self.choice(_BATCH_TIMESTAMPS[:3]),
            "line_text": self.mostly([text], invalid_lines),
        }

    def audit(self, audit_id: int) -> Record:
        return {
            "audit_id": audit_id,
            "run_id": self.choice([*_RUN_IDS, "run_skipped"]),
            "run_date": self.choice(_DAYS).date(),
            "curated_rows": self.choice([0, 10, None]),
            "quarantine_rows": self.choice([0, 1, None]),
            "test_status": self.choice(["passed", "failed", None]),
        }
