"""Tests for strict parsing of JSON lines from external producers. Malformed lines are synthetic."""

import json
from datetime import datetime
from random import Random

import pytest

from ordertide.schemas import ORDER_COLUMNS, RAW_LINE
from ordertide.sources.order_lines import field_profile, parse_orders
from tests.rows import day, make_df, values

ALL_NULL_RECORD = dict.fromkeys([*ORDER_COLUMNS, "corrupt_line"])

WELL_FORMED_LINES = {
    "{}": {},
    ' {"order_id": 5} ': {"order_id": "5"},
    '{"order_id": " 05"}': {"order_id": " 05"},
    '{"order_id": 123456789012345678901234567890}': {
        "order_id": "123456789012345678901234567890"
    },
    '{"quantity": -2147483648, "unit_price": 3}': {
        "quantity": -(2**31),
        "unit_price": 3.0,
    },
    '{"unit_price": 1.5e2}': {"unit_price": 150.0},
    '{"quantity": "many", "quantity": 2}': {"quantity": 2},
    '{"quantity": 2, "quantity": null}': {},
    '{"ORDER_ID": 1, "$status": "x", "end": "", "error": 1}': {},
    '{"extra": {"order_id": 1, "list": [{"status": 2}]}}': {},
    r'{"st\u0061tus": "$1 \"a\" \\"}': {"status": '$1 "a" \\'},
    '{"status": ""}': {"status": ""},
    '{"created_at": "2025-03-09T02:30:00"}': {"created_at": day(9, 2, 30)},
    '{"created_at": "2025-03-09T08:00+05:30"}': {"created_at": day(9, 2, 30)},
    '{"updated_at": "2025-03-01T23:00:00.000001-01:00"}': {
        "updated_at": datetime(2025, 3, 2, 0, 0, 0, 1)
    },
}

MALFORMED_LINES = [
    '{"order_id": 1',
    '{"order_id": 1} trailing',
    '{"order_id": 1}{"order_id": 2}',
    '{"order_id": 1},{"end":""}',
    '{"order_id": 1},{"end":""}]}',
    '[{"order_id": 1}]',
    "{'order_id': 1}",
    '{"order_id": 1,}',
    "null",
    '"text"',
    "\t",
    '{"order_id": 1.5}',
    '{"order_id": true}',
    '{"order_id": {"a": 1}}',
    '{"quantity": "2"}',
    '{"quantity": 2.0}',
    '{"quantity": 2147483648}',
    '{"quantity": 2, "quantity": "many"}',
    '{"unit_price": "9.99"}',
    '{"unit_price": NaN}',
    '{"status": 5}',
    '{"created_at": 1740823200}',
    '{"created_at": "now"}',
    '{"created_at": "2025-02-30T00:00:00Z"}',
]


def make_lines_df(spark, *texts):
    return make_df(spark, RAW_LINE, [(day(1), text) for text in texts])


def parse_and_collect(spark, *texts):
    parsed_df = parse_orders(make_lines_df(spark, *texts)).drop("batch_ts")
    return [row.asDict() for row in parsed_df.collect()]


@pytest.fixture(scope="module")
def outcomes(spark):
    texts = [*WELL_FORMED_LINES, *MALFORMED_LINES]
    return dict(zip(texts, parse_and_collect(spark, *texts), strict=True))


@pytest.mark.parametrize("line", WELL_FORMED_LINES)
def test_well_formed_line_is_parsed_into_fields(outcomes, line):
    assert outcomes[line] == ALL_NULL_RECORD | WELL_FORMED_LINES[line]


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_malformed_line_is_preserved_in_corrupt_line_column(outcomes, line):
    assert outcomes[line] == ALL_NULL_RECORD | {"corrupt_line": line}


def test_blank_lines_are_skipped(spark):
    assert parse_and_collect(spark, "", "   ") == []


def test_arbitrary_strings_round_trip(spark):
    rng = Random(1)
    alphabet = 'a $1\\"{}[],:\n\té \U0001f4e6'
    texts = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(60), 500_000]
    ]
    lines = [
        json.dumps({"status": text}, ensure_ascii=len(text) % 2 == 0) for text in texts
    ]
    assert [row["status"] for row in parse_and_collect(spark, *lines)] == texts


def test_profile_counts_types_and_missing_fields(spark):
    lines_df = make_lines_df(
        spark,
        '{"order_id": 1, "tags": [], "tags": {}}',
        '{"order_id": "1", "gift": false}',
        '{"order_id": null}',
        "{}",
        "[1]",
    )
    profile_df = field_profile(lines_df).filter(
        "field_name IN ('order_id', 'tags', 'gift', 'status')"
    )
    assert values(
        profile_df, "field_name", "json_type", "line_count", "is_expected"
    ) == [
        ("gift", "boolean", 1, False),
        ("order_id", "missing", 1, False),
        ("order_id", "null", 1, False),
        ("order_id", "number", 1, True),
        ("order_id", "string", 1, False),
        ("status", "missing", 4, False),
        ("tags", "object", 1, False),
    ]
