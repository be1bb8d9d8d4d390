"""Tests for the order rule, rounding and datetime column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from ordertide.functions import orders, times
from ordertide.functions.numbers import mean, rounded_ratio
from tests.rows import make_change_feed, day, make_df, order, values

# In New York, the first time is nonexistent (DST gap) and the second is ambiguous (DST overlap).
DST_TRANSITIONS = [
    datetime(2025, 3, 9, 2, 30, 15, 1),
    datetime(2025, 11, 2, 1, 30, 15, 1),
]


@pytest.mark.parametrize(
    ("stored", "normal", "is_valid"),
    [
        ("  PENDING ", "pending", True),
        ("Canceled", "cancelled", True),
        (" Done ", "completed", False),
        ("complete", "completed", False),
        ("\tshipped", "\tshipped", False),
        ("shipped\N{NO-BREAK SPACE}", "shipped\N{NO-BREAK SPACE}", False),
        ("SHİPPED", "shi\N{COMBINING DOT ABOVE}pped", False),
        ("", "", False),
        (None, None, None),
    ],
)
def test_status_is_normalized_before_validation(spark, stored, normal, is_valid):
    df = make_change_feed(spark, order(1, status=stored))
    assert df.select(orders.normalized_status(), orders.has_valid_status()).first() == (
        normal,
        is_valid,
    )


def test_each_row_is_valid_or_has_first_matching_rejection_reason(spark):
    cases = list(
        product([1, None], [1, 0, None], [0, -1, None], ["shipped", "done", None])
    )
    rows = [
        order(order_id, quantity=quantity, unit_price=price, status=status)
        for order_id, quantity, price, status in cases
    ]
    validated_df = make_change_feed(spark, *rows).select(
        orders.rejection_reason(), orders.null_as_false(orders.is_valid())
    )

    def expected_reason(order_id, quantity, price, status):
        if order_id is None:
            return "missing_order_id"
        if (quantity, price) != (1, 0):
            return "invalid_quantity_or_price"
        return None if status == "shipped" else "invalid_status"

    assert validated_df.collect() == [
        (expected_reason(*case), expected_reason(*case) is None) for case in cases
    ]


def test_category_ranges_are_inclusive(spark):
    expected = {0: "Other", 1: "Electronics", 50: "Electronics", 51: "Clothing"}
    expected |= {101: "Home & Garden", 200: "Sports", 201: "Other", None: "Other"}
    df = make_change_feed(
        spark, *(order(1, product_id=product_id) for product_id in expected)
    )
    assert (
        dict(df.select("product_id", orders.product_category()).collect()) == expected
    )


def test_fulfillment_days_counts_calendar_days(spark):
    overnight = {"created_at": day(1, 23, 59), "updated_at": day(2, 0, 1)}
    df = make_change_feed(
        spark,
        order(1, status="shipped", **overnight),
        order(2, status="processing", **overnight),
        order(3, status="delivered", created_at=day(5), updated_at=day(3)),
    )
    assert df.select(orders.fulfillment_days()).collect() == [(1,), (None,), (-2,)]


def test_maximum_amount_is_exact(spark):
    quantity = 2**31 - 1
    price = Decimal("99999999.99")
    df = make_change_feed(spark, order(1, quantity=quantity, unit_price=price))
    assert values(df.select(orders.amount().alias("amount"))) == [quantity * price]


def test_ratios_round_ties_away_from_zero(spark):
    numerators = [
        Decimal(text)
        for text in ("2.01", "-2.01", "0.01", "1.00", "0.00", "99999999.99")
    ]
    pairs = list(product(numerators, [2, -2, 3, 8, 200, 201]))
    df = make_df(
        spark, "top decimal(10,2), bottom long", [*pairs, (numerators[0], 0), (None, 1)]
    )
    rounded = df.select(rounded_ratio(F.col("top"), F.col("bottom"))).collect()
    expected = [
        (numerator / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for numerator, denominator in pairs
    ]
    assert [value for (value,) in rounded] == [*map(float, expected), None, None]


def test_mean_of_decimals_preserves_precision(spark):
    df = make_df(spark, "price decimal(10,2)", [(0,), (0,), (1,), (None,)])
    assert df.agg(mean("price")).first()[0] == 1 / 3
    assert df.limit(0).agg(mean("price")).first()[0] is None


@pytest.mark.parametrize(
    "moment", [*DST_TRANSITIONS, datetime(1969, 12, 31, 23, 30, 15, 1)]
)
def test_timestamp_functions_ignore_session_time_zone(spark, moment):
    timestamp_col = F.col("at")
    midnight = moment.replace(hour=0, minute=0)
    df = make_df(spark, "at timestamp_ntz", [(moment,)]).select(
        times.truncate_to_hour("at"),
        times.format_compact_timestamp("at"),
        times.from_instant(times.to_instant(timestamp_col)),
        times.hours_between(times.utc_literal(midnight), timestamp_col),
    )
    assert df.first() == (
        moment.replace(minute=0, second=0, microsecond=0),
        moment.strftime("%Y%m%dT%H%M%SZ"),
        moment,
        moment.hour + 0.5,
    )


def test_timestamp_string_without_offset_is_parsed_as_utc():
    assert times.as_utc("2025-04-15T02:00:00+02:00") == times.as_utc(
        "2025-04-15 00:00:00"
    )


def test_is_weekend_matches_saturday_and_sunday(spark):
    week_df = make_df(
        spark,
        "day date",
        [(date(2025, 3, day_of_month),) for day_of_month in range(3, 10)],
    )
    weekend_df = week_df.filter(times.is_weekend(F.col("day")))
    assert [f"{weekend_date:%a}" for weekend_date in values(weekend_df)] == [
        "Sat",
        "Sun",
    ]
