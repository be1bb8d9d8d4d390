"""Tests that approximate queries match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ordertide.queries import common_sql, estimates
from tests.comparing import run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1" if request.param == "sample" else awkward_dir)


def query_grouped_values(data_dir, statement):
    groups = defaultdict(list)
    for key, value in run_sql(data_dir, statement)[1]:
        if key is not None and value is not None:
            groups[key].append(value)
    return groups


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    customers_by_date = query_grouped_values(
        data_dir, "SELECT created_at::DATE, customer_id FROM order_changes"
    )
    results = estimates.approx_active_customers(spark, data_dir).collect()
    assert sorted(row.order_date for row in results) == sorted(customers_by_date)
    for order_date, *counts in results:
        for estimate, window_days in zip(counts, (1, 30)):
            exact = len(
                set().union(
                    *(
                        customers_by_date[d]
                        for d in customers_by_date
                        if 0 <= (order_date - d).days < window_days
                    )
                )
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, data_dir):
    amounts = query_grouped_values(
        data_dir,
        f"""WITH {common_sql.VALID_SOURCE}
        SELECT {common_sql.CATEGORY}, {common_sql.AMOUNT} FROM valid
        WHERE status <> 'cancelled' ORDER BY 2""",
    )
    results = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(
        (c, p) for c in amounts for p in (50, 90, 99)
    )
    for category, percentile, count, value in results:
        assert count == len(amounts[category])
        assert (
            bisect_left(amounts[category], value, key=float) / count * 100
            <= percentile + 0.5
        )
        assert (
            bisect_right(amounts[category], value, key=float) / count * 100
            >= percentile - 0.5
        )


@pytest.mark.parametrize("column", ["customer_id", "product_id"])
def test_hot_keys_include_all_heavy_hitters_and_exclude_infrequent_keys(
    spark, data_dir, column
):
    counts = Counter(
        query_grouped_values(data_dir, f"SELECT 'all', {column} FROM order_changes")[
            "all"
        ]
    )
    total = counts.total()
    results = (
        estimates.approx_hot_keys(spark, data_dir)
        .filter(f"key_name = '{column}'")
        .collect()
    )
    assert {key for key in counts if counts[key] >= total / 100} <= {
        row.key_value for row in results
    }
    for _, key, estimate, total_rows in results:
        assert total_rows == total and counts[key] >= total / 200
        assert abs(estimate - counts[key]) <= math.ceil(total / 1000)


def test_known_order_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    ids_by_membership = query_grouped_values(
        data_dir,
        """SELECT DISTINCT order_id IN (SELECT order_id FROM warehouse_orders), order_id
        FROM order_changes""",
    )
    results = estimates.approx_known_order_screen(spark, data_dir).collect()
    assert sorted(row.order_id for row in results) == sorted(
        ids_by_membership[True] + ids_by_membership[False]
    )
    positive_ids = {row.order_id for row in results if row.maybe_known}
    assert positive_ids >= set(ids_by_membership[True])
    assert (
        len(positive_ids & set(ids_by_membership[False]))
        <= len(ids_by_membership[False]) / 100 + 5
    )
