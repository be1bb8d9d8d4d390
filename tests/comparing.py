"""Helpers for comparing Spark results with reference DuckDB SQL over the same tables."""

import math
from collections.abc import Iterable, Sequence
from importlib import import_module
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordertide.queries.catalog import QUERIES
from ordertide.sources.inputs import INPUT_SCHEMAS

# These queries have no unique correct result, or none expressible in SQL, and are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_active_customers",
    "approx_hot_keys",
    "approx_known_order_screen",
    "approx_order_value_quantiles",
    "cancellation_risk_model",
    "category_revenue_forecast",
    "customer_value_clusters",
    "fulfillment_days_model",
    "status_outcome_odds",
    "stream_bounded_lateness",
}
EXPECTED_SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper())
    for name, query in QUERIES.items()
    if name not in QUERIES_WITHOUT_SQL
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def run_sql(
    data_dir: Path | str, statement: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``statement`` in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type))
            for duckdb_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(
    actual_df: DataFrame, data_dir: Path | str, statement: str
) -> None:
    """Assert that column names, order, types and rows match the SQL result, ignoring row order."""
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within a small floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
