"""Declarative data quality checks. Null values fail only the ``not_null`` check."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.times import hours_between, utc_literal

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

# Absolute tolerance for stored amounts, and freshness thresholds for the latest change.
AMOUNT_TOLERANCE = 0.01
WARN_AFTER_HOURS = 25
ERROR_AFTER_HOURS = 49

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. A row fails when the SQL predicate ``fails`` is true."""

    column: str
    name: str
    fails: str


@dataclass(frozen=True)
class TableCheck:
    """A table-level check that sums the ``failures`` column of ``offenders(df, models)``."""

    column: str
    name: str
    offenders: Callable[[DataFrame, Models], DataFrame]


Check = RowCheck | TableCheck


def not_null(*columns: str) -> list[RowCheck]:
    """Build a not-null check for each column."""
    return [RowCheck(column, "not_null", f"{column} IS NULL") for column in columns]


def accepted_values(column: str, values: Sequence[str]) -> RowCheck:
    """Build a check that the column contains only the given values."""
    return RowCheck(
        column, "accepted_values", f"{column} NOT IN ({_to_sql_literals(*values)})"
    )


def amount_matches(column: str) -> RowCheck:
    """Build a check that the column is within a cent of quantity * unit price. NaN and infinity fail."""
    abs_error = f"abs(double({column}) - double(quantity * unit_price))"
    return RowCheck(column, "amount_matches", f"{abs_error} > {AMOUNT_TOLERANCE}")


def unique(column: str) -> TableCheck:
    """Build a uniqueness check. Each duplicated value counts as one failure."""

    def find_violations(df: DataFrame, _: Models) -> DataFrame:
        return find_duplicate_values(df, column).withColumn("failures", F.lit(1))

    return TableCheck(column, "unique", find_violations)


def relationship_check(column: str, parent: str) -> TableCheck:
    """Build a referential integrity check against the same column of the ``parent`` model.

    Each orphan row counts as one failure.
    """

    def find_violations(df: DataFrame, models: Models) -> DataFrame:
        return find_orphan_values(
            df, models[parent], column, F.count("*").alias("failures")
        )

    return TableCheck(column, "relationships", find_violations)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their count in ``n_records``."""
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )
    return counts.filter(F.col("n_records") > 1)


def find_orphan_values(
    child: DataFrame, parent: DataFrame, column: str, *aggregates: Column
) -> DataFrame:
    """Return the keys in ``child`` that are missing from ``parent``, with aggregates per key.

    Both sides are reduced to one row per key first, so a hot key cannot skew the join.
    """
    child_keys = child.filter(F.isnotnull(column)).groupBy(column).agg(*aggregates)
    return child_keys.join(parent.select(column).distinct(), column, "left_anti")


def find_row_failures(
    df: DataFrame, checks: Sequence[RowCheck], *context_columns: str
) -> DataFrame:
    """Return ``column_name``, ``bad_value`` and the context columns for each check a row fails."""
    stack_args = ", ".join(
        f"{_to_sql_literals(check.column)}, string({check.column}), {check.fails}"
        for check in checks
    )
    stack_expr = (
        f"stack({len(checks)}, {stack_args}) AS (column_name, bad_value, fails)"
    )
    return (
        df.filter(" OR ".join(f"({check.fails})" for check in checks))
        .selectExpr(stack_expr, *context_columns)
        .filter("fails")
        .drop("fails")
    )


def run_checks(models: Models, suite: Mapping[str, Sequence[Check]]) -> DataFrame:
    """Count the failures of every check in ``suite``, which maps model names to their checks.

    The result is a single query, so a failing check does not block the others. All row checks for
    a model share one scan.
    """
    results = []
    for model_name, checks in suite.items():
        df = models[model_name]
        row_checks = [check for check in checks if isinstance(check, RowCheck)]
        if row_checks:
            count_exprs = {check: f"count_if({check.fails})" for check in row_checks}
            results.append(_aggregate_failure_counts(df, model_name, count_exprs))
        results.extend(
            _aggregate_failure_counts(
                check.offenders(df, models), model_name, {check: "sum(failures)"}
            )
            for check in checks
            if isinstance(check, TableCheck)
        )
    outcome = F.when(F.col("failures") == 0, PASSED).otherwise(FAILED)
    return reduce(DataFrame.union, results).withColumn("outcome", outcome)


def freshness(df: DataFrame, column: str, checked_at: Sequence[datetime]) -> DataFrame:
    """Classify the age of the latest ``column`` value as pass, warn or error at each given time."""
    max_column = f"max_{column}"
    age_hours = F.col("age_hours")
    outcome = F.when(age_hours <= WARN_AFTER_HOURS, "pass").when(
        age_hours <= ERROR_AFTER_HOURS, "warn"
    )
    return (
        df.agg(F.max(column).alias(max_column))
        .select(
            F.explode(F.array(*map(utc_literal, checked_at))).alias("checked_at"),
            max_column,
        )
        .withColumn("age_hours", hours_between(F.col(max_column), F.col("checked_at")))
        .withColumn("outcome", outcome.otherwise("error"))
    )


def _aggregate_failure_counts(
    df: DataFrame, model_name: str, count_exprs: Mapping[Check, str]
) -> DataFrame:
    """Compute all failure counts in one pass and unpivot them to one row per check."""
    result_structs = ", ".join(
        f"struct({_to_sql_literals(model_name, check.column, check.name)}, coalesce({count_expr}, 0))"
        for check, count_expr in count_exprs.items()
    )
    totals = df.selectExpr(f"array({result_structs}) AS results")
    return totals.selectExpr(
        "inline(results) AS (model_name, column_name, check_name, failures)"
    )


def _to_sql_literals(*texts: str) -> str:
    escaped = (text.replace("\\", "\\\\").replace("'", "\\'") for text in texts)
    return ", ".join(f"'{text}'" for text in escaped)
