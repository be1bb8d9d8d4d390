"""Means, ratios and percentages computed without intermediate rounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def mean(column: str | Column) -> Column:
    """Return the unrounded mean of non-null values; ``avg`` limits the scale of a decimal mean."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide integers or decimals and round half away from zero; null for a zero denominator.

    Integer division truncates the quotient to half units of the last decimal place, which is enough
    to round exactly. A floating-point or already rounded quotient can round ties incorrectly.
    """
    scale = 10**places
    half_units = F.call_function(
        "div", numerator * (2 * scale), F.nullifzero(denominator)
    )
    away_from_zero = half_units + F.signum(half_units).cast("long")
    return F.call_function("div", away_from_zero, F.lit(2)) / scale


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(part * 100, total)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type that dashboards expect."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )
