"""Percent-of-total calculations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.numbers import rounded_percent
from ordertide.session import materialize


def with_percent_of_total(
    groups_df: DataFrame, measure_col: str, output_col: str
) -> DataFrame:
    """Add each group's ``measure_col`` as a percentage of the sum over all groups.

    Free-text keys can have high cardinality, and an unpartitioned window would move all groups to
    one task. The groups are materialized and summed in a scalar subquery instead.
    """
    materialized_df = materialize(groups_df)
    grand_total = materialized_df.agg(F.sum(measure_col)).scalar()
    return materialized_df.withColumn(
        output_col, rounded_percent(F.col(measure_col), grand_total)
    )
