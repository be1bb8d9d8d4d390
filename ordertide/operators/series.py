"""Daily time series. Each series has one row per day, so the date range bounds the window size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    daily_df: DataFrame, date_col: str, *keys: str, through: Column | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing date after the start of each series.

    All columns except ``date_col`` and ``keys`` are measures, and their nulls also become zero. A
    series ends on ``through`` if given, otherwise on its last date. ``through`` must not precede
    that date.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gap_end = F.coalesce(
        F.date_sub(next_date, 1), F.col(date_col) if through is None else through
    )
    is_original_date = F.col("each_day") == F.col(date_col)
    measure_cols = [
        name for name in daily_df.columns if name != date_col and name not in keys
    ]
    return (
        daily_df.withColumn("gap_end", gap_end)
        .withColumn("each_day", F.explode(F.sequence(date_col, "gap_end")))
        .select(
            *keys,
            F.col("each_day").alias(date_col),
            *(
                F.zeroifnull(F.when(is_original_date, F.col(name))).alias(name)
                for name in measure_cols
            ),
        )
    )
