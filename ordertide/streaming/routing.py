"""Stateless streaming jobs that route rows to tables based on their validation result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.orders import normalized_status
from ordertide.operators.curation import rejected_rows, with_rejection_reason
from ordertide.sources.order_lines import parse_orders
from ordertide.streaming.job import StreamJob


def route_lines(job: StreamJob, lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse a stream of JSON lines into the accepted and quarantine tables, and return both.

    The tables are two partitions of one sink, so each file is read once and both commit atomically.
    """
    is_accepted = F.isnull("rejection_reason")
    routed_df = with_rejection_reason(parse_orders(lines_df)).withColumns(
        {
            "status": F.when(is_accepted, normalized_status()).otherwise(
                F.col("status")
            ),
            "table": F.when(is_accepted, "accepted").otherwise("quarantine"),
        }
    )
    output_df = job.append(routed_df, "table")
    accepted_df, quarantine_df = (
        output_df.filter(F.col("table") == name).drop("table")
        for name in ("accepted", "quarantine")
    )
    return accepted_df.drop("rejection_reason", "corrupt_line"), quarantine_df


def collect_rejects(job: StreamJob, changes: DataFrame) -> DataFrame:
    """Append invalid change rows to the output table, unchanged and with their rejection reason."""
    return job.append(rejected_rows(changes))
