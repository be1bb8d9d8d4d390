"""Order status history and transitions, reconstructed from the change feed.

Results depend only on the versions in the feed, not on when or how often they were delivered.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.orders import NEXT_STATUSES, OPEN_STATUSES, amount
from ordertide.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    seconds_between,
    utc_literal,
)
from ordertide.operators.ranking import exact_medians
from ordertide.operators.series import fill_missing_days
from ordertide.operators.versions import AddAdjacentVersions, transform_versions
from ordertide.session import materialize

_AMENDABLE_COLUMNS = ("customer_id", "product_id", "quantity", "unit_price")


def build_status_history(changes_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per continuous period an order spent in a status."""

    def build_periods(
        versions_df: DataFrame, add_adjacent: AddAdjacentVersions
    ) -> DataFrame:
        period_starts_df = _get_status_period_starts(versions_df, add_adjacent)
        version_count = F.col("versions_left") - F.zeroifnull("following.versions_left")
        return add_adjacent(period_starts_df, "updated_at", "versions_left").select(
            "order_id",
            (F.col("rows_before") + 1).cast("int").alias("spell_no"),
            "status",
            F.col("updated_at").alias("valid_from"),
            F.col("following.updated_at").alias("valid_to"),
            F.isnull("following").alias("is_current"),
            version_count.alias("version_count"),
        )

    return transform_versions(changes_df, build_periods)


def get_status_transitions(changes_df: DataFrame) -> DataFrame:
    """Return the versions whose status differs from that of the order's previous version."""

    def filter_transitions(
        versions_df: DataFrame, add_adjacent: AddAdjacentVersions
    ) -> DataFrame:
        return (
            add_adjacent(versions_df, "status", "updated_at")
            .filter(F.col("status") != F.col("previous.status"))
            .select(
                "order_id",
                "product_id",
                "updated_at",
                "status",
                F.col("previous.status").alias("prev_status"),
                F.col("previous.updated_at").alias("prev_updated_at"),
            )
        )

    return transform_versions(changes_df, filter_transitions)


def find_invalid_transitions(changes_df: DataFrame) -> DataFrame:
    """Find status transitions that the order lifecycle does not allow.

    A ``skipped_step`` is reachable through multiple allowed transitions and usually means that
    polling missed a version. Any other violation is ``illegal``.
    """

    def is_transition_in(targets: dict[str, tuple[str, ...]]) -> Column:
        transition_keys = [
            f"{origin}>{target}" for origin in targets for target in targets[origin]
        ]
        return F.concat_ws(">", "prev_status", "status").isin(transition_keys)

    reachable = {status: _get_reachable_statuses(status) for status in OPEN_STATUSES}
    return (
        get_status_transitions(changes_df)
        .filter(~is_transition_in(NEXT_STATUSES))
        .withColumn(
            "violation",
            F.when(is_transition_in(reachable), "skipped_step").otherwise("illegal"),
        )
        .drop("product_id")
    )


def compute_transition_durations(changes_df: DataFrame) -> DataFrame:
    """Compute the frequency and the mean and median wait time of each status transition."""

    def compute_durations(
        versions_df: DataFrame, add_adjacent: AddAdjacentVersions
    ) -> DataFrame:
        return (
            add_adjacent(
                _get_status_period_starts(versions_df, add_adjacent),
                "status",
                "updated_at",
            )
            .filter(F.isnotnull("previous"))
            .select(
                F.col("previous.status").alias("from_status"),
                F.col("status").alias("to_status"),
                seconds_between(
                    F.col("previous.updated_at"), F.col("updated_at")
                ).alias("wait"),
            )
        )

    group_keys = ("from_status", "to_status")
    count = F.col("size")
    return exact_medians(
        transform_versions(changes_df, compute_durations),
        group_keys,
        "wait",
        band_width=10,
    ).select(
        *group_keys,
        count.alias("change_count"),
        (count / F.sum(count).over(Window.partitionBy("from_status"))).alias(
            "share_of_exits"
        ),
        (F.col("total").cast("double") / count / SECONDS_PER_HOUR).alias(
            "avg_wait_hours"
        ),
        (F.col("median").cast("double") / SECONDS_PER_HOUR).alias("median_wait_hours"),
    )


def find_overdue_orders(
    changes_df: DataFrame, median_multiplier: int = 3, as_of: datetime | None = None
) -> DataFrame:
    """Find open orders whose time in status exceeds ``median_multiplier`` times the status median.

    Time in status is measured up to ``as_of``, which defaults to the latest batch timestamp because
    order timestamps may be unreliable. Medians use completed periods only, so a status that no
    order has left yet has no overdue orders.
    """
    history_df = materialize(
        build_status_history(changes_df).drop("spell_no", "is_current", "version_count")
    )
    open_status_df = history_df.filter(F.col("status").isin(*OPEN_STATUSES))
    as_of_ts = (
        utc_literal(as_of) if as_of else changes_df.agg(F.max("batch_ts")).scalar()
    )
    duration = F.col("length")
    median = F.col("median")
    durations_df = open_status_df.withColumn(
        "length", seconds_between(F.col("valid_from"), F.col("valid_to"))
    )
    status_medians_df = exact_medians(durations_df, ["status"], "length", band_width=10)
    return (
        open_status_df.filter(F.isnull("valid_to"))
        .withColumn("length", seconds_between(F.col("valid_from"), as_of_ts))
        .join(F.broadcast(status_medians_df), "status")
        .filter(duration > median * median_multiplier)
        .select(
            "order_id",
            "status",
            F.col("valid_from").alias("waiting_since"),
            (duration.cast("double") / SECONDS_PER_HOUR).alias("hours_waiting"),
            (median.cast("double") / SECONDS_PER_HOUR).alias("median_hours"),
        )
    )


def build_amendment_log(changes_df: DataFrame) -> DataFrame:
    """Build a column-level change log of each order's customer, product, quantity and price.

    ``status_before`` is the status before the amendment, which helps identify edits after shipping.
    """

    def build_column_diff(column_name: str) -> Column:
        old_value = F.col(f"previous.{column_name}")
        new_value = F.col(column_name)
        return F.struct(
            F.lit(column_name).alias("column_name"),
            old_value.cast("string").alias("old_value"),
            new_value.cast("string").alias("new_value"),
        )

    def extract_amendments(
        versions_df: DataFrame, add_adjacent: AddAdjacentVersions
    ) -> DataFrame:
        return (
            add_adjacent(versions_df, *_AMENDABLE_COLUMNS, "status")
            .filter(
                F.col("previous").dropFields("status") != F.struct(*_AMENDABLE_COLUMNS)
            )
            .select(
                "order_id",
                "updated_at",
                F.col("previous.status").alias("status_before"),
                F.inline(F.array(*map(build_column_diff, _AMENDABLE_COLUMNS))),
            )
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        )

    return transform_versions(changes_df, extract_amendments)


def compute_daily_backlog(changes_df: DataFrame) -> DataFrame:
    """Compute the end-of-day count and value of orders in each open status.

    Each version adds its order to its own status and subtracts it from the previous one. The
    backlog is the running total of these deltas, which avoids exploding orders by open day.
    """

    def add_previous_values(
        versions_df: DataFrame, add_adjacent: AddAdjacentVersions
    ) -> DataFrame:
        adjacent_df = add_adjacent(
            versions_df.withColumn("amount", amount()), "status", "amount"
        )
        return adjacent_df.select("updated_at", "status", "amount", "previous")

    def sum_deltas(
        status: str, increment: Column | int, decrement: Column | int
    ) -> Column:
        inflow = F.when(F.col("status") == status, increment).otherwise(0)
        return F.sum(
            inflow - F.when(F.col("previous.status") == status, decrement).otherwise(0)
        )

    amounts = F.col("amount"), F.col("previous.amount")
    daily_deltas_df = (
        transform_versions(changes_df, add_previous_values)
        .groupBy(day_of("updated_at").alias("backlog_date"))
        .agg(
            *(
                sum_deltas(status, 1, 1).alias(f"{status}_orders")
                for status in OPEN_STATUSES
            ),
            *(
                sum_deltas(status, *amounts).alias(f"{status}_amount")
                for status in OPEN_STATUSES
            ),
        )
    )
    cumulative_window = Window.orderBy("backlog_date")
    running_totals = [
        F.struct(
            F.lit(status).alias("status"),
            F.sum(f"{status}_orders").over(cumulative_window).alias("open_orders"),
            F.sum(f"{status}_amount").over(cumulative_window).alias("open_amount"),
        )
        for status in OPEN_STATUSES
    ]
    backlog_df = fill_missing_days(daily_deltas_df, "backlog_date").withColumn(
        "totals", F.array(*running_totals)
    )
    return backlog_df.select("backlog_date", F.inline("totals"))


def _get_status_period_starts(
    versions_df: DataFrame, add_adjacent: AddAdjacentVersions
) -> DataFrame:
    """Return each status period's first version and the order's version count from it onward."""
    return (
        add_adjacent(versions_df, "status")
        .filter(~F.col("status").eqNullSafe(F.col("previous.status")))
        .withColumn("versions_left", F.col("rows_after") + 1)
        .select("order_id", "updated_at", "status", "versions_left")
    )


def _get_reachable_statuses(status: str) -> tuple[str, ...]:
    successors = NEXT_STATUSES.get(status, ())
    return (
        *successors,
        *(
            target
            for successor in successors
            for target in _get_reachable_statuses(successor)
        ),
    )
