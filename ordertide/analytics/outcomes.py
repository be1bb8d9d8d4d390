"""Outcome probabilities for open orders, estimated with one Markov chain per product.

Each product's transition counts are stored in one row, with a column per transition. The chain is
solved exactly with column expressions by eliminating open statuses one at a time and redistributing
their incoming transitions over their outgoing ones (state reduction; Grassmann, Taksar and Heyman,
1985). The method is subtraction-free, so an unreachable outcome has a probability of exactly 0.
Cycles with no exit are absorbed into the ``stuck`` state instead of making the system singular.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.analytics.lifecycle import get_status_transitions
from ordertide.functions.orders import CLOSED_STATUSES, OPEN_STATUSES

_STUCK = "stuck"
_STATES = (*OPEN_STATUSES, *CLOSED_STATUSES, _STUCK)


def compute_outcome_probabilities(changes_df: DataFrame) -> DataFrame:
    """Compute P(delivered) and P(cancelled) per product and open status with an observed exit."""
    chain_df = _count_transitions(
        get_status_transitions(changes_df).filter(F.isnotnull("product_id"))
    )
    for index, status in enumerate(OPEN_STATUSES):
        chain_df = _eliminate_state(chain_df, status, remaining=_STATES[index + 1 :])
    probabilities = F.array_compact(
        F.array(*map(_outcome_probabilities_from, OPEN_STATUSES))
    )
    return chain_df.select("product_id", F.inline(probabilities))


def _transition_column_name(origin: str, target: str) -> str:
    return f"{origin}_to_{target}"


def _count_transitions(transitions_df: DataFrame) -> DataFrame:
    agg_exprs = []
    for origin in OPEN_STATUSES:
        is_from_origin = F.col("prev_status") == origin
        agg_exprs.append(F.bool_or(is_from_origin).alias(f"leaves_{origin}"))
        agg_exprs.extend(
            F.count_if(is_from_origin & (F.col("status") == target)).alias(
                _transition_column_name(origin, target)
            )
            for target in _STATES
        )
    return transitions_df.groupBy("product_id").agg(*agg_exprs)


def _eliminate_state(
    chain_df: DataFrame, state: str, remaining: Sequence[str]
) -> DataFrame:
    """Normalize the outgoing weights of ``state`` and redistribute its incoming weights by them."""
    outgoing_total = reduce(
        add, (F.col(_transition_column_name(state, target)) for target in remaining)
    )
    outgoing_probabilities = {
        _transition_column_name(state, target): F.coalesce(
            F.try_divide(_transition_column_name(state, target), outgoing_total),
            F.lit(float(target == _STUCK)),
        )
        for target in remaining
    }
    redistributed_weights = {
        _transition_column_name(origin, target): F.col(
            _transition_column_name(origin, target)
        )
        + F.col(_transition_column_name(origin, state))
        * F.col(_transition_column_name(state, target))
        for origin in OPEN_STATUSES
        for target in remaining
        if origin != state
    }
    return chain_df.withColumns(outgoing_probabilities).withColumns(
        redistributed_weights
    )


def _outcome_probabilities_from(origin: str) -> Column:
    probabilities = (
        F.col(_transition_column_name(origin, outcome)).alias(f"p_{outcome}")
        for outcome in CLOSED_STATUSES
    )
    return F.when(
        F.col(f"leaves_{origin}"),
        F.struct(F.lit(origin).alias("status"), *probabilities),
    )
