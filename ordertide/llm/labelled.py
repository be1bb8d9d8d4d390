"""Sample labelled examples for a classifier and calibrate its margins into probabilities."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.session import materialize


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` labelled ids.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id or a label other than 0 and 1 are
    ignored, and conflicting labels resolve to 1. Ids are sampled by hash, so the sample does not
    depend on the physical layout of either table, and no text is shuffled.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .filter(
            F.pmod(id_hash, valid_labels.agg(F.count_distinct("doc_id") + 1).scalar())
            < 2 * max_examples
        )
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    return documents.select("doc_id", "text").join(
        F.broadcast(materialize(sampled_labels)), "doc_id"
    )


def collect_examples(examples: DataFrame, value: Column) -> pa.Table:
    """Collect one ``label`` and non-null, fixed-size ``value`` per id, in deterministic order."""
    deduplicated = (
        examples.select("doc_id", "label", value.alias("value"))
        .groupBy(F.xxhash64("doc_id").alias("draw"), "label")
        .agg(F.max("value").alias("value"))
    )
    return deduplicated.toArrow().drop_null().sort_by("draw")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that cannot overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit the weights of a small logistic regression using Newton's method with step halving.

    A weak L2 penalty centred on ``prior`` keeps them finite when classes are separable or absent.
    """
    l2_penalty = 0.01

    def loss(weights: np.ndarray) -> float:
        signed_logits = (1 - 2 * labels) * (inputs @ weights)
        return (
            np.logaddexp(0, signed_logits).sum()
            + l2_penalty / 2 * np.square(weights - prior).sum()
        )

    weights = prior.astype(np.float64)
    for _ in range(40):
        probs = sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - labels) + l2_penalty * (weights - prior)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + l2_penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
