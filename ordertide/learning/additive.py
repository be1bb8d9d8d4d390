"""Additive models: an intercept, one effect per factor level, and one slope per numeric measure.

Factors have bounded cardinality and measures are quantized, so orders are pre-aggregated into a
bounded number of weighted rows, regardless of order volume. Spark ML trains on those rows only.
The fitted model has a few hundred coefficients and is scored with a native column expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.session import materialize

# Ridge penalty as a pseudo-count: a level needs about this many rows to get a meaningful effect.
_PRIOR_ROWS = 5.0


@dataclass(frozen=True)
class Features:
    """Named, non-null feature expressions; ``factors`` are small, zero-based category indices."""

    factors: Mapping[str, Column]
    measures: Mapping[str, Column]


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted model coefficients. All are zero if the training set is empty."""

    intercept: float = 0.0
    effects: Mapping[str, list[float]] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)

    def predictor(self, features: Features) -> Column:
        """Return the linear predictor; factor levels unseen in training contribute zero."""
        total = F.lit(self.intercept)
        for name, effects in self.effects.items():
            effect_lookup = F.expr(
                f"array({', '.join(f'{effect!r}D' for effect in effects)})"
            )
            total += F.zeroifnull(
                F.get(effect_lookup, features.factors[name].cast("int"))
            )
        for name, slope in self.slopes.items():
            total += slope * features.measures[name]
        return total


def fit_log_odds(df: DataFrame, features: Features, label: Column) -> AdditiveModel:
    """Fit the log-odds of a boolean ``label`` by logistic regression."""
    train_df = df.groupBy(
        *_feature_columns(features), label.cast("double").alias("label")
    ).count()
    return _fit(LogisticRegression(maxIter=20, tol=1e-4), train_df, features)


def fit_mean(df: DataFrame, features: Features, label: Column) -> AdditiveModel:
    """Fit the mean of ``label`` by least squares."""
    train_df = df.groupBy(*_feature_columns(features)).agg(
        F.avg(label).alias("label"), F.count("*").alias("count")
    )
    return _fit(LinearRegression(solver="normal"), train_df, features)


def _feature_columns(features: Features) -> list[Column]:
    return [
        expr.alias(name)
        for name, expr in {**features.factors, **features.measures}.items()
    ]


def _fit(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    features: Features,
) -> AdditiveModel:
    train_df = materialize(train_df)
    row_count = train_df.agg(F.sum("count")).first()[0]
    if not row_count:
        return AdditiveModel()
    ohe_cols = [f"{name}_levels" for name in features.factors]
    encoder = OneHotEncoder(
        inputCols=list(features.factors), outputCols=ohe_cols, dropLast=False
    )
    encoder_model = encoder.fit(train_df)
    assembler = VectorAssembler(
        inputCols=[*ohe_cols, *features.measures], outputCol="features"
    )
    estimator.setParams(
        weightCol="count", regParam=_PRIOR_ROWS / row_count, standardization=False
    )
    model = estimator.fit(assembler.transform(encoder_model.transform(train_df)))

    coefficients = iter(model.coefficients.toArray().tolist())
    cardinalities = zip(features.factors, encoder_model.categorySizes)
    effects = {name: list(islice(coefficients, count)) for name, count in cardinalities}
    return AdditiveModel(
        model.intercept, effects, dict(zip(features.measures, coefficients))
    )
