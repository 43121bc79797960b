"""Generalized linear models, fitted with MLlib and stored as one row per feature weight.

Iteratively reweighted least squares converges in a few passes over the training data, and scoring
with the stored weights is an ordinary column expression.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from tallyhouse.errors import MissingModel
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.schemas import Table
from tallyhouse.session import persisted
from tallyhouse.warehouse import Warehouse

BINOMIAL = "binomial"
POISSON = "poisson"
GAUSSIAN = "gaussian"

# Just enough L2 regularization to keep the weights finite under collinearity or perfect separation.
RIDGE_PENALTY = 1e-3
# Additional shrinkage equivalent to this many training examples, so its effect decreases with more data.
PRIOR_EXAMPLES = 1
# Floating-point sums depend on partitioning. Rounding to this many decimals keeps the weights reproducible.
WEIGHT_DECIMALS = 6

REGRESSIONS = Table(
    "models",
    "regressions",
    {
        "model": "string",
        "family": "string",
        "intercept": "double",
        "feature": "string",
        "weight": "double",
    },
    key=("model", "feature"),
    partition="model",
)


@dataclass(frozen=True)
class Regression:
    """A named generalized linear model with a distribution `family` and one weight per feature column."""

    name: str
    family: str
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        name: str,
        family: str,
        features: Collection[str],
        training_df: DataFrame,
        label: Column,
    ) -> Regression:
        """Fit a model on `training_df`. Empty input or constant labels produce an intercept-only model."""
        features = sorted(features)
        vector = array_to_vector(array(*features)).alias("features")
        with persisted(
            training_df.select(vector, label.cast("double").alias("label"))
        ) as df:
            count, label_sum, has_variance = df.selectExpr(
                "count(*)", "sum(label)", "min(label) < max(label)"
            ).first()
            if has_variance:
                model = GeneralizedLinearRegression(
                    family=family, regParam=RIDGE_PENALTY + PRIOR_EXAMPLES / count
                ).fit(df)
                coefficients = [model.intercept, *model.coefficients]
            else:
                coefficients = [
                    _fit_intercept_only(family, count, label_sum or 0.0),
                    *[0.0] * len(features),
                ]
        intercept, *weights = (
            round(float(value), WEIGHT_DECIMALS) for value in coefficients
        )
        return cls(name, family, intercept, dict(zip(features, weights, strict=True)))

    def prediction(self) -> Column:
        """Return a column expression that computes the expected label from the feature columns."""
        linear = sum(
            (col(name) * weight for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )
        if self.family == BINOMIAL:
            return 1 / (1 + exp(-linear))
        return exp(linear) if self.family == POISSON else linear

    def save(self, warehouse: Warehouse) -> None:
        records = [
            (self.name, self.family, self.intercept, *feature_weight)
            for feature_weight in self.weights.items()
        ]
        df = create_literal_df(warehouse.spark, REGRESSIONS.columns, records)
        warehouse.replace_partitions(REGRESSIONS, [self.name], df)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Regression:
        rows = warehouse.read(REGRESSIONS, [name]).collect()
        if not rows:
            raise MissingModel(name)
        return cls(
            name,
            rows[0].family,
            rows[0].intercept,
            {row.feature: row.weight for row in rows},
        )


def _fit_intercept_only(family: str, count: int, label_sum: float) -> float:
    """Return the intercept for the mean label. A pseudocount of 0.5 keeps it finite where the solver would diverge."""
    if family == BINOMIAL:
        return math.log((label_sum + 0.5) / (count - label_sum + 0.5))
    return (
        math.log((label_sum + 0.5) / (count + 1))
        if family == POISSON
        else label_sum / max(count, 1)
    )
