"""Fit linear models with MLlib and apply them as plain column expressions."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit, rint

from tillroll.sources.scratch import staged

logger = logging.getLogger(__name__)

# Floating-point sums vary in their last bits depending on partitioning. Rounding the fitted
# parameters keeps that noise out of the predictions.
STABLE_DIGITS = 6

_L2_PENALTY = 0.002


class Evaluated(NamedTuple):
    """A model's predictions, with model and baseline metrics on held-out data."""

    predictions: DataFrame
    metrics: dict[str, float | None]

    def logged(self, model_name: str) -> "Evaluated":
        """Log the metrics and return ``self``."""
        logger.info("%s: %s", model_name, self.metrics)
        return self


def round_stable(value: Column) -> Column:
    """Round to :data:`STABLE_DIGITS` decimals, avoiding the decimal arithmetic of ``round``."""
    return rint(value * 10**STABLE_DIGITS) / 10**STABLE_DIGITS


def _assemble_training_data(
    df: DataFrame, label: Column, features: Mapping[str, Column]
) -> DataFrame:
    vector = array_to_vector(
        array(*[value.cast("double") for value in features.values()])
    )
    return df.select(label.cast("double").alias("label"), vector.alias("features"))


def _linear_predictor(model, features: Mapping[str, Column]) -> Column:
    weights = dict(
        zip(features, model.coefficients.toArray().round(STABLE_DIGITS).tolist())
    )
    logger.info("fitted weights: %s", weights)
    terms = (features[name].cast("double") * weight for name, weight in weights.items())
    return sum(terms, lit(round(model.intercept, STABLE_DIGITS)))


def fit_logistic_regression(
    df: DataFrame, label: Column, features: Mapping[str, Column]
) -> Column:
    """Fit logistic regression on a boolean label and return the probability as an expression.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    with staged(
        df.sparkSession, _assemble_training_data(df, label, features)
    ) as train_df:
        row_count, positive_count = train_df.agg(
            count("*"), count_if(col("label") > 0)
        ).first()
        if positive_count in (0, row_count):
            return lit((positive_count + 1) / (row_count + 2))
        model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4).fit(train_df)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def fit_ridge_regression(
    df: DataFrame, label: Column, features: Mapping[str, Column], fallback: Column
) -> Column:
    """Fit ridge regression and return the prediction, or ``fallback`` if the label never varies."""
    with staged(
        df.sparkSession, _assemble_training_data(df, label, features)
    ) as train_df:
        if not train_df.agg(F.max("label") > F.min("label")).first()[0]:
            return fallback
        model = LinearRegression(regParam=_L2_PENALTY, solver="normal").fit(train_df)
    return _linear_predictor(model, features)
