"""Logistic regression over named feature columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model, with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        margin = sum(
            (weight * col(name) for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))


def fit_logistic(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float,
    standardize: bool,
) -> LogisticModel:
    """Minimise the mean log loss plus `penalty` times the sum of squared coefficients. Both classes must be present.

    With `standardize`, the penalty applies to the coefficients of features scaled to unit variance.
    """
    training = examples.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=2 * penalty, standardization=standardize).fit(
        training
    )
    return LogisticModel(
        model.intercept,
        dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
    )
