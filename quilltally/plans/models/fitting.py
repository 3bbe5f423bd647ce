"""Shared training helpers for the supervised models."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from quilltally.operators.frames import union_all


def add_smoothing_examples(examples: DataFrame, *labels: str) -> DataFrame:
    """Add one example with null features per label, as in add-one smoothing.

    The effect on a realistic training set is negligible, but it keeps the model well defined when
    the training set is empty or has only one class.
    """
    priors = examples.sparkSession.sql(
        f"SELECT explode(array({', '.join(labels)})) AS label"
    )
    return union_all(examples, priors)


def build_risk_estimator() -> GeneralizedLinearRegression:
    """Build a lightly regularised logistic regression that predicts the probability ``risk``.

    With this few features, reweighted least squares needs far fewer passes than gradient descent.
    """
    return GeneralizedLinearRegression(
        family="binomial", predictionCol="risk", regParam=0.01, maxIter=10, tol=1e-3
    )
