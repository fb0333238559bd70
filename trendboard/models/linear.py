"""Linear and logistic fits that come back as column expressions, so that scoring stays in generated code.

Both solvers aggregate a matrix of features by features, so they take a few passes however many rows there are.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keeps a fit defined however few the examples are.
RIDGE = 1e-4

log = logging.getLogger(__name__)


def fit_linear(examples: DataFrame, features: Sequence[str], label: Column) -> Column:
    """The least-squares estimate of ``label`` from the feature columns, or 0 if there is no example."""
    if examples.isEmpty():
        log.warning("no examples to fit; estimating 0")
        return F.lit(0.0)
    return _linear_predictor(examples, features, label, "gaussian")


def fit_logistic(examples: DataFrame, features: Sequence[str], label: Column) -> Column:
    """The estimated chance that ``label`` is true; its smoothed share if either outcome never occurs."""
    n_true, n_false = examples.agg(F.count_if(label), F.count_if(~label)).first()
    if not (n_true and n_false):
        log.warning(
            "%d true and %d false examples leave nothing to fit; estimating their share",
            n_true,
            n_false,
        )
        return F.lit((n_true + 1) / (n_true + n_false + 2))
    return 1 / (1 + F.exp(-_linear_predictor(examples, features, label, "binomial")))


def _linear_predictor(
    examples: DataFrame, features: Sequence[str], label: Column, family: str
) -> Column:
    vector = array_to_vector(F.array(*features))
    training = examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    model = GeneralizedLinearRegression(family=family, regParam=RIDGE, tol=1e-3).fit(
        training
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
