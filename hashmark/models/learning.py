"""Linear models fitted with Spark ML and applied as plain column expressions."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log-odds are clipped to this magnitude to keep probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 12.0
# L2 regularization strength as an equivalent number of examples, so its effect decreases with more data.
PRIOR_EXAMPLES = 5.0


def infinities_to_null(df: DataFrame) -> DataFrame:
    """Replace non-finite doubles with null so they don't propagate into means. Intended for features only."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {
            name: F.expr(f"IF(abs({name}) < double('inf'), {name}, NULL)")
            for name in double_cols
        }
    )


def feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def fit_linear(training: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a ridge regression in one pass and return the prediction column, which is 0 if ``training`` is empty."""
    examples = training.select(
        feature_vector(features), label.cast("double").alias("label")
    )
    n_examples, min_label, max_label = examples.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = LinearRegression(solver="normal", regParam=PRIOR_EXAMPLES / n_examples).fit(
        examples
    )
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic(training: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a logistic regression and return its probability, or a smoothed base rate with fewer than two classes."""
    examples = training.select(
        feature_vector(features), label.cast("double").alias("label")
    )
    n_examples, n_positives = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if n_positives in (0, n_examples):
        return _sigmoid(
            F.lit(math.log((n_positives + 1) / (n_examples - n_positives + 1)))
        )
    model = LogisticRegression(
        regParam=PRIOR_EXAMPLES / n_examples, maxIter=50, tol=1e-4
    ).fit(examples)
    return _sigmoid(_weighted_sum(features, model.coefficients, model.intercept))


def log_loss(label: Column, probability: Column) -> Column:
    """Return the mean negative log-likelihood over labelled rows."""
    return F.avg(-F.log(F.when(label, probability).when(~label, 1 - probability)))


def root_mean_squared_error(label: str, prediction: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (F.col(name) * float(weight) for name, weight in zip(features, weights)),
        F.lit(float(intercept)),
    )


def _sigmoid(log_odds: Column) -> Column:
    clipped = F.greatest(F.least(log_odds, F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS))
    return 1 / (1 + F.exp(-clipped))
