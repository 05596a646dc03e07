"""L2-regularised logistic regression on sparse examples, with gradients aggregated on the executors."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Training stops when the relative decrease in loss falls below this value; there is no iteration limit.
TOLERANCE = 1e-7

_UNLIMITED_ITERATIONS = (1 << 31) - 1


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    examples: DataFrame, scales: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit coefficients and an intercept to materialized ``examples``, whose ``label`` must include both 0 and 1.

    ``features`` holds the sorted indices of an example's active features. Feature ``i`` has the value ``scales[i]``.
    """
    to_sparse_vector = F.udf(
        lambda indices: SparseVector(len(scales), indices, scales[indices]),
        VectorUDT(),
        useArrow=False,
    )
    training = examples.select("label", to_sparse_vector("features").alias("features"))
    estimator = LogisticRegression(
        regParam=penalty / examples.count(),
        standardization=False,
        tol=TOLERANCE,
        maxIter=_UNLIMITED_ITERATIONS,
    )
    model = estimator.fit(
        training.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    )
    return model.coefficients.toArray(), model.intercept
