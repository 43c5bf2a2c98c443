"""Ridge logistic regression using Newton's method, for a few dozen features and any number of rows.

A single outlier patient makes the standardized counts nearly collinear, and MLlib's L-BFGS then
needs hundreds of iterations. Newton's method needs about ten, each a single Spark aggregation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.matrices import to_arrays, to_matrix
from carelens.functions.vectors import vector_sum

MAX_PASSES = 100
# Convergence threshold on the relative decrease in the objective predicted for a full Newton step.
TOLERANCE = 1e-8


def _compute_objective(
    df: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the L2-regularized loss, gradient and Hessian at ``params``."""

    def compute_batch_sums(batches):
        for batch in filter(len, batches):
            x = np.c_[to_matrix(batch["features"]), np.ones(len(batch))]
            label = np.asarray(batch["label"])
            weight = np.asarray(batch["weight"])
            margin = x @ params
            probability = (1 + np.tanh(margin / 2)) / 2
            sums = np.r_[
                weight @ np.logaddexp(0, (1 - 2 * label) * margin),
                x.T @ (weight * (probability - label)),
                (x.T * (weight * probability * (1 - probability)) @ x).ravel(),
            ]
            yield pa.record_batch({"sums": to_arrays(sums[None])})

    partial_sums = df.mapInArrow(compute_batch_sums, "sums array<double>")
    [sums] = partial_sums.agg(vector_sum(F.col("sums"))).first()
    [loss], gradient, hessian = np.split(np.array(sums), [1, 1 + len(params)])
    penalty = np.diag([*np.ones(len(params) - 1), 0.0])
    return (
        loss + params @ penalty @ params / 2,
        gradient + penalty @ params,
        hessian.reshape(penalty.shape) + penalty,
    )


def fit_logistic_regression(df: DataFrame, num_features: int) -> list[float]:
    """Fit on ``features``, ``label`` and ``weight``; return the coefficients, then the intercept.

    The objective is the weighted sum of log losses plus half the sum of squared coefficients.
    """
    params = np.zeros(num_features + 1)
    step = np.zeros(num_features + 1)
    best_loss = np.inf
    for _ in range(MAX_PASSES):
        loss, gradient, hessian = _compute_objective(df, params - step)
        if loss > best_loss:
            step /= 2
            continue
        params, best_loss = params - step, loss
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step / 2 <= TOLERANCE * loss:
            return params.tolist()
    raise RuntimeError(f"the logistic fit did not converge in {MAX_PASSES} passes")
