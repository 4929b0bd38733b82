"""Warm-start refitting of a link model on more examples, in a few passes.

MLlib's solver always starts from scratch. Near the optimum, Newton's method needs only a few
steps, each of which is a single aggregation over the ``tally`` output.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from pairlink.functions import scores
from pairlink.operators.model import FitSettings, LinkModel, fit, mean_loss

_MAX_PASSES = 12
_MAX_CONDITION_NUMBER = 1e10


def refit(
    tallied: DataFrame, initial_model: LinkModel | None, settings: FitSettings
) -> LinkModel:
    """Return the model ``fit`` converges to, warm-starting from ``initial_model`` if it is close.

    Regularised models are fitted from scratch. So are models with a constant feature or separable
    labels, for which Newton's method finds no unique optimum.
    """
    refined = (
        initial_model
        and not settings.penalty
        and _refine_with_newton(tallied, initial_model, settings.tolerance)
    )
    return refined or fit(tallied, settings).model


def _refine_with_newton(
    tallied: DataFrame, model: LinkModel, tolerance: float
) -> LinkModel | None:
    """Run Newton's method until the loss converges within ``tolerance``. Return None on failure."""
    best_loss = math.inf
    step = np.zeros(len(model.weights) + 1)
    for _ in range(_MAX_PASSES):
        loss, gradient, hessian = _compute_loss_and_derivatives(tallied, model)
        if loss > best_loss:
            step /= 2
            model = _apply_step(model, -step)
            continue
        if not _is_well_conditioned(hessian):
            return None
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        model = _apply_step(model, step)
        if -gradient @ step < tolerance * loss:
            return model
    return None


def _compute_loss_and_derivatives(
    tallied: DataFrame, model: LinkModel
) -> tuple[np.ndarray, ...]:
    """Return the mean log loss and its gradient and Hessian w.r.t. the intercept and weights."""
    inputs = [lit(1.0), *(col(name).cast("double") for name in model.weights)]
    weight, score = col("n_pairs"), col("score")
    error = weight * (score - col("label"))
    variance = weight * score * (1 - score)
    scored = tallied.withColumn("margin", model.margin())
    sums = scored.withColumn("score", scores.sigmoid(col("margin"))).agg(
        F.sum(weight),
        mean_loss(col("margin")),
        array(*(F.sum(error * x) for x in inputs)),
        array(*(array(*(F.sum(variance * x * y) for y in inputs)) for x in inputs)),
    )
    n_pairs, loss, gradient, hessian = (
        np.array(value, float) for value in sums.first()
    )
    return loss, gradient / n_pairs, hessian / n_pairs


def _is_well_conditioned(hessian: np.ndarray) -> bool:
    scales = np.sqrt(np.outer(np.diag(hessian), np.diag(hessian)))
    return (scales > 0).all() and np.linalg.cond(
        hessian / scales
    ) < _MAX_CONDITION_NUMBER


def _apply_step(model: LinkModel, step: np.ndarray) -> LinkModel:
    intercept, *weights = ([model.intercept, *model.weights.values()] + step).tolist()
    return LinkModel(intercept, dict(zip(model.weights, weights)))
