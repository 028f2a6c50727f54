"""Minimise a smooth convex function with too many variables to hold on one machine.

Uses vector-free L-BFGS (based on Chen, Wang and Zhou, 2014). Every iterate is a linear combination of past gradients,
so a DataFrame stores the gradient history with one row per variable. The driver only holds the coefficients and the
gradients' dot products: a few thousand numbers, regardless of the number of variables.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum gradient history per row. When it is full, the optimiser restarts from the current point.
_MOST_GRADIENTS = 64


def _lbfgs_direction(
    gradient: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], gram: np.ndarray
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over (step, gradient delta) `pairs`, with all vectors as coefficients."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(pairs):
        alphas.append(step @ gram @ direction / (step @ gram @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if pairs:
        step, grad_delta = pairs[-1]
        direction = (
            direction * (step @ gram @ grad_delta) / (grad_delta @ gram @ grad_delta)
        )
    for (step, grad_delta), alpha in zip(pairs, reversed(alphas)):
        direction = (
            direction
            + (alpha - grad_delta @ gram @ direction / (step @ gram @ grad_delta))
            * step
        )
    return direction


def _value_at(point: np.ndarray) -> Column:
    """Return each variable's value at `point`, which is given as coefficients of the gradient history."""
    coefficients = F.from_json(F.lit(str(point.tolist())), "array<double>")
    terms = F.transform("gradients", lambda gradient, i: gradient * coefficients[i])
    return F.col("origin") + F.aggregate(
        terms, F.lit(0.0), lambda acc, term: acc + term
    ) / F.col("curvature")


def minimise(
    variables: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_passes: int,
) -> DataFrame | None:
    """Return `variables` with their optimal `value`, starting from 0, or None if not converged within `max_passes`.

    Each variable has a `curvature`, a positive estimate of its second derivative. `evaluate` receives the variables
    with a `value`. It must preserve all columns and add each variable's `gradient` and its contribution to the
    objective as `loss`. The search converges when the curvature-weighted root mean square step is within `tolerance`.
    """
    state = variables.withColumns(
        {"origin": F.lit(0.0), "gradients": F.array().cast("array<double>")}
    ).checkpoint()
    convergence_threshold = tolerance**2 * (
        state.agg(F.sum("curvature")).first()[0] or 0
    )
    state_cols = state.columns
    basis = np.eye(_MOST_GRADIENTS)
    gram = np.zeros_like(basis)
    pairs = []
    history_size = 0
    loss = np.inf
    point = step = gradient = np.zeros(_MOST_GRADIENTS)

    for _ in range(max_passes):
        state = (
            evaluate(state.select(*state_cols, _value_at(point + step).alias("value")))
            .withColumn("gradients", F.array_append("gradients", F.col("gradient")))
            .select(*state_cols, "gradient", "loss")
            .checkpoint()
        )
        sums = (
            state.select("*", F.posexplode("gradients").alias("number", "earlier"))
            .groupBy("number")
            .agg(
                F.sum(F.col("earlier") * F.col("gradient") / F.col("curvature")),
                F.sum("loss"),
            )
            .collect()
        )
        for i, dot_product, _ in sums:
            gram[history_size, i] = gram[i, history_size] = dot_product
        new_loss = sums[0][2]
        new_gradient = basis[history_size]
        history_size = history_size + 1

        # Allow a small increase: near the minimum, rounding error can mask the improvement from a good step.
        if new_loss > loss + 1e-12 * abs(loss):
            step = step / 2
        else:
            if step @ gram @ (new_gradient - gradient) > 0:
                pairs.append((step, new_gradient - gradient))
            point = point + step
            gradient = new_gradient
            loss = new_loss
            step = _lbfgs_direction(gradient, pairs, gram)
            if step @ gram @ step <= convergence_threshold:
                return state.select(
                    *variables.columns, _value_at(point + step).alias("value")
                )

        if history_size == _MOST_GRADIENTS:
            state = state.withColumns(
                {
                    "origin": _value_at(point),
                    "gradients": F.array().cast("array<double>"),
                }
            )
            gram = np.zeros_like(basis)
            pairs = []
            history_size = 0
            loss = np.inf
            point = step = gradient = np.zeros(_MOST_GRADIENTS)
    return None
