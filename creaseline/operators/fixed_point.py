"""Distributed fixed-point solver with one equation per row, for systems too large to collect to the driver.

Plain iteration converges slowly when groups of rows are weakly coupled, as leagues are. Anderson acceleration
(Walker and Ni, 2011) mixes the last few iterates instead. They are stored in array columns on each row, and only
a few inner products are collected from the executors.
"""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from creaseline.sources.workspace import LoopTable

log = logging.getLogger(__name__)

HISTORY_SIZE = 12
DIVERGENCE_FACTOR = 4.0


class NotConverged(RuntimeError):
    """The requested tolerance was not reached within the iteration limit."""


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of the weighted sum of the stored steps."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _run_mixing_step(
    state: DataFrame,
    weights: list[float],
    compute_update: Callable[[DataFrame], DataFrame],
    table: LoopTable,
) -> tuple[DataFrame, float, list[float]]:
    """Run one iteration and return the new state, its max error and the new step's inner product with each stored step."""
    num_retained = min(len(weights), HISTORY_SIZE - 1)
    terms = F.zip_with(
        F.slice("_proposals", 1, len(weights)),
        F.lit(weights),
        lambda value, weight: value * weight,
    )
    updates = compute_update(
        state.withColumn(
            "value", F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        )
    )
    with_history = updates.withColumns(
        {
            "_proposals": F.array_prepend(
                F.slice("_proposals", 1, num_retained), F.col("value") + F.col("step")
            ),
            "_steps": F.array_prepend(
                F.slice("_steps", 1, num_retained), F.col("step")
            ),
        }
    )
    observation = Observation()
    inner_products = [
        F.sum(F.col("weight") * F.col("step") * F.get("_steps", lag)).alias(str(lag))
        for lag in range(HISTORY_SIZE)
    ]
    observed = with_history.observe(
        observation, F.max("error").alias("error"), *inner_products
    )
    next_state = table.write(observed.select(*state.columns))
    metrics = observation.get
    return (
        next_state,
        metrics["error"] or 0.0,
        [
            metrics[str(lag)]
            for lag in range(HISTORY_SIZE)
            if metrics[str(lag)] is not None
        ],
    )


def solve_fixed_point(
    initial_state: DataFrame,
    compute_update: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 300,
) -> DataFrame:
    """Iteratively update each row's `value` until no error exceeds `tolerance`.

    `initial_state` holds a starting `value` and a positive `weight`, the amount of evidence for the row.
    `compute_update` takes such rows and adds two columns: `step`, a damped correction that converges to the
    solution when applied repeatedly, and `error`, an upper bound on the remaining error.
    """
    state = initial_state.withColumns(
        {"_proposals": F.array("value"), "_steps": F.array().cast("array<double>")}
    )
    weights = [1.0]
    gram_matrix = np.zeros((0, 0))
    table = LoopTable("iteration")
    for iteration in range(1, max_iterations + 1):
        candidate_state, error, inner_products = _run_mixing_step(
            state, weights, compute_update, table
        )
        log.info("Iteration %d leaves an error of at most %g", iteration, error)
        if error <= tolerance:
            return candidate_state.select(*initial_state.columns)
        if (
            len(weights) > 1
            and not inner_products[0] <= DIVERGENCE_FACTOR * gram_matrix[0, 0]
        ):
            # The accelerated step diverged: reset the history and take a plain step from the last accepted state.
            weights, gram_matrix = [1.0], gram_matrix[:1, :1]
            continue
        num_retained = len(inner_products) - 1
        gram_matrix = np.pad(
            gram_matrix[:num_retained, :num_retained], ((1, 0), (1, 0))
        )
        gram_matrix[0, :] = gram_matrix[:, 0] = inner_products
        state = candidate_state
        weights = _solve_mixing_weights(gram_matrix)
    raise NotConverged(
        f"The error is still {error:g} after {max_iterations} iterations"
    )
