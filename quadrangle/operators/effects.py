"""Distributed ridge regression with one effect per item and one per rater.

Given the item effects, each rater's effect has a closed form, so raters are eliminated and the
reduced system is solved by preconditioned conjugate gradients. The Chronopoulos and Gear (1989)
variant is used because it needs only one pass over the data per iteration. Effects stay in
DataFrames; only three scalars per iteration are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.joins import lookup_join, with_group_totals
from quadrangle.sources.scratch import (
    Generations,
    materialize,
    materialize_with_metrics,
)


def fit_adjusted_item_means(
    observations: DataFrame, penalty: float, tolerance: float, max_steps: int = 500
) -> DataFrame:
    """Fit ``value = mean + item effect + rater effect`` to rows of ``item, rater, value``.

    The loss is the squared error plus ``penalty`` times the sum of all squared effects. Returns
    ``item, n, adjusted``, where ``adjusted`` is the mean plus the item's effect. The system is
    diagonally dominant by ``penalty``, so the largest residual divided by ``penalty`` bounds the
    error of every effect. The solver stops when that bound is within ``tolerance``.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    pair_stats, metrics = materialize_with_metrics(
        observations.groupBy("item", "rater").agg(
            F.count("*").alias("n"), F.sum("value").alias("total")
        ),
        mean=F.try_divide(F.sum("total"), F.sum("n")),
    )
    mean = metrics["mean"] or 0.0
    with Generations() as scratch:
        state = scratch.advance("state", _initial_state(pair_stats, mean, penalty))
        solution = _solve(state, pair_stats, penalty, tolerance, max_steps, scratch)
        return materialize(
            solution.select("item", "n", (mean + F.col("effect")).alias("adjusted"))
        )


def _solve(
    state: DataFrame,
    pair_stats: DataFrame,
    penalty: float,
    tolerance: float,
    max_steps: int,
    scratch: Generations,
) -> DataFrame:
    residual = F.col("residual")
    precond_residual = F.col("probe")
    matvec = F.col("response")
    prev_rho = alpha = None

    for _ in range(max_steps):
        precond_state = state.withColumn("probe", residual / F.col("diagonal"))
        state = scratch.advance(
            "state", _with_matvec_product(precond_state, pair_stats, penalty)
        )
        aggregates = (
            F.sum(residual * precond_residual),
            F.sum(matvec * precond_residual),
            F.max(F.abs(residual)),
        )
        rho, curvature, max_residual = state.agg(*aggregates).first()
        if (max_residual or 0.0) <= tolerance * penalty:
            return state
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (curvature - (beta * rho / alpha if alpha else 0.0))
        prev_rho = rho
        direction = precond_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_response")
        state = state.select(
            "item",
            "n",
            "diagonal",
            direction.alias("direction"),
            direction_matvec.alias("direction_response"),
            (F.col("effect") + alpha * direction).alias("effect"),
            (residual - alpha * direction_matvec).alias("residual"),
        )
    raise RuntimeError(
        f"effects did not reach a tolerance of {tolerance} in {max_steps} steps"
    )


def _initial_state(pair_stats: DataFrame, mean: float, penalty: float) -> DataFrame:
    """Initialize all effects to zero and compute the diagonal and right-hand side of the reduced system."""
    n = F.col("n")
    deviation = F.col("total") - n * mean
    with_rater_totals = with_group_totals(
        pair_stats, ["rater"], weight=F.sum(n) + penalty, leaning=F.sum(deviation)
    )
    state = with_rater_totals.groupBy("item").agg(
        F.sum(n).alias("n"),
        (F.sum(n - n / F.col("weight") * n) + penalty).alias("diagonal"),
        F.sum(deviation - n / F.col("weight") * F.col("leaning")).alias("residual"),
    )
    zeros = dict.fromkeys(("effect", "direction", "direction_response"), F.lit(0.0))
    return state.withColumns(zeros)


def _with_matvec_product(
    state: DataFrame, pair_stats: DataFrame, penalty: float
) -> DataFrame:
    """Add ``response``, the product of the reduced system's matrix and the vector in ``probe``."""
    n = F.col("n")
    rater_terms = (
        lookup_join(pair_stats, state.select("item", "probe"), ["item"])
        .groupBy("rater")
        .agg((F.sum(n * F.col("probe")) / (F.sum(n) + penalty)).alias("absorbed"))
    )
    item_corrections = (
        lookup_join(pair_stats, rater_terms, ["rater"])
        .groupBy("item")
        .agg(F.sum(n * F.col("absorbed")).alias("returned"))
    )
    matvec = (n + penalty) * F.col("probe") - F.col("returned")
    return (
        state.join(item_corrections, "item")
        .withColumn("response", matvec)
        .drop("returned")
    )
