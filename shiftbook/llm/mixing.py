"""Resample a corpus to target domain weights, using soft domain assignments.

A document sampled at rate r adds r * tokens * posterior to each domain's expected token count. The
rates minimise the squared errors of those counts, each divided by the domain's available tokens,
subject to 0 <= r <= `max_rate`. They are fitted by accelerated projected gradient descent (FISTA).
Each step is one aggregation: rates stay on the executors, and only per-domain sums are collected.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.domains import DomainModel, predict_domains
from shiftbook.llm.tables import materialize_for_join, small_batches
from shiftbook.sources.scratch import materialize

# The default budget caps the scarcest domain at this fraction of `max_rate` so it can be met exactly.
_HEADROOM = 0.98
_CHECKPOINT_INTERVAL = 12
_STEPS_TYPE = "array<struct<momentum: double, slopes: array<double>>>"


def plan_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, per-domain `posterior`, sampling `rate` and `copies`.

    The token `budget` is allocated in proportion to `weights`. It defaults to the most that
    `max_rate` allows, capped at the corpus size; an infeasible budget gives the closest feasible
    totals. `copies` is the rate stochastically rounded using a hash of the id, so it is unbiased.

    Domains without a weight are excluded, and the weight of a domain with no tokens is redistributed.
    If no weighted domain has tokens, every rate is 1. Null and empty texts have zero tokens and are
    sampled according to the priors. Duplicate rows count separately, and rows with the same id
    (including null) use the same random value for rounding.
    """
    if max_rate <= 0 or min([budget or 0, *weights.values()]) < 0:
        raise ValueError(
            "max_rate must be positive, and budget and weights not negative"
        )
    with small_batches(docs.sparkSession):
        memberships = materialize(predict_domains(docs, model), "memberships")
    doc_rates = memberships.withColumn("rate", F.lit(1.0))
    available_tokens = expected_tokens(doc_rates, len(model.domains))
    proportions = np.array([weights.get(domain, 0.0) for domain in model.domains]) * (
        available_tokens >= 1
    )
    if proportions.any():
        proportions = proportions / proportions.sum()
        if budget is None:
            max_budget = (
                max_rate
                * (
                    available_tokens[proportions > 0] / proportions[proportions > 0]
                ).min()
            )
            budget = min(available_tokens.sum(), _HEADROOM * max_budget)
        doc_rates = fit_rates(
            memberships, available_tokens, budget * proportions, max_rate
        )

    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    )
    posterior = F.map_from_arrays(
        F.lit(model.domains).cast("array<string>"), "posterior"
    )
    copies = F.floor(F.col("rate") + uniform_sample).cast("int")
    return doc_rates.select(
        "doc_id",
        "n_tokens",
        posterior.alias("posterior"),
        "rate",
        copies.alias("copies"),
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate or drop rows of `docs` according to `plan`, using the maximum `copies` per id."""
    copy_overrides = (
        plan.groupBy("doc_id")
        .agg(F.max("copies").alias("copies"))
        .filter("copies != 1")
    )
    copy_overrides = materialize_for_join(copy_overrides, "copies")
    joined = docs.join(
        copy_overrides, docs["doc_id"].eqNullSafe(copy_overrides["doc_id"]), "left"
    )
    repeats = F.array_repeat(F.lit(0), F.coalesce(copy_overrides["copies"], F.lit(1)))
    return joined.select(F.struct(docs["*"]).alias("row"), F.explode(repeats)).select(
        "row.*"
    )


def fit_rates(
    memberships: DataFrame,
    available_tokens: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add a fitted sampling `rate` to rows with `n_tokens` and `posterior`.

    `available_tokens` is each domain's token count at rate 1. Fitting stops when every total is
    within `tolerance` times the budget of its target or, for infeasible targets, when the totals
    converge. With rates weighted by tokens and residuals scaled by `available_tokens`, the gradient's
    Lipschitz constant is at most 1, so a step size of 1 is always safe.
    """
    initial_rate = F.lit(float(min(max_rate, targets.sum() / available_tokens.sum())))
    doc_rates = checkpoint = memberships.withColumns(
        {"rate": initial_rate, "previous": initial_rate}
    )
    totals = prev_totals = expected_tokens(doc_rates, len(available_tokens))
    abs_tolerance = tolerance * targets.sum()
    steps = []
    for step in range(max_steps):
        converged = step and np.abs(totals - prev_totals).max() <= abs_tolerance / 100
        if converged or np.abs(totals - targets).max() <= abs_tolerance:
            break
        if len(steps) == _CHECKPOINT_INTERVAL:
            checkpoint = materialize(doc_rates, "rates")
            steps = []
        momentum = max(step - 1, 0) / (step + 2)
        residuals = totals + momentum * (totals - prev_totals) - targets
        steps.append(
            {
                "momentum": momentum,
                "slopes": (residuals / np.maximum(available_tokens, 1)).tolist(),
            }
        )
        doc_rates = _replay_steps(checkpoint, steps, max_rate)
        prev_totals = totals
        totals = expected_tokens(doc_rates, len(available_tokens))
    return doc_rates.drop("previous")


def expected_tokens(doc_rates: DataFrame, n_domains: int) -> np.ndarray:
    """Return the expected token count per domain at the given sampling rates."""
    sampled_tokens = F.col("rate") * F.col("n_tokens")
    domain_sums = [
        F.sum(sampled_tokens * F.col("posterior")[domain])
        for domain in range(n_domains)
    ]
    _, *totals = doc_rates.agg(F.count("*"), *domain_sums).first()
    return np.array([total or 0.0 for total in totals])


def _replay_steps(
    checkpoint: DataFrame, steps: list[dict], max_rate: float
) -> DataFrame:
    """Replay the steps since the last checkpoint, which is cheaper than materializing each step."""

    def apply_step(state: Column, step: Column) -> Column:
        lookahead = state["rate"] + step["momentum"] * (
            state["rate"] - state["previous"]
        )
        gradient_terms = F.zip_with(
            "posterior", step["slopes"], lambda prob, gradient: prob * gradient
        )
        updated = F.aggregate(
            gradient_terms, lookahead, lambda rate, gradient: rate - gradient
        )
        projected = F.least(F.greatest(updated, F.lit(0.0)), F.lit(float(max_rate)))
        return F.struct(projected.alias("rate"), state["rate"].alias("previous"))

    steps_array = F.from_json(F.lit(json.dumps(steps)), _STEPS_TYPE)
    state = F.aggregate(steps_array, F.struct("rate", "previous"), apply_step)
    return checkpoint.select(
        *checkpoint.drop("rate", "previous").columns, F.inline(F.array(state))
    )
