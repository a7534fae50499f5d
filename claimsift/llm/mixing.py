"""Resample a corpus to target domain weights when documents have soft domain membership.

A document with ``n`` tokens, posterior ``p`` and sampling rate ``r`` is expected to contribute
``r * n * p[k]`` tokens to domain ``k``. Rates are fitted by projected gradient descent with momentum
to minimize the squared errors against the targets, each divided by the domain's available tokens.
Rates are updated row by row, so each step collects only one total per domain to the driver.
Everything runs in the JVM.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    when,
)

from claimsift.functions.draws import uniform
from claimsift.llm.documents import DOCUMENT_KEY, wrap_with_document_key
from claimsift.llm.domains import DomainClassifier
from claimsift.llm.plumbing import constant, stored
from claimsift.operators.joins import join_lookup

log = logging.getLogger(__name__)

# Each step adds a projection to the query plan, so checkpoint the rates at this interval.
_CHECKPOINT_INTERVAL = 12


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with target (``wanted``) and ``expected`` token counts per domain.

    ``plan`` has one row per document key: ``n_rows`` with that key, ``n_tokens``, the per-domain
    ``posterior``, the ``rate``, and the integer number of ``copies`` sampled from that rate.
    """

    plan: DataFrame
    wanted: Mapping[str, float]
    expected: Mapping[str, float]
    steps: int

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return each row of the fitted ``documents``, unchanged, repeated ``copies`` times."""
        copy_counts = self.plan.filter(col("copies") > 0).select(
            *DOCUMENT_KEY, "copies"
        )
        joined = join_lookup(
            wrap_with_document_key(documents), copy_counts, DOCUMENT_KEY
        )
        return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    max_steps: int = 100,
    seed: int = 0,
) -> Mixture:
    """Fit nonnegative sampling rates that distribute ``total_tokens`` across domains by ``weights``.

    The total defaults to the corpus token count. Rates start at 1 and change only as much as needed.
    Fitting stops when every domain is within ``tolerance`` (a fraction of the total) of its target,
    or when progress stalls because the targets are infeasible; check ``Mixture.expected`` to tell
    which. Rates have no upper bound unless ``max_rate`` is given. Any domain still outside the
    tolerance, including after ``max_steps``, is logged as a warning.

    Domains without a weight get a target of zero. Weights of domains unknown to the classifier are
    redistributed proportionally; if all are unknown, every rate stays 1. Null and empty texts have
    no tokens and keep rate 1. Rows with the same id (including null) and text are all counted and
    share one random draw. Empty input produces an empty plan, and extra columns are ignored.
    """
    if min(weights.values(), default=0) < 0:
        raise ValueError("Weights must not be negative")
    domains = list(classifier.domains)
    initial_rates = {"rate": lit(1.0), "previous": lit(1.0)}
    state = stored(classifier.posteriors(documents).withColumns(initial_rates))
    available_tokens = _compute_expected_tokens(state, len(domains))
    budget = sum(available_tokens) if total_tokens is None else total_tokens
    domain_weights = [weights.get(domain, 0.0) for domain in domains]
    targets = (
        [budget * weight / sum(domain_weights) for weight in domain_weights]
        if any(domain_weights)
        else available_tokens
    )

    state, expected, steps = _run_gradient_descent(
        state, available_tokens, targets, max_rate, tolerance * budget, max_steps
    )
    for domain, total, target in zip(domains, expected, targets):
        if abs(total - target) > tolerance * budget:
            log.warning(
                "Domain %s gets %.0f tokens in place of %.0f", domain, total, target
            )
    plan = state.select(
        *DOCUMENT_KEY,
        "n_rows",
        "n_tokens",
        map_from_arrays(constant(domains, "array<string>"), "posterior").alias(
            "posterior"
        ),
        "rate",
        floor(col("rate") + uniform(seed, "mixing", *DOCUMENT_KEY))
        .cast("int")
        .alias("copies"),
    )
    return Mixture(
        plan, dict(zip(domains, targets)), dict(zip(domains, expected)), steps
    )


def _run_gradient_descent(
    state: DataFrame,
    available_tokens: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    abs_tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, Sequence[float], int]:
    """Run accelerated projected gradient descent, resetting momentum when the loss increases.

    With errors divided by available tokens and updates measured per token, the curvature is at
    most 1. A step size of 1 is therefore always safe, and no line search is needed.
    """
    scales = [max(tokens, 1.0) for tokens in available_tokens]

    def compute_loss(totals: Sequence[float]) -> float:
        return sum(
            (total - target) ** 2 / scale
            for total, target, scale in zip(totals, targets, scales)
        )

    totals = previous_totals = available_tokens
    steps = steps_since_restart = 0
    while steps < max_steps and _max_abs_difference(totals, targets) > abs_tolerance:
        momentum = steps_since_restart / (steps_since_restart + 3)
        # Totals are linear in the rates, so the lookahead totals need no extra pass over the data.
        lookahead = [
            current + momentum * (current - previous)
            for current, previous in zip(totals, previous_totals)
        ]
        scaled_residuals = [
            (target - total) / scale
            for target, total, scale in zip(targets, lookahead, scales)
        ]
        state = _apply_gradient_step(state, momentum, scaled_residuals, max_rate)
        steps = steps + 1
        if steps % _CHECKPOINT_INTERVAL == 0:
            state = stored(state)
        previous_totals, totals = totals, _compute_expected_tokens(state, len(targets))
        is_stalled = _max_abs_difference(totals, previous_totals) <= abs_tolerance / 100
        if is_stalled and not momentum:
            break
        steps_since_restart = (
            0
            if is_stalled or compute_loss(totals) > compute_loss(previous_totals)
            else steps_since_restart + 1
        )
    return state, totals, steps


def _max_abs_difference(left: Sequence[float], right: Sequence[float]) -> float:
    return max((abs(x - y) for x, y in zip(left, right)), default=0.0)


def _apply_gradient_step(
    state: DataFrame,
    momentum: float,
    scaled_residuals: Sequence[float],
    max_rate: float,
) -> DataFrame:
    """Update each rate with momentum and posterior-weighted residuals, then clip to ``[0, max_rate]``."""
    rate = col("rate")
    lookahead = rate + momentum * (rate - col("previous"))
    unclipped = sum(
        (col("posterior")[k] * residual for k, residual in enumerate(scaled_residuals)),
        lookahead,
    )
    clipped = least(greatest(unclipped, lit(0.0)), lit(float(max_rate)))
    updated_rate = when(col("n_tokens") > 0, clipped).otherwise(rate)
    return state.withColumns({"rate": updated_rate, "previous": rate})


def _compute_expected_tokens(state: DataFrame, num_domains: int) -> list[float]:
    if not num_domains:
        return []
    tokens = col("rate") * col("n_rows") * col("n_tokens")
    totals = state.agg(
        *(F.sum(tokens * col("posterior")[k]) for k in range(num_domains))
    ).first()
    return [total or 0.0 for total in totals]
