"""Resample a corpus to target domain weights using soft domain assignments.

Document i has n[i] tokens and posterior p[i]. With sampling rates r[i], the expected token count of domain d is
T[d] = sum of r[i] n[i] p[i, d]. The rates minimize the sum of (T[d] - target[d])^2 / supply[d] subject to
0 <= r[i] <= max_rate, where supply is T at rate 1. A document's per-token gradient is its posterior times the scaled
residuals, so each projected gradient descent step needs one aggregation over the corpus and is just one number per
domain. The list of steps therefore defines every document's rate, and rates are never collected or joined.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.literals import quoted
from tripmart.llm.columns import select_id_and_text, deterministic_uniform, whole_text
from tripmart.llm.domains import DomainModel, predict_domain_posterior
from tripmart.llm.scratch import Scratch, materialize_result

# A plain gradient step of size 1 always reduces the loss. Larger steps and steps with momentum are evaluated in the
# same pass; they help when many rates are clipped at a bound.
_STEP_SIZES = (1, 2, 4, 8, 16, 32)
_MOMENTA = (0, 0.5, 1)
# Damped Newton steps are evaluated in that pass too; they help when only a few rates remain unclipped.
_DAMPINGS = (1e-1, 1e-2, 1e-3, 1e-4, 1e-5, 1e-6)
# The fit has converged when the token-weighted mean absolute rate change is at most this in every domain.
_CONVERGENCE_TOLERANCE = 1e-6


class MixtureConfig(NamedTuple):
    """Target mixture settings. Weights are relative, and an unlisted domain has weight 0.

    Without ``total_tokens``, the mixture matches the corpus size, capped by what its scarcest domain can supply.
    Domains in ``may_fall_short`` do not cap it, and their shortfall is redistributed to the others by weight. Fitting
    stops when every domain is within the relative ``tolerance`` of its target, or the projected step no longer changes
    the rates. There is no iteration limit unless ``max_steps`` is set.
    """

    weights: Mapping[str, float]
    total_tokens: float | None = None
    max_rate: float = 4.0
    may_fall_short: tuple[str, ...] = ()
    tolerance: float = 1e-3
    max_steps: int | None = None
    seed: int = 42


class SamplingRates(NamedTuple):
    """A shared initial rate, the gradient steps applied to it, and the expected and target token counts per domain."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...]
    expected: np.ndarray
    targets: np.ndarray

    def of(self, token_counts: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        """Compute each document's sampling rate from its token count and domain posteriors."""
        rates = np.full(len(posteriors), self.start)
        for step in self.steps:
            rates = np.clip(rates + posteriors @ step, 0, self.max_rate)
        return rates * (token_counts > 0)


def plan_mixture(
    docs: DataFrame, model: DomainModel, config: MixtureConfig
) -> DataFrame:
    """Return one row per input row: doc_id, n_tokens, posterior, the fitted ``rate`` and the number of ``copies``.

    A null or empty text has no tokens and gets rate 0. Identical texts get the same rate. Rates are stochastically
    rounded using a hash of id and text, so duplicate rows get the same number of copies and a null id is treated like
    any other. Weights for domains unknown to the model are ignored, and a single-domain model gives all texts the same
    rate. Empty input returns an empty plan.
    """
    classified_docs = materialize_result(
        _classify_documents(docs, model, config.seed), "domain-members"
    )
    rates = fit_rates(classified_docs, model.domains, config)

    @F.arrow_udf("double")
    def compute_rate(token_counts: pa.Array, posteriors: pa.Array) -> pa.Array:
        return pa.array(rates.of(token_counts.to_numpy(), _as_matrix(posteriors)))

    docs_with_rates = classified_docs.withColumn(
        "rate", compute_rate("n_tokens", "posterior")
    )
    return docs_with_rates.withColumn(
        "copies", F.floor(F.col("rate") + F.col("draw"))
    ).drop("draw")


def mix_documents(
    docs: DataFrame, model: DomainModel, config: MixtureConfig
) -> DataFrame:
    """Repeat each row, unchanged, as ``plan_mixture`` specifies. Texts are classified twice and never shuffled."""
    with Scratch(docs.sparkSession) as scratch:
        rates = fit_rates(
            scratch.save(_classify_documents(docs, model, config.seed)),
            model.domains,
            config,
        )

    @F.arrow_udf("double")
    def compute_rate(texts: pa.Array) -> pa.Array:
        return pa.array(rates.of(*model.classify(texts)))

    copies = F.floor(compute_rate(whole_text()) + _document_uniform(config.seed)).cast(
        "int"
    )
    return docs.select(
        F.inline(F.array_repeat(F.struct(*map(quoted, docs.columns)), copies))
    )


def fit_rates(
    classified_docs: DataFrame, domains: list[str], config: MixtureConfig
) -> SamplingRates:
    """Run projected gradient descent over materialized rows of (n_tokens, posterior)."""
    weights = np.array([config.weights.get(domain, 0.0) for domain in domains], float)
    if weights.min() < 0 or not weights.any() and len(domains) > 1:
        raise ValueError(
            f"Weights must not be negative, and one of {domains} needs a positive one."
        )
    weights = weights / weights.sum() if len(domains) > 1 else np.ones(1)
    token_sums = [
        F.sum(F.col("n_tokens") * F.col("posterior")[i]) for i in range(len(domains))
    ]
    supply = np.array(
        [
            max(tokens or 0.0, 1e-9)
            for tokens in classified_docs.agg(*token_sums).first()
        ]
    )
    targets = _compute_token_targets(
        supply,
        weights,
        np.array([domain in config.may_fall_short for domain in domains]),
        config,
    )

    initial_rate = min(targets.sum() / supply.sum(), float(config.max_rate))
    rates = SamplingRates(
        initial_rate, config.max_rate, (), initial_rate * supply, targets
    )
    curvature = np.zeros((len(domains), len(domains)))
    while config.max_steps is None or len(rates.steps) < config.max_steps:
        residuals = targets - rates.expected
        if (np.abs(residuals) <= config.tolerance * targets).all():
            break
        previous_step = rates.steps[-1] if rates.steps else 0
        gradient_steps = [
            step_size * residuals / supply + momentum * previous_step
            for momentum in _MOMENTA
            for step_size in _STEP_SIZES
        ]
        newton_steps = [
            np.linalg.solve(curvature + damping * np.diag(supply), residuals)
            for damping in _DAMPINGS
        ]
        trial_steps = np.array(gradient_steps + newton_steps)
        expected_tokens, token_changes, curvatures = _evaluate_trial_steps(
            classified_docs, rates, trial_steps
        )
        losses = ((expected_tokens - targets) ** 2 / supply).sum(axis=1)
        best = losses.argmin()
        loss_improved = losses[best] < (residuals**2 / supply).sum()
        if loss_improved:
            rates = rates._replace(
                steps=(*rates.steps, trial_steps[best]), expected=expected_tokens[best]
            )
        if (
            not loss_improved
            or (token_changes[best] <= _CONVERGENCE_TOLERANCE * supply).all()
        ):
            break
        curvature = curvatures[best]
    return rates


def _compute_token_targets(
    supply: np.ndarray,
    weights: np.ndarray,
    may_fall_short: np.ndarray,
    config: MixtureConfig,
) -> np.ndarray:
    """Compute each domain's token target, capping ``may_fall_short`` domains and redistributing their shortfall."""
    max_tokens = config.max_rate * supply
    total_tokens = config.total_tokens
    max_scale = np.inf
    if total_tokens is None:
        is_limiting = (weights > 0) & ~may_fall_short
        total_tokens = supply.sum()
        max_scale = np.min(
            max_tokens[is_limiting] / weights[is_limiting], initial=np.inf
        )

    is_capped = np.zeros(len(weights), bool)
    while weights[~is_capped].any():
        scale = min(
            (total_tokens - max_tokens[is_capped].sum()) / weights[~is_capped].sum(),
            max_scale,
        )
        exceeds_cap = may_fall_short & ~is_capped & (scale * weights > max_tokens)
        if not exceeds_cap.any():
            return np.where(is_capped, max_tokens, scale * weights)
        is_capped |= exceeds_cap
    return max_tokens * is_capped


def _document_uniform(seed: int) -> Column:
    return deterministic_uniform(seed, F.col("doc_id").cast("long"), whole_text())


def _classify_documents(docs: DataFrame, model: DomainModel, seed: int) -> DataFrame:
    predictions = F.inline(F.array(predict_domain_posterior(F.col("text"), model)))
    return select_id_and_text(docs).select(
        "doc_id", _document_uniform(seed).alias("draw"), predictions
    )


def _as_matrix(posteriors: pa.Array) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), -1)


def _evaluate_trial_steps(
    classified_docs: DataFrame, rates: SamplingRates, trial_steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each trial step's per-domain expected tokens, absolute token change and loss curvature in one pass."""
    shape = (*trial_steps.shape, 2 + trial_steps.shape[1])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            token_counts = batch["n_tokens"].to_numpy()
            posteriors = _as_matrix(batch["posterior"])
            current_rates = rates.of(token_counts, posteriors)
            domain_tokens = posteriors.T * token_counts
            for total, step in zip(totals, trial_steps):
                trial_rates = np.clip(
                    current_rates + posteriors @ step, 0, rates.max_rate
                )
                is_unclipped = (trial_rates > 0) & (trial_rates < rates.max_rate)
                total += domain_tokens @ np.column_stack(
                    [
                        trial_rates,
                        np.abs(trial_rates - current_rates),
                        posteriors * is_unclipped[:, None],
                    ]
                )
        yield pa.record_batch(
            {"cell": np.arange(totals.size), "tokens": totals.ravel()}
        )

    partial_sums = classified_docs.select("n_tokens", "posterior").mapInArrow(
        aggregate_partition, "cell long, tokens double"
    )
    sums = np.zeros(shape)
    for cell, tokens in partial_sums.groupBy("cell").sum("tokens").collect():
        sums.flat[cell] = tokens
    return sums[..., 0], sums[..., 1], sums[..., 2:]
