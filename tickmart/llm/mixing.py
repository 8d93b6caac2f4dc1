"""Resample a corpus to match a target distribution of tokens across domains.

A document's posteriors give its soft membership in each domain. At sampling rate r, its expected
contribution to a domain is r times its token count times its posterior. Rates are initialised
uniformly and fitted by projected gradient descent on the squared error between the expected and
target totals. Once a rate exceeds its initial value, its updates scale with the rate. Otherwise a
tiny domain would need steps large enough to destabilise all other rates, and the fit would stall.

A document's gradient is the dot product of its posteriors with a vector shared by all documents.
Its rate is therefore a function of its posteriors and the list of those vectors, so no rate table
is ever rewritten or joined: a step takes two passes over the memberships, each returning a few
aggregates.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    zip_with,
)

from tickmart.llm.arrays import let, numbers, total
from tickmart.llm.batches import sum_over_batches, deterministic_uniform
from tickmart.llm.domains import DomainClassifier, with_memberships
from tickmart.llm.ragged import as_matrix
from tickmart.session import checkpoint

_LOG = logging.getLogger(__name__)

# Each iteration tries every combination of damping factor and step size and keeps the best. Damping
# the domain overlap matrix interpolates between a Newton step and nearly plain gradient descent.
_DAMPINGS = (1e-9, 1e-3, 3e-2, 10.0)
_STEP_SIZES = (0.25, 1.0, 2.0, 4.0, 16.0, 64.0)
# The fit has converged when a step reduces the squared error by less than this fraction.
_MIN_IMPROVEMENT = 2e-3
# Maximum rows a task explodes one row into. Larger copy counts are split across tasks.
_FAN_OUT = 16


@dataclass(frozen=True)
class MixTarget:
    """Target domain ``weights`` (default: uniform) and total ``tokens`` (default: corpus size).

    Domains missing from ``weights`` get a weight of 0. Sampling rates are unbounded unless capped
    by ``most_rate``, which can leave a small domain below its target. Fitting stops when every
    domain's error is at most ``tolerance`` times the total target tokens.
    """

    weights: Mapping[str, float] | None = None
    tokens: float | None = None
    most_rate: float = math.inf
    tolerance: float = 1e-4

    def totals(self, domains: list[str], corpus_tokens: float) -> np.ndarray:
        """Return the target token count for each domain."""
        weights = dict.fromkeys(domains, 1.0) if self.weights is None else self.weights
        if unknown := set(weights) - set(domains):
            raise ValueError(f"the classifier does not know {sorted(unknown)}")
        shares = np.array([weights.get(domain, 0.0) for domain in domains])
        if domains and (shares.min() < 0 or shares.sum() <= 0):
            raise ValueError("weights must be at least 0, and one must be positive")
        return (
            shares
            / shares.sum()
            * (corpus_tokens if self.tokens is None else self.tokens)
        )


@dataclass(frozen=True)
class RateFit:
    """Fitted sampling rates, stored as an initial rate and a sequence of gradient steps.

    ``wanted`` and ``expected`` hold the target and expected token counts per domain.
    """

    start: float
    steps: tuple[np.ndarray, ...]
    most_rate: float
    wanted: np.ndarray
    expected: np.ndarray

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute the sampling rate for each row of posteriors."""
        rates = np.full(len(posteriors), self.start)
        for step in self.steps:
            rates = self.moved(rates, posteriors @ step)
        return rates

    def paces(self, rates: np.ndarray) -> np.ndarray:
        """Return the gradient scaling factor for each rate."""
        return np.maximum(rates, self.start)

    def moved(self, rates: np.ndarray, gradients: np.ndarray) -> np.ndarray:
        """Apply one gradient step and clip the rates to their bounds."""
        return np.clip(rates - self.paces(rates) * gradients, 0, self.most_rate)

    def rate(self, posteriors: Column) -> Column:
        """Build the column expression equivalent of ``rates``."""

        def apply_steps(doc_posteriors: Column) -> Column:
            def apply_step(rate: Column, step: Column) -> Column:
                gradient = total(zip_with(doc_posteriors, step, lambda x, y: x * y))
                updated_rate = rate - greatest(rate, lit(self.start)) * gradient
                return least(greatest(updated_rate, lit(0.0)), lit(self.most_rate))

            steps = array(*map(numbers, self.steps)).cast("array<array<double>>")
            return aggregate(steps, lit(self.start), apply_step)

        return let(posteriors, apply_steps)


def fit_rates(memberships: DataFrame, domains: list[str], target: MixTarget) -> RateFit:
    """Fit sampling rates from ``n_tokens`` and ``posteriors``, scanning all rows twice per step.

    If the targets are infeasible, fitting runs until it stops improving and logs a warning.
    If there are no tokens or domains, every rate is 1.
    """
    df = memberships.select("n_tokens", "posteriors")

    def unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        posteriors = as_matrix(batch["posteriors"], len(domains))
        return posteriors, posteriors * batch["n_tokens"].to_numpy()[:, None]

    def compute_overlap(fit: RateFit | None) -> np.ndarray:
        """Compute the token-weighted domain overlap matrix.

        Given a fit, exclude documents at a rate bound and weight the rest by ``fit.paces``.
        """

        def compute_batch_overlap(batch: pa.RecordBatch) -> np.ndarray:
            posteriors, tokens = unpack_batch(batch)
            if fit is None:
                return tokens.T @ posteriors
            rates = fit.rates(posteriors)
            unclipped = ~np.isin(rates, (0, fit.most_rate))
            return (tokens[unclipped].T * fit.paces(rates[unclipped])) @ posteriors[
                unclipped
            ]

        return sum_over_batches(df, (len(domains), len(domains)), compute_batch_overlap)

    def evaluate_steps(fit: RateFit, steps: np.ndarray) -> np.ndarray:
        def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
            posteriors, tokens = unpack_batch(batch)
            return fit.moved(fit.rates(posteriors), steps @ posteriors.T) @ tokens

        return sum_over_batches(df, steps.shape, compute_batch_totals)

    overlap = compute_overlap(None)
    input_tokens = overlap.sum(axis=1)
    target_tokens = target.totals(domains, input_tokens.sum())
    if not input_tokens.sum():
        return RateFit(1.0, (), target.most_rate, target_tokens, input_tokens)
    initial_rate = float(
        min(target_tokens.sum() / input_tokens.sum(), target.most_rate)
    )
    fit = RateFit(
        initial_rate,
        (),
        float(target.most_rate),
        target_tokens,
        initial_rate * input_tokens,
    )
    overlap = initial_rate * overlap
    scale = np.linalg.eigvalsh(overlap)[-1] or 1.0
    while (
        max_error := np.abs(fit.expected - target_tokens).max()
    ) > target.tolerance * target_tokens.sum():
        overlap = compute_overlap(fit) if fit.steps else overlap
        steps = _candidate_steps(
            overlap / scale, (fit.expected - target_tokens) / scale
        )
        candidate_totals = evaluate_steps(fit, steps)
        losses = np.square(candidate_totals - target_tokens).sum(axis=1)
        best_idx = losses.argmin()
        if (
            losses[best_idx]
            > (1 - _MIN_IMPROVEMENT) * np.square(fit.expected - target_tokens).sum()
        ):
            _LOG.warning(
                "the targets cannot be met: a domain stays %.0f tokens off", max_error
            )
            break
        fit = replace(
            fit,
            steps=(*fit.steps, steps[best_idx]),
            expected=candidate_totals[best_idx],
        )
    return fit


def plan_mix(
    documents: DataFrame,
    classifier: DomainClassifier,
    target: MixTarget = MixTarget(),
    tag_col: str | None = "source",
    seed: int = 0,
) -> DataFrame:
    """Compute the sampling rate and integer copy count for each document.

    Returns ``doc_id``, ``tag``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies``. The rate is
    stochastically rounded using a hash of the seed, ``doc_id`` and ``text``, so results are
    consistent across reruns, retries and duplicate rows. See ``with_memberships`` for how tags and
    null texts are handled. Empty input gives empty output. No text is shuffled, and a dominant
    domain does not cause skew.
    """
    memberships_df = checkpoint(
        _compute_memberships(documents, classifier, tag_col, seed).drop("row")
    )
    return _with_copies(
        memberships_df, fit_rates(memberships_df, classifier.domains, target)
    )


def resample_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    target: MixTarget = MixTarget(),
    tag_col: str | None = "source",
    seed: int = 0,
) -> DataFrame:
    """Replicate each input row according to the copy count that ``plan_mix`` assigns it.

    Only rows with many copies are shuffled, so no single task writes all of a small domain's rows.
    """
    classified_df = _compute_memberships(documents, classifier, tag_col, seed)
    # Classifying the texts a second time is cheaper than persisting or shuffling them.
    memberships_df = checkpoint(classified_df.drop("row", "draw"))
    fit = fit_rates(memberships_df, classifier.domains, target)
    max_rate = memberships_df.agg(F.max(fit.rate(col("posteriors")))).first()[0] or 0.0
    copies_df = _with_copies(classified_df, fit).select("row", "copies")
    if max_rate > _FAN_OUT:
        exceeds_fan_out = col("copies") > _FAN_OUT
        copies_df = copies_df.where(~exceeds_fan_out).unionByName(
            _distribute_copies(copies_df.where(exceeds_fan_out), max_rate)
        )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return copies_df.select("row", exploded_copies).select("row.*")


def _compute_memberships(
    documents: DataFrame, classifier: DomainClassifier, tag_col: str | None, seed: int
) -> DataFrame:
    df = documents.select(
        "doc_id",
        "text",
        (col(tag_col) if tag_col else lit(None)).cast("string").alias("tag"),
        deterministic_uniform(lit(seed), "doc_id", "text").alias("draw"),
        struct("*").alias("row"),
    )
    return with_memberships(df, classifier, "tag").drop("text")


def _with_copies(memberships_df: DataFrame, fit: RateFit) -> DataFrame:
    rates_df = memberships_df.withColumn("rate", fit.rate(col("posteriors")))
    copies = floor(col("rate") + col("draw"))
    return rates_df.withColumn("copies", copies).drop("draw")


def _distribute_copies(
    df: DataFrame, max_rate: float, chunk_size: int = _FAN_OUT
) -> DataFrame:
    """Split each row's positive ``copies`` into chunks of at most ``chunk_size`` and repartition.

    Larger chunks are distributed first, recursively, so the splitting itself also runs in parallel.
    """
    if max_rate <= chunk_size:
        return df
    coarse_df = _distribute_copies(df, max_rate, chunk_size * _FAN_OUT)
    remaining = sequence(col("copies"), lit(1), lit(-chunk_size))
    chunk = explode(transform(remaining, lambda copies: least(copies, lit(chunk_size))))
    # An explicit partition count stops AQE from coalescing these small partitions.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return coarse_df.select("row", chunk.alias("copies")).repartition(n_partitions)


def _candidate_steps(overlap: np.ndarray, residual: np.ndarray) -> np.ndarray:
    identity = np.eye(len(residual))
    directions = [
        np.linalg.solve(overlap + damping * identity, residual) for damping in _DAMPINGS
    ]
    return np.array(
        [step_size * direction for direction in directions for step_size in _STEP_SIZES]
    )
