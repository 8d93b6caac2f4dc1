"""Soft classification of documents into domains, using naive Bayes over hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, transform, when

from tickmart.llm.arrays import let, numbers, total
from tickmart.llm.batches import (
    collect_bounded,
    sum_over_batches,
    text_or_empty,
    split_by_bytes,
    deterministic_uniform,
    with_text_columns,
)
from tickmart.llm.ragged import rows_as_lists
from tickmart.llm.words import EncodedWords, hash_strings, split_at_whitespace

MAX_DOMAINS = 1000


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model: domains, empirical class priors and log probabilities per hash bucket."""

    domains: list[str]
    shares: np.ndarray
    log_chances: np.ndarray

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and per-domain likelihoods, scaled to a maximum of 1."""
        words = split_at_whitespace(texts)
        log_likelihoods = words.total(
            self.log_chances[_hash_to_buckets(words, len(self.log_chances))]
        )
        # Words are far from independent, so n of them count as sqrt(n) observations.
        log_likelihoods /= np.sqrt(np.maximum(words.counts, 1))[:, None]
        row_max = log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
        return words.counts, np.exp(log_likelihoods - row_max)


def fit_domain_classifier(
    labelled: DataFrame,
    domain: str = "source",
    examples_per_domain: int = 2000,
    slots: int = 8192,
) -> DomainClassifier:
    """Train a classifier on ``text``, using the non-null values of column ``domain`` as labels.

    Class priors use all rows. Word counts use a sample of about ``examples_per_domain`` texts per
    domain, or all texts of a smaller domain. Rows are sampled by the hash of ``doc_id`` and text,
    so a large group of duplicates neither dominates the sample nor is excluded from it.
    """
    labelled_df = labelled.select(
        "doc_id",
        col(domain).cast("string").alias("domain"),
        text_or_empty("text").alias("text"),
    ).where(col("domain").isNotNull())
    counts_df = labelled_df.groupBy("domain").count()
    domain_counts = collect_bounded(counts_df, MAX_DOMAINS, "domains").sort_by("domain")
    domains = domain_counts["domain"].to_pylist()
    sizes = domain_counts["count"].to_numpy()
    domain_index = _domain_index(domains, col("domain"))
    sample_rate = get(numbers(examples_per_domain / sizes), domain_index)
    sample_df = labelled_df.where(deterministic_uniform("doc_id", "text") < sample_rate)

    def count_words(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(slots * len(domains))
        for row_slice in split_by_bytes(batch["text"]):
            words = split_at_whitespace(batch["text"][row_slice])
            word_domains = np.repeat(batch["place"][row_slice].to_numpy(), words.counts)
            flat_indices = (
                _hash_to_buckets(words, slots)[words.codes] * len(domains)
                + word_domains
            )
            counts += np.bincount(flat_indices, minlength=len(counts))
        return counts.reshape(slots, len(domains))

    examples = sample_df.select("text", domain_index.alias("place"))
    counts = sum_over_batches(examples, (slots, len(domains)), count_words)
    # Smooth each domain toward the pooled distribution, with a total pseudo-count of ``slots``.
    pooled_probs = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + slots)
    probs = (counts + slots * pooled_probs) / (counts.sum(axis=0) + slots)
    return DomainClassifier(
        domains, sizes / max(sizes.sum(), 1), np.log(probs, dtype=np.float32)
    )


def with_memberships(
    documents: DataFrame,
    classifier: DomainClassifier,
    tag: str | None = None,
    trust: float = 0.99,
) -> DataFrame:
    """Add ``n_tokens``, the word count of the full ``text``, and its domain ``posteriors``.

    If column ``tag`` names a known domain, that domain gets ``trust`` of the prior mass, which the
    text must outweigh. The rest is spread uniformly, as weighting it by class priors would fill a
    large domain's target with other domains' documents. Untagged rows use the class priors. Null or
    empty text has no tokens and keeps its prior. With no known domains, the posteriors are empty.
    """
    if not 0 <= trust < 1:
        raise ValueError("trust must be at least 0 and below 1")

    def classify(slices: Iterator[pa.Array]) -> Iterator[tuple]:
        for n_tokens, likelihoods in map(classifier.likelihoods, slices):
            yield n_tokens, rows_as_lists(likelihoods)

    def apply_priors(tag_index: Column) -> Column:
        def multiply_by_prior(likelihood: Column, domain_index: Column) -> Column:
            base_prior = (1 - trust) / max(len(classifier.domains), 1)
            tag_prior = when(domain_index == tag_index, trust + base_prior).when(
                tag_index >= 0, base_prior
            )
            return likelihood * tag_prior.otherwise(
                numbers(classifier.shares)[domain_index]
            )

        return transform("posteriors", multiply_by_prior)

    def normalize(weights: Column) -> Column:
        return let(
            total(weights),
            lambda weight_sum: transform(weights, lambda x: x / weight_sum),
        )

    schema = "n_tokens long, posteriors array<double>"
    tag_value = (col(tag) if tag else lit(None)).cast("string")
    posteriors = let(
        let(_domain_index(classifier.domains, tag_value), apply_priors), normalize
    )
    classified_df = with_text_columns(documents, "text", schema, classify)
    return classified_df.withColumn("posteriors", posteriors)


def _domain_index(domains: list[str], name: Column) -> Column:
    return (array_position(lit(domains).cast("array<string>"), name) - 1).cast("int")


def _hash_to_buckets(words: EncodedWords, slots: int) -> np.ndarray:
    return (hash_strings(pc.utf8_lower(words.distinct)) % np.uint64(slots)).astype(
        np.int64
    )
