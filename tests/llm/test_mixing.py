"""Test that fitted sampling rates give each domain its target share of the expected tokens."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpus import TEXT_SCHEMA, generate_text, table
from tests.support import assert_same_rows, get_physical_plan
from tickmart.llm import queries
from tickmart.llm.domains import fit_domain_classifier, with_memberships
from tickmart.llm.mixing import MixTarget, fit_rates, resample_documents

SOURCE_TEXT_SCHEMA = f"{TEXT_SCHEMA}, source string"
MEMBERSHIP_SCHEMA = "n_tokens long, posteriors array<double>"
SOURCE_ALPHABETS = {"code": "abc", "news": "klm", "web": "xyz"}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (n, generate_text(n, 300, alphabet), source)
        for source, alphabet in SOURCE_ALPHABETS.items()
        for n in range(60)
    ]
    return fit_domain_classifier(
        table(spark, SOURCE_TEXT_SCHEMA, [*rows, (0, "x", None)]), "source", 30
    )


def fit_mixture_rates(spark, rows, target):
    memberships_df = table(spark, MEMBERSHIP_SCHEMA, rows).coalesce(2)
    fit = fit_rates(memberships_df, sorted(target.weights), target)
    rates = [
        row[0] for row in memberships_df.select(fit.rate(col("posteriors"))).collect()
    ]
    return fit, np.array(rates)


def test_posteriors_combine_text_and_source_label(spark, classifier):
    news_text = generate_text("unseen", 200, "klm")
    rows = [
        (1, news_text, None),
        (2, news_text, "web"),
        (3, None, "web"),
        (4, "", "new"),
        (5, news_text * 500, None),
    ]
    result_df = with_memberships(
        table(spark, f"{SOURCE_TEXT_SCHEMA}, posteriors int", rows),
        classifier,
        "source",
    )
    assert [
        (row.n_tokens, np.round(row.posteriors, 2).tolist())
        for row in result_df.collect()
    ] == [
        (200, [0, 1, 0]),
        (200, [0, 1, 0]),
        (0, [0, 0, 0.99]),
        (0, [0.33, 0.33, 0.33]),
        (99_501, [0, 1, 0]),
    ]


def test_classifier_learns_domains_from_sample_of_duplicate_texts(spark):
    texts = {
        source: generate_text(source, 300, alphabet)
        for source, alphabet in SOURCE_ALPHABETS.items()
    }
    rows = [(n, text, source) for source, text in texts.items() for n in range(1000)]
    classifier = fit_domain_classifier(
        table(spark, SOURCE_TEXT_SCHEMA, rows), "source", 30
    )
    result_df = with_memberships(
        table(spark, TEXT_SCHEMA, enumerate(texts.values())), classifier
    )
    assert (
        np.round([row.posteriors for row in result_df.collect()], 2).tolist()
        == np.eye(3).tolist()
    )


def test_rates_converge_to_unique_solution(spark):
    # The rates r and s solve 100 (0.9 r + 0.2 s) = 100 and 100 (0.1 r + 0.8 s) = 300.
    rows = [(100, [0.9, 0.1]), (100, [0.2, 0.8])]
    _, rates = fit_mixture_rates(spark, rows, MixTarget({"a": 1, "b": 3}, tokens=400))
    assert rates == pytest.approx([2 / 7, 26 / 7], abs=1e-3)


def test_meets_targets_when_many_rates_are_zero(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.5, 0.3, 0.3], 500)
    tokens = rng.integers(0, 900, 500)
    rows = zip(tokens.tolist(), posteriors.tolist())
    fit, rates = fit_mixture_rates(
        spark, rows, MixTarget({"a": 0.3, "b": 0.5, "c": 0.2})
    )
    assert rates.min() == 0 and (rates == 0).mean() > 0.3 and 1 < len(fit.steps) <= 8
    assert (rates * tokens) @ posteriors / tokens.sum() == pytest.approx(
        [0.3, 0.5, 0.2], abs=1e-4
    )


def test_infeasible_target_returns_least_squares_solution(spark, caplog):
    _, rates = fit_mixture_rates(
        spark, [(10, [0.5, 0.5]), (10, [0.0, 1.0])], MixTarget({"a": 1, "b": 0})
    )
    assert rates == pytest.approx([2, 0], abs=0.1) and "cannot be met" in caplog.text


@pytest.mark.parametrize("tokens", [[10, 990], [19] + [999] * 19, [1, 10**10]])
def test_rare_domain_meets_target(spark, caplog, tokens):
    rows = zip(tokens, np.eye(len(tokens)).tolist())
    _, rates = fit_mixture_rates(
        spark, rows, MixTarget({str(n): 1 for n in range(len(tokens))})
    )
    assert rates * tokens / sum(tokens) == pytest.approx(1 / len(tokens), abs=1e-4)
    assert "cannot be met" not in caplog.text


def test_rare_domain_meets_target_with_slightly_overlapping_posteriors(spark):
    rng = np.random.default_rng(0)
    posteriors = np.vstack([rng.dirichlet([5, 5, 0.02], 500), [0.005, 0.005, 0.99]])
    tokens = np.append(rng.integers(0, 90_000, 500), 1)
    rows = zip(tokens.tolist(), posteriors.tolist())
    _, rates = fit_mixture_rates(spark, rows, MixTarget({"a": 1, "b": 1, "c": 2}))
    shares = (rates * tokens) @ posteriors / tokens.sum()
    assert shares == pytest.approx([0.25, 0.25, 0.5], abs=1e-4)


def test_rates_are_capped_at_configured_maximum(spark, caplog):
    rows = [(10, [1.0, 0.0]), (990, [0.0, 1.0])]
    _, rates = fit_mixture_rates(spark, rows, MixTarget({"a": 1, "b": 1}, most_rate=4))
    assert (
        rates == pytest.approx([4, 500 / 990], abs=1e-3)
        and "cannot be met" in caplog.text
    )


def test_upsamples_rare_source_to_target_share(spark, classifier):
    sources = ["web"] * 899 + ["news"] * 100 + ["code"]
    rows = [
        (n, generate_text(-n, 30, SOURCE_ALPHABETS[source]), source)
        for n, source in enumerate(sources)
    ]
    actual = resample_documents(
        table(spark, SOURCE_TEXT_SCHEMA, rows).coalesce(2), classifier
    ).collect()
    source_counts = Counter(row.source for row in actual)
    assert [source_counts[source] for source in SOURCE_ALPHABETS] == pytest.approx(
        [333] * 3, abs=35
    )


def test_upsampled_rows_have_exact_counts_and_span_partitions(spark, classifier):
    rows = [
        (n, generate_text(n, 30, alphabet), source)
        for n, (source, alphabet) in enumerate(SOURCE_ALPHABETS.items())
    ]
    docs_df = table(spark, SOURCE_TEXT_SCHEMA, rows).coalesce(1)
    target = MixTarget({"code": 5000, "news": 17, "web": 16}, tokens=30 * 5033)
    actual = (
        resample_documents(docs_df, classifier, target)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in actual) == dict(zip(rows, [5000, 17, 16]))
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


def test_downsamples_dominant_domain_without_modifying_rows(spark, classifier):
    sources = ["web"] * 400 + ["news"] * 100 + ["code"] * 100
    rows = [
        (n, generate_text(-n, 30, SOURCE_ALPHABETS[source]), None, source)
        for n, source in enumerate(sources)
    ]
    resampled_df = resample_documents(
        table(spark, f"{SOURCE_TEXT_SCHEMA}, copies string", rows).coalesce(2),
        classifier,
    )
    actual = resampled_df.collect()
    assert set(map(tuple, actual)) <= set(rows) and "Exchange" not in get_physical_plan(
        resampled_df
    )
    assert list(Counter(row.copies for row in actual).values()) == pytest.approx(
        [200] * 3, abs=25
    )


def test_resampling_is_noop_without_domains(spark):
    rows = [(1, "text", None), (1, "text", None), (None, None, None)]
    docs_df = table(spark, SOURCE_TEXT_SCHEMA, rows)
    assert_same_rows(resample_documents(docs_df, fit_domain_classifier(docs_df)), rows)


@pytest.mark.parametrize("weights", [{"other": 1}, {"a": -1, "b": 2}, {"a": 0}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixTarget(weights).totals(["a", "b"], 10)


def test_query_balances_sources(spark, small_folder):
    rows = queries.source_mix(spark, small_folder).collect()
    expected_tokens = sum(
        row.rate * row.n_tokens * np.array(row.posteriors) for row in rows
    )
    shares = expected_tokens / sum(row.n_tokens for row in rows)
    assert shares == pytest.approx(1 / len({row.source for row in rows}), abs=1e-4)
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
