"""Tests for the rule ensemble that scores text quality. All low-quality samples are synthetic."""

import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    read_table_rows,
    table,
)
from tests.support import get_physical_plan
from tickmart.llm import queries
from tickmart.llm.quality import (
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    lasso_logistic,
    score_quality,
)
from tickmart.llm.text_statistics import text_statistics

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_statistics_for_short_text(spark):
    text = "BUY now now.\n\n42 | ok\n42 | ok"
    assert spark.range(1).select(text_statistics(lit(text))).first()[
        0
    ].asDict() == pytest.approx(
        {
            "log_words": math.log(10),
            "characters_per_word": 29 / 9,
            "words_per_line": 3,
            "distinct_word_share": 6 / 9,
            "stutter_share": 0,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 1 / 3,
            "capital_runs_per_word": 1 / 9,
            "numbers_per_word": 2 / 9,
            "symbols_per_word": 2 / 9,
        }
    )


def test_score_is_sigmoid_of_intercept_plus_rule_weights(spark):
    short_and_plain = Rule((("log_words", "<=", 1.2), ("symbols_per_word", "<=", 0.0)))
    model = RuleEnsemble(
        -1.0, {short_and_plain: 2.0, Rule((("stutter_share", ">", 0.4),)): -3.0}
    )
    documents = table(
        spark,
        f"{TEXT_SCHEMA}, score string",
        enumerate([None, "a b", "a #", "a a", "a " * 99_999]),
    )
    scored = score_quality(documents, model).collect()
    logits = [1, 1, -1, -2, -4]
    assert [row.score for row in scored] == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in logits]
    )
    assert [row.predicted for row in scored] == [1, 1, 0, 0, 0]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, (200, 12))
    counts = rng.integers(1, 9, 200)
    positives = rng.binomial(counts, 0.2 + 0.6 * features[:, 0] * features[:, 1])
    intercept, weights = lasso_logistic(features, counts, positives, 0.02)
    residuals = (
        counts / (1 + np.exp(-intercept - features @ weights)) - positives
    ) / counts.sum()
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert residuals.sum() == pytest.approx(0, abs=1e-6)
    assert (residuals @ features)[:2] == pytest.approx(-0.02, abs=1e-6)
    assert np.abs(residuals @ features)[2:].max() < 0.02


def test_learns_conjunction_with_few_rules(spark):
    def make_example(seed):
        is_upper, has_symbols = seed % 2, seed // 2 % 2
        text = generate_text(seed, 20 + seed % 30).replace(
            " ", " # " if has_symbols else " "
        )
        return text.upper() if is_upper else text, int(not (is_upper and has_symbols))

    texts, labels = zip(*map(make_example, range(400)))
    label_rows = [
        *enumerate(labels[:300]),
        (0, labels[0]),
        (None, 1),
        (1, None),
        (2, 7),
        (9999, 0),
    ]
    documents = table(
        spark, f"{TEXT_SCHEMA}, label string", enumerate([*texts, *EDGE_CASE_TEXTS])
    )
    model = fit_rule_ensemble(
        documents, table(spark, LABEL_SCHEMA, label_rows), most_examples=250, lasso=0.01
    )
    scored = score_quality(documents, model).collect()
    assert tuple(row.predicted for row in scored[300:400]) == labels[300:]
    assert all(0 <= row.score <= 1 for row in scored)
    assert len(model.weights) <= 5 and any(
        len(rule.conditions) > 1 for rule in model.weights
    )


@pytest.mark.parametrize(("marks", "odds"), [([], 1), ([(1, 1), (2, 1)], 3)])
def test_model_is_intercept_only_without_both_classes(spark, marks, odds):
    documents = table(spark, TEXT_SCHEMA, [(1, "one"), (2, None)])
    model = fit_rule_ensemble(documents, table(spark, LABEL_SCHEMA, marks))
    assert model == RuleEnsemble(math.log(odds), {})
    assert score_quality(table(spark, TEXT_SCHEMA), model).collect() == []


def test_held_out_accuracy(spark, small_folder):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(small_folder, "labels")
    }
    scored = queries.quality_scores(spark, small_folder)
    rows = [row for row in scored.collect() if row.held_out and row.doc_id in labels]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in rows)
        >= 0.95 * len(rows)
        > 50
    )
    assert not re.search("Python|Exchange", get_physical_plan(scored))
