"""Test word-based language identification with character n-gram backoff for unseen words."""

import math

import pyarrow as pa
import pytest

from tests.llm.corpus import TEXT_SCHEMA, read_table_rows, table
from tests.support import assert_same_rows, get_physical_plan
from tickmart.llm import queries
from tickmart.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)

LABELLED_SCHEMA = "text string, lang string"
UNSEEN_LOG_PROB = math.log(5e-6 / 2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [("Abcde abcde, ABCDE both", "aa"), ("xyz both", "bb"), ("ммм", "cc")]
    return fit_language_model(
        table(spark, LABELLED_SCHEMA, [*rows, ("qqq", None), (None, "aa")])
    )


def test_scores_are_log_frequencies_of_longest_known_features(model):
    scores, is_known = model.score_words(
        pa.array(["abcde", "both", "abcdq", "qyzq", "qyq", "qqq"])
    )
    # Including padding, aa has 11 5-grams; bb has 9 bigrams and 7 letters.
    expected = [
        [math.log(3 / 4), UNSEEN_LOG_PROB, UNSEEN_LOG_PROB],
        [math.log(1 / 4), math.log(1 / 2), UNSEEN_LOG_PROB],
        [math.log(3 / 11), UNSEEN_LOG_PROB, UNSEEN_LOG_PROB],
        [UNSEEN_LOG_PROB, math.log(1 / 9), UNSEEN_LOG_PROB],
        [UNSEEN_LOG_PROB, math.log(1 / 7), UNSEEN_LOG_PROB],
        [0, 0, 0],
    ]
    assert model.languages == ["aa", "bb", "cc"]
    assert scores.tolist() == [pytest.approx(row, rel=1e-5) for row in expected]
    assert is_known.tolist() == [True] * 5 + [False]


def test_handles_edge_case_texts_without_shuffle(spark, model):
    texts = [None, "", "12 ?! ́", "qqq", "xyz", "xyz", "abcde " * 9 + "xyz " * 200_000]
    docs_df = table(
        spark, f"{TEXT_SCHEMA}, score string", enumerate([*texts, "м" * 300_000])
    )
    result_df = identify_language(docs_df, model)
    assert "Exchange" not in get_physical_plan(result_df)
    assert [(row.lang_pred, round(row.score, 3)) for row in result_df.collect()] == [
        *[("und", 0)] * 3,
        ("aa", 0),
        *[("bb", 1)] * 3,
        ("cc", 1),
    ]


def test_filter_drops_low_scoring_rows_and_preserves_columns(spark, model):
    rows = [(1, "xyz", "own"), (2, "qqq", "own"), (3, "123", "own"), (4, None, None)]
    assert_same_rows(
        filter_by_language_score(
            table(spark, f"{TEXT_SCHEMA}, score string", rows), model
        ),
        rows[:1],
    )


@pytest.mark.parametrize("labelled", [[("abc", "aa")], [("abc", "aa"), ("xyz", "bb")]])
def test_rejects_unknown_script_even_with_few_languages(spark, labelled):
    model = fit_language_model(table(spark, LABELLED_SCHEMA, labelled))
    rows = [(1, "abc"), (2, "abc abc abc 数据"), (3, "数据"), (4, "abc жук жук жук")]
    assert_same_rows(
        filter_by_language_score(table(spark, TEXT_SCHEMA, rows), model), rows[:2]
    )


def test_prunes_rare_features(spark):
    model = fit_language_model(
        table(spark, LABELLED_SCHEMA, [("a " * 99 + "b", "aa")]), 1, 0.05
    )
    assert [len(features) for features in model.features.values()] == [1, 1]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(table(spark, TEXT_SCHEMA), model).isEmpty()
    empty_model = fit_language_model(table(spark, LABELLED_SCHEMA))
    result_df = identify_language(table(spark, TEXT_SCHEMA, [(1, "word")]), empty_model)
    assert_same_rows(result_df, [(1, "word", "und", 0.0)])


def test_held_out_accuracy(spark, small_folder):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(small_folder, "documents")
    }
    rows = queries.languages(spark, small_folder).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100
