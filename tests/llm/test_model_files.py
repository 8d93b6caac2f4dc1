"""Test that models give the same results after a save/load round trip. All texts are synthetic."""

import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text, table
from tickmart.llm.domains import fit_domain_classifier, with_memberships
from tickmart.llm.language import fit_language_model, identify_language
from tickmart.llm.model_files import load_model, save_model
from tickmart.llm.quality import Rule, RuleEnsemble
from tickmart.llm.transcripts import fit_transcript_model, parse_transcripts

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, line_roles array<string>"
ROLES = ["user", None, "assistant"]
EXAMPLES = [
    (
        n,
        f"Q: {generate_text(n, 20, alphabet)}\nand more\nA: {generate_text(-n, 20, alphabet)}",
        alphabet,
        alphabet,
        None,
        ROLES,
    )
    for alphabet in ("abc", "äöü")
    for n in range(10)
]


@pytest.mark.parametrize("examples", [EXAMPLES, []], ids=["fitted", "empty"])
@pytest.mark.parametrize(
    ("fit", "apply"),
    [
        (fit_language_model, identify_language),
        (fit_domain_classifier, with_memberships),
        (fit_transcript_model, parse_transcripts),
    ],
)
def test_loaded_model_matches_original_predictions(
    spark, tmp_path, fit, apply, examples
):
    model = fit(table(spark, LABELLED_SCHEMA, examples).coalesce(1))
    path = f"{tmp_path}/model.npz"
    save_model(model, path)
    docs_df = table(
        spark, LABELLED_SCHEMA, [*EXAMPLES, *enumerate(EDGE_CASE_TEXTS)]
    ).coalesce(1)
    assert apply(docs_df, load_model(path)).collect() == apply(docs_df, model).collect()


def test_rule_ensemble_round_trips_and_is_not_overwritten(tmp_path):
    rule = Rule((("log_words", ">", 1 / 3), ("stutter_share", "<=", 1e-17)))
    model = RuleEnsemble(-0.1, {rule: 2 / 7})
    path = f"file:{tmp_path}/quality rules.npz"
    save_model(model, path)
    with pytest.raises(FileExistsError):
        save_model(RuleEnsemble(0.0, {}), path)
    assert load_model(path) == model
