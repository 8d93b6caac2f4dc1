"""Test the corpus pipeline end to end and per stage. The email address and texts are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, replace_random_words, generate_text, table
from tickmart.llm.queries import PIECE_MODEL
from tickmart.llm.token_ids import tokenizer_path


def run_pipeline(spark, data_dir, rows):
    table(spark, f"{DOCUMENT_SCHEMA}, score int, row int", rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_pipeline_applies_all_stages(spark, tmp_path):
    texts = {
        n: generate_text(n, 100, "abcdef" if n < 90 else "uvwxyz") for n in range(120)
    }
    texts[119] += " mail a@example.org"
    rows = [
        (n, text, *(("aa", "hot") if n < 90 else ("bb", "rare")))
        for n, text in texts.items()
    ]
    duplicates = [
        rows[100],
        (200, texts[100], None, None),
        (201, replace_random_words(texts[101], 0, 1), "bb", "rare"),
    ]
    invalid_rows = [
        (300, None, "aa", "rare"),
        (301, "12 34", "aa", "rare"),
        (None, "", None, None),
    ]
    result = run_pipeline(spark, tmp_path, rows + duplicates + invalid_rows)

    texts[119] = texts[119].replace("a@example.org", "<EMAIL>")
    decode = SentencePieceProcessor(tokenizer_path(PIECE_MODEL)).decode
    assert all(decode(row.piece_ids) == texts[row.doc_id] for row in result)
    rare_ids = [row.doc_id for row in result if row.source == "rare"]
    assert set(rare_ids) == set(range(90, 120))
    assert 55 <= len(rare_ids) <= 65 and 50 <= len(result) - len(rare_ids) <= 70


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [1, 1, 2, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("pii", [1, 1, 2, 3, 4, None]),
        ("source_mix", [1, 1, 2, 3, 4, None]),
        ("sentencepiece", [1, 1, 2, 3, 4, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, name, ids
):
    rows = [
        *[(1, "twice the same", "aa", "web", 14, 7)] * 2,
        (2, generate_text("long", 50_000), None, None),
        (3, None, "aa", "web"),
        (4, "", None, "web"),
        (None, "no id at all", "aa", None),
    ]
    colliding_columns = (
        "score",
        "row",
        "digest",
        "tag",
        "rate",
        "copies",
        "piece_ids",
        "`a.b`",
    )
    docs_df = table(
        spark,
        ", ".join(
            [DOCUMENT_SCHEMA, *(f"{column} int" for column in colliding_columns)]
        ),
        rows,
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)).collect()
    assert sorted((row.doc_id for row in result), key=str) == ids
    assert name == "sentencepiece" or set(result) <= set(docs_df.collect())


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
