"""Five-stage pipeline that turns raw documents into a source-balanced, tokenised training corpus.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Every
stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.llm.domains import fit_domain_classifier
from tickmart.llm.language import fit_language_model, filter_by_language_score
from tickmart.llm.mixing import resample_documents
from tickmart.llm.near_dedup import drop_near_duplicates
from tickmart.llm.personal_data import redact_personal_data
from tickmart.llm.pieces import PieceModel, encode_pieces
from tickmart.llm.queries import PIECE_MODEL
from tickmart.llm.tables import new_output_folder, read_corpus_table
from tickmart.llm.token_ids import tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose best language score is below 0.5.

    The language model is trained on the labelled documents in ``sf_dir``. If there are no labels,
    filtering is skipped and all documents are returned.
    """
    model = fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    return filter_by_language_score(docs, model) if model.languages else docs


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping all rows. Null and PII-free texts are unchanged."""
    return redact_personal_data(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source has an equal expected share of the original token count.

    Documents without a source are attributed to sources based on their text. If no document has a
    source, the rows are returned unchanged.
    """
    return resample_documents(docs, fit_domain_classifier(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs. Null and empty texts yield no tokens."""
    encoded_df = encode_pieces(docs, PieceModel.load(tokenizer_path(PIECE_MODEL)))
    return encoded_df.select(
        "doc_id", "lang", "source", "piece_ids", "n_pieces", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("source_mix", balance_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    recomputes at most part of one stage. Empty input produces an empty result.
    """
    output_dir = new_output_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs
