"""Queries that run each operator on a full table in a data directory, with standard settings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tickmart.llm import impact_search, language, mixing, personal_data, pieces, quality
from tickmart.llm.domains import fit_domain_classifier
from tickmart.llm.embedding_dedup import find_near_duplicate_vectors
from tickmart.llm.near_dedup import find_near_duplicates
from tickmart.llm.tables import new_output_folder, read_corpus_table
from tickmart.llm.token_files import read_token_files, write_token_files
from tickmart.llm.token_ids import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document.

    The files are left in a new directory on shared storage, because the result reads from them.
    """
    output_dir = new_output_folder(spark, "token_files")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(documents, output_dir, tokenizer_path(BYTE_TOKENIZER))
    stored = read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of five folds from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = language.fit_language_model(documents.where(~held_out))
    predictions = language.identify_language(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = pieces.encode_pieces(
        documents, pieces.PieceModel.load(tokenizer_path(PIECE_MODEL))
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top 5 other vectors by quantized inner product."""
    vectors = impact_search.quantise(read_corpus_table(spark, data_dir, "embeddings"))
    index = impact_search.build_impact_index(vectors)
    query_vectors = vectors.where(col("vec_id") % 50 == 0)
    return impact_search.search_top_k(index, query_vectors, k=5, skip_own_id=True)


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's duplicate links and cluster, at cosine similarity 0.98 per label."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "cluster_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts that balance tokens across sources.

    ``posteriors`` are ordered by source name.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(documents, fit_domain_classifier(documents))
    return mix_plan.withColumnRenamed("tag", "source")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base PII kind, a hash of those spans, and all spans."""
    annotated = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    spans = col("pii_spans")

    def count_spans(kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [
        recognizer.kind for recognizer in personal_data.RECOGNIZERS if recognizer.base
    ]
    return annotated.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(F.filter(spans, lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one of four folds from training."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, of=4)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scored = quality.score_quality(
        documents, quality.fit_rule_ensemble(documents, labels)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL that the tests compare the named query against."""
    return (
        Path(__file__)
        .with_name("sql")
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
