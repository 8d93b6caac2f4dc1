"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean over its known 5-grams, falling back to 4-grams and so
on down to single letters. See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from tickmart.llm.batches import (
    collect_bounded,
    text_or_empty,
    split_by_bytes,
    with_text_columns,
)
from tickmart.llm.ragged import parent_indices, utf8_bytes
from tickmart.llm.words import (
    hash_strings,
    hash_windows,
    extract_letter_runs,
    splitmix64_mix,
)
from tickmart.session import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MAX_MODEL_ROWS = 5_000_000

# A feature's order is its character n-gram length, or this sentinel for a whole word.
_WORD_FEATURE_ORDER = 0


@dataclass(frozen=True)
class LanguageModel:
    """Feature vocabularies and per-language log frequencies, keyed by n-gram order."""

    languages: list[str]
    features: dict[int, pd.Index]
    log_frequencies: dict[int, np.ndarray]

    def score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language log frequencies and whether any of its features is known.

        Words with no known features get a row of zeros.
        """
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        unscored = np.arange(len(words))
        for order in sorted(
            self.features, key=lambda order: (order != _WORD_FEATURE_ORDER, -order)
        ):
            word_idx, hashes = _extract_features(words.take(unscored), order)
            feature_idx = self.features[order].get_indexer(hashes)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            n_known = np.bincount(word_idx, minlength=len(unscored))
            for lang_idx, column in enumerate(self.log_frequencies[order].T):
                sums = np.bincount(word_idx, column[feature_idx], len(unscored))
                scores[unscored, lang_idx] = sums / np.maximum(n_known, 1)
            unscored = unscored[n_known == 0]
        return scores, np.bincount(unscored, minlength=len(words)) == 0

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and a confidence score.

        The score is the language's probability times the fraction of known words, because
        probabilities alone sum to 1 even for a text in an unknown script.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        if not self.languages:
            return labels.take(np.zeros(len(texts), int)), np.zeros(len(texts))
        words = extract_letter_runs(texts)
        totals = words.total(np.column_stack(self.score_words(words.distinct)))
        n_words = np.maximum(words.counts, 1)
        n_known = totals[:, -1]
        # Words are far from independent, so n of them count as sqrt(n) observations.
        logits = totals[:, :-1] / np.sqrt(n_words)[:, None]
        probability = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        label_idx = np.where(
            words.counts > 0, logits.argmax(axis=1), len(self.languages)
        )
        return labels.take(label_idx), probability * n_known / n_words


def fit_language_model(
    labelled: DataFrame, longest_gram: int = 5, least_frequency: float = 5e-6
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of every ``text`` with a non-null ``lang``.

    Features with a relative frequency below ``least_frequency`` within their language and order are
    pruned, which bounds the model size for any corpus. Missing features are smoothed to half that
    threshold. Duplicate rows are counted each time; texts without letters are ignored.
    """
    texts_df = labelled.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    words_df = texts_df.mapInArrow(_count_words, "lang string, word string, n long")
    words_df = words_df.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts_df = words_df.mapInArrow(
        lambda batches: _count_features(batches, longest_gram),
        "lang string, order long, feature long, n long",
    )
    counts_df = checkpoint(
        counts_df.groupBy("lang", "order", "feature").agg(F.sum("n").alias("n"))
    )
    totals = counts_df.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    totals = collect_bounded(
        totals, MAX_LANGUAGES * (longest_gram + 1), "languages and orders"
    )
    if not totals.num_rows:
        return LanguageModel([], {}, {})
    frequent_df = (
        counts_df.join(
            broadcast(counts_df.sparkSession.createDataFrame(totals)), ["lang", "order"]
        )
        .select(
            "lang", "order", "feature", (col("n") / col("total")).alias("frequency")
        )
        .where(col("frequency") >= least_frequency)
    )
    frequent_pdf = collect_bounded(
        frequent_df, MAX_MODEL_ROWS, "frequent features"
    ).to_pandas()
    languages = sorted(set(totals["lang"].to_pylist()))
    features, log_frequencies = {}, {}
    for order, group in frequent_pdf.groupby("order"):
        table = group.pivot(index="feature", columns="lang", values="frequency")
        table = table.reindex(columns=languages).fillna(least_frequency / 2)
        features[int(order)] = table.index
        log_frequencies[int(order)] = np.log(table.to_numpy(np.float32))
    return LanguageModel(languages, features, log_frequencies)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties go to the first language in sorted order, so a text in an unknown script gets
    that language with a score of 0. Does not require a shuffle.
    """
    return with_text_columns(
        documents,
        "text",
        "lang_pred string, score double",
        lambda texts: map(model.predict, texts),
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows whose language score is positive and at least ``min_score``."""
    df = documents.select("text", struct("*").alias("row"))
    meets_threshold = (col("score") > 0) & (col("score") >= min_score)
    return identify_language(df, model).where(meets_threshold).select("row.*")


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature of the given order."""
    if order == _WORD_FEATURE_ORDER:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    if order > 1:
        words = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    utf32_bytes = utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le")
    hashes = hash_windows(
        splitmix64_mix(np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)), order
    )
    word_idx = parent_indices(pc.utf8_length(words).to_numpy())
    within_word = word_idx[: len(hashes)] == word_idx[order - 1 :]
    return word_idx[: len(hashes)][within_word], hashes[within_word].view(np.int64)


def _split_by_language(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], language))
            for chunk in split_by_bytes(rows[column]):
                yield language, rows[chunk]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, rows in _split_by_language(batches, "text"):
        words = extract_letter_runs(rows["text"])
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        columns = [pa.repeat(language, len(counts)), words.distinct, counts]
        yield pa.record_batch(columns, names=["lang", "word", "n"])


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    for language, rows in _split_by_language(batches, "word"):
        for order in range(longest_gram + 1):
            word_idx, hashes = _extract_features(rows["word"], order)
            codes, features = pd.factorize(hashes)
            counts = np.bincount(codes, rows["n"].to_numpy()[word_idx]).astype(np.int64)
            keys = [pa.repeat(key, len(counts)) for key in (language, order)]
            yield pa.record_batch(
                [*keys, features, counts], names=["lang", "order", "feature", "n"]
            )
