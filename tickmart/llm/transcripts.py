"""Parse raw chat transcripts into turns with a hidden Markov model, and apply a chat template.

Each line has a hidden state: it either starts or continues a turn of some role. The model learns
state transition probabilities and emission probabilities for the line features. Viterbi decoding
combines both, so the role of an unseen speaker name is inferred from the turn order, and a quoted
marker does not start a new turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickmart.llm.arrays import let, numbers, prefix_scan
from tickmart.llm.batches import (
    collect_bounded,
    split_by_cost,
    text_or_empty,
    with_struct_fields,
)
from tickmart.llm.ragged import as_lists, lengths_to_offsets
from tickmart.llm.transcript_lines import (
    FEATURES,
    line_features,
    split_lines,
    strip_speaker_marker,
)
from tickmart.operators.selection import with_pushdown_barrier
from tickmart.session import checkpoint, unique_name

MAX_ROLES = 64
DEFAULT_ROLE = "user"

_WHITESPACE = " \t\r\n"
_LINES_PER_BATCH = 1 << 16
_SMOOTHING = 0.1
# Transitions are counted as an extra feature: the previous line's state, or -1 if there is none.
_PREVIOUS_STATE = len(FEATURES)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State ``2r`` starts a turn of role ``r``; ``2r + 1`` continues it.

    ``emissions`` holds one table per feature, with a row for each of its known ``values`` and a
    final row for out-of-vocabulary values.
    """

    roles: list[str]
    initial: np.ndarray
    transitions: np.ndarray
    values: list[list[str]]
    emissions: list[np.ndarray]

    def decode(self, transcripts: pa.ListArray) -> pa.ListArray:
        """Viterbi-decode the most likely states from line features, vectorized over transcripts."""
        lengths = transcripts.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        scores = self._emitted(transcripts.flatten())
        backpointers = np.zeros(scores.shape, np.uint8)
        offsets_by_length = offsets[np.argsort(-lengths, kind="stable")]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))
        scores[offsets_by_length[: n_active[0]]] += self.initial
        for step in range(1, len(n_active) - 1):
            rows = offsets_by_length[: n_active[step]] + step
            path_scores = scores[rows - 1][:, :, None] + self.transitions
            backpointers[rows] = path_scores.argmax(axis=1)
            scores[rows] += path_scores.max(axis=1)
        states = scores.argmax(axis=1).astype(np.int32)
        for step in range(len(n_active) - 2, 0, -1):
            rows = offsets_by_length[: n_active[step]] + step
            states[rows - 1] = backpointers[rows, states[rows]]
        return as_lists(states, offsets)

    def _emitted(self, lines: pa.ListArray) -> np.ndarray:
        scores = np.zeros((len(lines), len(self.initial)))
        for feature, (values, table) in enumerate(zip(self.values, self.emissions)):
            rows = pc.index_in(
                pc.list_element(lines, feature), pa.array(values, pa.string())
            )
            scores += table[rows.fill_null(len(values)).to_numpy()]
        return scores


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def fit_transcript_model(
    labelled: DataFrame, least_share: float = 1e-3
) -> TranscriptModel:
    """Fit the HMM by counting states and features in rows with ``text`` and ``line_roles``.

    ``line_roles`` has one element per line: the role if the line starts a turn, otherwise null.
    Lines before the first turn and rows with null labels are ignored. To bound the model size, a
    feature value is kept for a state only if it occurs in multiple transcripts and in at least
    ``least_share`` of that state's lines. With no training data, the only role is ``user`` and
    every transcript is a single turn.
    """
    df = labelled.select(text_or_empty("text").alias("text"), "line_roles")
    roles_df = df.select(explode("line_roles").alias("role")).dropna().distinct()
    roles = sorted(collect_bounded(roles_df, MAX_ROLES, "roles")[0].to_pylist()) or [
        DEFAULT_ROLE
    ]
    counts = checkpoint(_count_features(df, roles))
    states = range(2 * len(roles))

    transitions_pdf = (
        counts.where(col("feature") == _PREVIOUS_STATE).toArrow().to_pandas()
    )
    transition_counts = _build_count_table(transitions_pdf, states).reindex(
        [str(state) for state in (*states, -1)], fill_value=0
    )
    state_counts = transition_counts.sum().to_numpy()
    is_frequent = col("recurs") & (
        col("count") >= get(numbers(least_share * state_counts), "state")
    )
    frequent = (
        counts.where((col("feature") < _PREVIOUS_STATE) & is_frequent)
        .toArrow()
        .to_pandas()
    )
    tables = [
        _build_count_table(frequent[frequent["feature"] == i], states)
        for i in range(len(FEATURES))
    ]
    emissions = [
        np.vstack([table, state_counts - table.sum()]) + _SMOOTHING for table in tables
    ]

    # A turn can start from any state, but can only continue from a state with the same role.
    continuation_mask = np.kron(np.eye(len(roles) + 1, len(roles)), [[0, 1], [0, 1]])[
        :-1
    ]
    weights = (
        transition_counts.to_numpy()
        + continuation_mask
        + _SMOOTHING * (np.array(states) % 2 == 0)
    )
    *transitions, initial = _log_probabilities(weights, axis=1)
    return TranscriptModel(
        roles,
        initial,
        np.array(transitions),
        [table.index.tolist() for table in tables],
        [_log_probabilities(table, axis=0) for table in emissions],
    )


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add ``turns``, each with a ``role`` and its trimmed ``text`` without the speaker marker.

    Every line of the input ``text`` belongs to exactly one turn. A null or blank text has no turns.
    Rows are parsed independently, so no shuffle is needed.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in split_by_cost(
                batch.value_lengths().to_numpy() + 1, _LINES_PER_BATCH
            ):
                yield model.decode(batch[row_slice])

    text = btrim(text_or_empty("text"), lit(_WHITESPACE))
    lines_col, features_col, states_col = map(
        unique_name, ("_lines", "_features", "_states")
    )
    lines_df = transcripts.withColumn(
        lines_col, when(text == "", array()).otherwise(split_lines(text))
    )
    return (
        with_pushdown_barrier(lines_df, **{features_col: line_features(col(lines_col))})
        .withColumn(states_col, arrow_udf(decode, "array<int>")(features_col))
        .withColumn(
            "turns", _assemble_turns(col(lines_col), col(states_col), model.roles)
        )
        .drop(lines_col, features_col, states_col)
    )


def render_turns(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``rendered`` text of ``turns``, and ``trained_spans`` for loss masking.

    Spans are measured in code points, from the start of a trained role's text to the end of its
    closing delimiter. Template delimiters inside a turn are escaped with a space after their first
    character, so text cannot inject a turn. A null role defaults to ``user``, a null text is
    treated as empty, and a null ``turns`` array renders as an empty string.
    """

    def escape_delimiters(value: Column) -> Column:
        for delimiter in (template.opening, template.closing):
            value = replace(
                value, lit(delimiter), lit(f"{delimiter[0]} {delimiter[1:]}")
            )
        return value

    def format_turn(turn: Column) -> Column:
        role = escape_delimiters(coalesce(turn["role"], lit(DEFAULT_ROLE)))
        text = escape_delimiters(coalesce(turn["text"], lit("")))
        return struct(
            concat(lit(template.opening), role, lit("\n")).alias("head"),
            concat(text, lit(f"{template.closing}\n")).alias("body"),
            (role == template.trained_role).alias("trained"),
        )

    def render(parts: Column) -> Column:
        def get_span(part: Column, end: Column) -> Column:
            bounds = (end - length(part["body"])).alias("start"), (end - 1).alias("end")
            return when(part["trained"], struct(*bounds))

        turn_texts = transform(parts, lambda part: concat(part["head"], part["body"]))
        ends = prefix_scan(
            transform(turn_texts, lambda turn: length(turn)), lambda a, b: a + b
        )
        spans = F.filter(zip_with(parts, ends, get_span), lambda span: span.isNotNull())
        return struct(
            array_join(turn_texts, "").alias("rendered"), spans.alias("trained_spans")
        )

    parts = coalesce(transform("turns", format_turn), array())
    return with_struct_fields(conversations, let(parts, render))


def _count_features(df: DataFrame, roles: list[str]) -> DataFrame:
    """Count each (``feature``, ``value``, ``state``) and flag those seen in multiple texts."""
    labels = col("line_roles")

    def encode_state(turn_start: Column, i: Column) -> Column:
        role_idx = array_position(lit(roles), get(labels, turn_start)) - 1
        return (2 * role_idx + (i > turn_start).cast("int")).cast("int")

    turn_starts = transform(
        labels, lambda role, i: when(role.isNull(), -1).otherwise(i)
    )
    states = transform(prefix_scan(turn_starts, greatest), encode_state)

    def label_lines(features: Column, line_states: Column) -> Column:
        def label_line(values: Column, i: Column) -> Column:
            previous_state = coalesce(get(line_states, i - 1), lit(-1)).cast("string")
            all_values = array_append(values, previous_state)
            return struct(
                get(line_states, i).alias("state"), all_values.alias("values")
            )

        return transform(features, label_line)

    features = line_features(split_lines(col("text")))
    observations = inline_outer(
        let(states, lambda line_states: label_lines(features, line_states))
    )
    lines = df.withColumn("transcript", xxhash64("text")).select(
        "transcript", observations
    )
    exploded = lines.select(
        "transcript", "state", posexplode("values").alias("feature", "value")
    )
    grouped = exploded.where(col("state").isNotNull()).groupBy(
        "feature", "value", "state"
    )
    in_multiple_texts = F.min("transcript") != F.max("transcript")
    return grouped.agg(count("*").alias("count"), in_multiple_texts.alias("recurs"))


def _assemble_turns(lines: Column, states: Column, roles: list[str]) -> Column:
    def assemble(parts: Column) -> Column:
        def build_turn(turn_start: Column, i: Column) -> Column:
            start = turn_start["place"]
            stop = coalesce(
                get(parts["openings"], i + 1)["place"], size(parts["lines"])
            )

            def get_line_text(line_idx: Column) -> Column:
                line = parts["lines"][line_idx]
                return when(line_idx == start, strip_speaker_marker(line)).otherwise(
                    line
                )

            text = array_join(transform(sequence(start, stop - 1), get_line_text), "\n")
            role = lit(roles)[(turn_start["state"] / 2).cast("int")]
            return struct(
                role.alias("role"), btrim(text, lit(_WHITESPACE)).alias("text")
            )

        return transform(parts["openings"], build_turn)

    indexed_states = transform(
        states, lambda state, i: struct(state.alias("state"), i.alias("place"))
    )
    turn_starts = F.filter(indexed_states, lambda line: line["state"] % 2 == 0)
    return let(struct(lines.alias("lines"), turn_starts.alias("openings")), assemble)


def _build_count_table(counts: pd.DataFrame, states: range) -> pd.DataFrame:
    table = counts.pivot(index="value", columns="state", values="count")
    return table.reindex(columns=states).astype(float).fillna(0.0)


def _log_probabilities(weights: np.ndarray, axis: int) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(weights / weights.sum(axis=axis, keepdims=True))
