"""Detect and redact PII using only built-in Spark functions, so no Python runs on executors.

A regex finds candidate spans, a validator confirms them, and context words raise or lower their
score. All processing is per row, so there is no shuffle. The patterns use possessive quantifiers
and lookbehinds to run in linear time and avoid stack overflows on any input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tickmart.llm import checksums
from tickmart.llm.arrays import let, prefix_scan
from tickmart.llm.batches import text_or_empty, with_struct_fields

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.35
MIN_SCORE = 0.5

# Context words suggesting that a number is a non-personal identifier.
_NON_PII_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)
# Context words for payment cards and phone numbers, in English, French, German and Spanish.
_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string, score: double, base: boolean>>"
_CHUNK_SIZE = 1024
_NO_WORD_AFTER = "(?![A-Za-z0-9])"
_HEX = "[0-9A-Fa-f]{1,4}"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A match of ``pattern`` that passes ``validate`` starts at ``score``, which is raised near a
    ``context`` word and lowered near a non-PII word. ``base`` matches are reported regardless of
    score. Only texts containing ``needs`` (or a digit, if it is unset) are searched.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    validate: Callable[[Column], Column] | None = None
    base: bool = False
    needs: str | None = None


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "correo", "courriel", "email", "mail"),
        base=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        ("address", "client", "host", "ip", "server"),
        checksums.has_byte_parts,
        base=True,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        0.7,
        _CARD_WORDS,
        lambda value: checksums.passes_luhn(value, 14, 19),
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _PHONE_WORDS,
        lambda value: F.length(checksums.extract_digits(value)).between(10, 15),
        base=True,
        needs="+",
    ),
    Recognizer(
        "iban",
        "[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}"
        "(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)"
        + _NO_WORD_AFTER,
        0.9,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
        checksums.passes_mod_97,
    ),
    # Card numbers in standard digit groupings, which "card" misses if another number is adjacent.
    Recognizer(
        "grouped_card",
        "[0-9](?<![A-Za-z0-9]{2})[0-9]{3}"
        "(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})" + _NO_WORD_AFTER,
        0.6,
        _CARD_WORDS,
        lambda value: checksums.passes_luhn(value, 13, 19),
    ),
    Recognizer(
        "area_code_phone",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.6,
        _PHONE_WORDS,
        needs="(",
    ),
    Recognizer(
        "local_phone",
        "[0-9](?<![A-Za-z0-9.-]{2})[0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}" + _NO_WORD_AFTER,
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        "[0-8](?<![A-Za-z0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}" + _NO_WORD_AFTER,
        0.5,
        ("security", "social", "ssn"),
        lambda value: ~value.rlike("^000|^666|-00-|0000$"),
        needs="-",
    ),
    Recognizer(
        "bank_routing",
        "[0-9](?<![A-Za-z0-9]{2})[0-9]{8}" + _NO_WORD_AFTER,
        0.2,
        ("aba", "bank", "routing"),
        checksums.passes_routing_check,
    ),
    Recognizer(
        "ipv6",
        f"(?<![A-Za-z0-9:])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})"
        + _NO_WORD_AFTER,
        0.6,
        ("address", "client", "host", "ip", "ipv6", "server"),
        lambda value: value.rlike("[0-9]"),
        needs=":",
    ),
)


def find_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``pii_spans`` by running ``detect_spans`` on the full ``text``; empty for null text."""
    return documents.withColumn(
        "pii_spans", detect_spans(text_or_empty("text"), min_score, recognizers)
    )


def redact_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the first span's kind. ``n_chars``, if present, is updated
    when the text changes. All rows and all other values, including null texts, are preserved.
    """

    def redact(text: Column) -> Column:
        return let(
            detect_spans(text, min_score, recognizers),
            lambda spans: when(size(spans) > 0, _replace_spans(text, spans)),
        )

    def build_updates(redacted: Column) -> Column:
        updates = {"text": redacted, "n_chars": F.length(redacted)}
        existing_columns = [name for name in updates if name in documents.columns]
        return struct(
            *(coalesce(updates[name], name).alias(name) for name in existing_columns)
        )

    return with_struct_fields(
        documents, let(let(text_or_empty("text"), redact), build_updates)
    )


def detect_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return the PII spans in a non-null text, sorted by ``start`` and then recognizer ``rank``.

    Offsets are in code points, and ``end`` is exclusive. Each recognizer finds the leftmost
    non-overlapping matches; a match that fails validation is dropped, not retried. Spans that are
    not ``base`` are kept only if they reach ``min_score`` and are not contained in an earlier span.
    """

    def run_recognizers(bound_text: Column, has_digit: Column) -> Column:
        span_arrays = []
        for rank, recognizer in enumerate(recognizers):
            passes_prefilter = (
                bound_text.contains(recognizer.needs) if recognizer.needs else has_digit
            )
            span_arrays.append(
                when(
                    passes_prefilter,
                    _detect_recognizer_spans(bound_text, recognizer, rank),
                )
            )
        spans = flatten(array_compact(array(*span_arrays)))
        return F.filter(spans, lambda span: span["base"] | (span["score"] >= min_score))

    def drop_contained_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: span["base"]
                | (span["end"] > _previous_max_end(max_ends, index)),
            )

        return let(_running_max_end(spans), filter_spans)

    candidates = let(
        text,
        lambda bound_text: let(
            bound_text.rlike("[0-9]"),
            lambda has_digit: run_recognizers(bound_text, has_digit),
        ),
    )
    return let(sort_array(candidates), drop_contained_spans).cast(_SPANS_TYPE)


def _detect_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated, scored spans, or null if the pattern does not match.

    Offsets are prefix sums of the match and gap lengths.
    """

    def build_span(value: Column, end: Column, chunks: Column) -> Column:
        start = end - F.length(value)
        before = _substring_from_chunks(
            chunks, greatest(start - CONTEXT_BEFORE, lit(0)), start
        )
        after = _substring_from_chunks(chunks, end, end + CONTEXT_AFTER)
        context_score = let(
            concat_ws(" ", before, after),
            lambda context: _contains_any_word(context, recognizer.context)
            - _contains_any_word(context, _NON_PII_WORDS),
        )
        score = least(
            greatest(recognizer.score + CONTEXT_WEIGHT * context_score, lit(0)), lit(1)
        )
        fields = {
            "start": start,
            "rank": lit(rank),
            "end": end,
            "kind": lit(recognizer.kind),
            "score": score,
            "base": lit(recognizer.base),
        }
        span = struct(*(field.alias(name) for name, field in fields.items()))
        return when(recognizer.validate(value), span) if recognizer.validate else span

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        ends = prefix_scan(lengths, lambda acc, length: acc + length)
        spans = let(
            _split_into_chunks(text),
            lambda chunks: transform(
                ends, lambda end, index: build_span(matches[index], end, chunks)
            ),
        )
        return F.filter(spans, lambda span: span.isNotNull())

    def locate_if_matched(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0,
            let(gaps, lambda bound_gaps: locate_matches(matches, bound_gaps)),
        )

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_if_matched)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    return (
        text.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int") if words else lit(0)
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of ``end`` over the sorted spans."""
    return prefix_scan(spans["end"], greatest)


def _previous_max_end(max_ends: Column, index: Column) -> Column:
    return coalesce(get(max_ends, index - 1), lit(0))


def _split_into_chunks(text: Column) -> Column:
    """Chunk the text for fast substrings, since seeking to a UTF-8 offset scans from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Return the substring from ``start`` up to ``end``, which may exceed the text length."""
    chunk_indices = sequence(
        (start / _CHUNK_SIZE).cast("int"), (end / _CHUNK_SIZE).cast("int")
    )
    joined_chunks = array_join(
        transform(chunk_indices, lambda index: get(chunks, index)), ""
    )
    return substr(joined_chunks, start % _CHUNK_SIZE + 1, end - start)


def _replace_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(chunks: Column, max_ends: Column) -> Column:
        def redact_segment(span: Column, index: Column) -> Column:
            previous_end = _previous_max_end(max_ends, index)
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            preceding_text = _substring_from_chunks(chunks, previous_end, span["start"])
            return when(
                span["start"] >= previous_end, concat(preceding_text, placeholder)
            )

        trailing_text = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, redact_segment), ""), trailing_text)

    text_chunks = _split_into_chunks(text)
    return let(
        text_chunks,
        lambda chunks: let(
            _running_max_end(spans), lambda max_ends: rebuild_text(chunks, max_ends)
        ),
    )
