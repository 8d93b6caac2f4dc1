"""Split chat transcripts into lines and extract per-line features for speaker detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    element_at,
    get,
    length,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    right,
    split,
    substr,
    transform,
    when,
    zip_with,
)

from tickmart.llm.arrays import let, prefix_scan

FEATURES = ("speaker", "style", "previous_line", "ending", "length")

_SPEAKER_NAME_PATTERN = r"\p{L}[\p{L}0-9_]{0,23}+(?: [\p{L}0-9_]{1,24}+)?"
_TIMESTAMP_PATTERN = r"(?:\[[0-9][0-9:/ -]{3,18}\] )?"
# Candidate speaker markers at the start of a line: <|user|>, [User], **User:**, ### User or User:
_MARKER_PATTERN = (
    rf"^{_TIMESTAMP_PATTERN}(?:<\|?{_SPEAKER_NAME_PATTERN}\|?>|\[{_SPEAKER_NAME_PATTERN}\]:?|\*\*{_SPEAKER_NAME_PATTERN}:?\*\*:?|#{{1,4}} ?{_SPEAKER_NAME_PATTERN}(?::|$)"
    rf"|{_SPEAKER_NAME_PATTERN}:(?= |$)) ?"
)


def split_lines(text: Column) -> Column:
    """Split a text into lines, dropping the line terminators."""
    return split(text, r"\r?\n")


def strip_speaker_marker(line: Column) -> Column:
    """Remove any leading text that matches the speaker marker pattern."""
    return substr(line, length(_extract_marker(line)) + 1)


def line_features(lines: Column) -> Column:
    """Return a string array for each line, with one value per entry in ``FEATURES``.

    ``style`` indicates whether a marker has the same punctuation as the transcript's first marker,
    which distinguishes real markers from quoted ones and from words like "Note:". Markers inside a
    closed code fence are ignored.
    """

    def build_features(all_lines: Column, markers: Column, ref_style: Column) -> Column:
        def featurize_line(line: Column, i: Column) -> Column:
            marker = markers[i]
            style = when(marker == "", "none").when(
                _marker_style(marker) == ref_style, "usual"
            )
            return array(
                lower(regexp_extract(marker, _SPEAKER_NAME_PATTERN, 0)),
                style.otherwise("other"),
                coalesce(_classify_line_ending(get(all_lines, i - 1)), lit("none")),
                _classify_line_ending(line),
                log(4.0, length(line) - length(marker) + 1).cast("int").cast("string"),
            )

        return transform(all_lines, featurize_line)

    def featurize(all_lines: Column, markers: Column) -> Column:
        first_style = _marker_style(get(array_remove(markers, ""), 0))
        return let(
            first_style, lambda ref_style: build_features(all_lines, markers, ref_style)
        )

    return let(
        lines,
        lambda arr: let(_extract_markers(arr), lambda markers: featurize(arr, markers)),
    )


def _extract_markers(lines: Column) -> Column:
    def extract_outside_code(fence_counts: Column) -> Column:
        def get_marker(line: Column, fence_count: Column) -> Column:
            in_code = (fence_count % 2 == 1) & (
                fence_count < element_at(fence_counts, -1)
            )
            return when(in_code, "").otherwise(_extract_marker(line))

        return zip_with(lines, fence_counts, get_marker)

    is_fence = transform(
        lines, lambda line: strip_speaker_marker(line).rlike("^```[^`]*$").cast("int")
    )
    return let(prefix_scan(is_fence, lambda acc, x: acc + x), extract_outside_code)


def _extract_marker(line: Column) -> Column:
    return regexp_extract(line, _MARKER_PATTERN, 0)


def _marker_style(marker: Column) -> Column:
    return regexp_replace(marker, r"[\p{L}0-9_ ]+", "")


def _classify_line_ending(line: Column) -> Column:
    last = right(line, lit(1))
    return when(last.isin("", ".", "?", "!", ":"), last).when(last.isNotNull(), "other")
