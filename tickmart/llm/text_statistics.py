"""Language-agnostic document statistics that distinguish prose from menus, spam and repetition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    get,
    greatest,
    length,
    lit,
    log1p,
    regexp_extract_all,
    replace,
    right,
    size,
    split,
    struct,
)

from tickmart.llm.arrays import let


def text_statistics(text: Column) -> Column:
    """Compute statistics for a non-null text as a struct of finite doubles (all 0 if empty)."""

    def compute_statistics(parts: Column) -> Column:
        full_text = parts["whole"]
        words = parts["words"]
        lines = parts["lines"]
        n_words, n_lines = size(words), size(lines)

        def ratio(numerator: Column, denominator: Column) -> Column:
            return numerator / greatest(denominator, lit(1))

        def matches_per_word(pattern: str) -> Column:
            return ratio(size(regexp_extract_all(full_text, lit(pattern), 0)), n_words)

        consecutive_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
        punctuated = F.filter(lines, lambda line: right(line, lit(1)).isin(*".?!。"))
        statistics = {
            "log_words": log1p(n_words),
            "characters_per_word": ratio(length(full_text), n_words),
            "words_per_line": ratio(n_words, n_lines),
            "distinct_word_share": ratio(size(array_distinct(words)), n_words),
            "stutter_share": ratio(size(consecutive_repeats), n_words),
            "repeated_line_share": ratio(
                n_lines - size(array_distinct(lines)), n_lines
            ),
            "finished_line_share": ratio(size(punctuated), n_lines),
            "capital_runs_per_word": matches_per_word(r"\p{Lu}\p{Lu}++"),
            "numbers_per_word": matches_per_word("[0-9][0-9]*+"),
            "symbols_per_word": matches_per_word(r"[!#$%&*+<=>@\\^_{|}~]"),
        }
        return struct(*(value.alias(name) for name, value in statistics.items()))

    def split_text(full_text: Column) -> Column:
        # Splitting on a single literal character lets Java skip the regex engine.
        spaced = replace(replace(full_text, lit("\n"), lit(" ")), lit("\t"), lit(" "))
        return struct(
            full_text.alias("whole"),
            array_remove(split(spaced, " "), "").alias("words"),
            array_remove(split(full_text, "\n"), "").alias("lines"),
        )

    return let(let(replace(text, lit("\r")), split_text), compute_statistics)
