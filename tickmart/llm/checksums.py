"""Column expressions that validate identifiers by checksum or numeric range."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    split,
    substr,
    transform,
    when,
)

from tickmart.llm.arrays import let


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check that the digit count is in range and the Luhn (payment card) checksum is valid."""

    def luhn_term(digit: Column, pos_from_right: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(pos_from_right % 2 == 0, doubled).otherwise(digit)

    return _passes_mod10(value, min_digits, max_digits, luhn_term)


def passes_routing_check(value: Column) -> Column:
    """Validate a nine-digit US ABA routing number, using the repeating weights 3, 7 and 1."""
    weights = array(lit(3), lit(1), lit(7))
    return _passes_mod10(
        value, 9, 9, lambda digit, pos_from_right: digit * weights[pos_from_right % 3]
    )


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN: rotated left by four characters, with A-Z as 10-35, it must be 1 mod 97."""

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    def validate(iban: Column) -> Column:
        rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
        numbers = transform(
            split(rotated, ""), lambda char: conv(char, 36, 10).cast("int")
        )
        return length(iban).between(15, 34) & (
            aggregate(numbers, lit(0), update_remainder) == 1
        )

    return let(replace(value, lit(" ")), validate)


def has_byte_parts(value: Column) -> Column:
    """Check that every dot-separated part is an integer of at most 255, as in an IPv4 address."""
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _passes_mod10(
    value: Column,
    min_digits: int,
    max_digits: int,
    term_fn: Callable[[Column, Column], Column],
) -> Column:
    def validate(digits: Column) -> Column:
        def add_term(acc: Column, pos_from_right: Column) -> Column:
            return acc + term_fn(
                substr(digits, -pos_from_right, lit(1)).cast("int"), pos_from_right
            )

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_term)
        return when(
            length(digits).between(min_digits, max_digits), checksum % 10 == 0
        ).otherwise(False)

    return let(extract_digits(value), validate)
