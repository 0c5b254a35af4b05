"""Strict text-to-value parsers for landed raw text.

Each parser returns NULL for anything it does not fully recognise, instead of
guessing or raising, so a dirty row can be judged later by a validity rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number such as 12, -3, 2.10 or .5.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An optionally signed whole number, optionally written with a trailing '.0'.
_WHOLE_TEXT = r"^([+-]?[0-9]+)(\.0)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing spaces and tabs (plain ``trim`` keeps tabs)."""
    return F.btrim(text, F.lit(" \t"))


def parse_decimal_text(text: Column, decimal_type: str | None = None) -> Column:
    """Number from text that is exactly a decimal number after trimming, else NULL.

    Returns a double, or the given decimal type for exact arithmetic.
    """
    trimmed = trim_blanks(text)
    target = decimal_type or "double"
    return F.when(trimmed.rlike(_DECIMAL_TEXT), trimmed.try_cast(target))


def parse_whole_number(text: Column) -> Column:
    """bigint from text that is a whole number, optionally written with '.0', else NULL."""
    trimmed = trim_blanks(text)
    # The pattern admits only a '.0' fraction, so the decimal holds a whole number.
    return F.when(trimmed.rlike(_WHOLE_TEXT), trimmed.try_cast("decimal(21,1)").try_cast("bigint"))


def parse_exact_date(text: Column) -> Column:
    """Date from text that is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def parse_exact_timestamp_ntz(text: Column) -> Column:
    """Time-zone-free timestamp from text that is exactly ``yyyy-MM-dd HH:mm:ss``.

    Impossible calendar times (such as 30 February) give NULL.
    """

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    return F.when(
        text.rlike(_TIMESTAMP_TEXT),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(8,6)")
        ),
    )
