"""Lenient conversions from exported strings to typed values. Invalid values become null.

Each conversion validates the format before casting. Spark's casts alone are both too permissive (``1d``, ``NaN``,
time zone suffixes) and too strict (``1.5`` as an integer), and they assign the current date to time-only values.
"""

from __future__ import annotations

import datetime
import string

from lapledger.functions.sql_text import literal, matches

# Sentinel that represents a missing value in exports.
NULL_MARKER = r"\N"

# Date assigned to time-only values unless the caller overrides it.
DEFAULT_ANCHOR_DATE = datetime.date(1970, 1, 1)

# Accepted formats, as Java regular expressions. Digits are ASCII; whitespace is U+0000 to U+0020.
WHITESPACE_PATTERN = r"[\x00-\x20]*+"
DECIMAL_PATTERN = r"[+-]?\d++(?:\.\d*+)?"
BARE_FRACTION_PATTERN = r"[+-]?\.\d++"
EXPONENT_PATTERN = r"(?:[eE][+-]?\d++)?"
YEAR_PATTERN = r"(?!0000)\d{4}"
FULL_DATE_PATTERN = YEAR_PATTERN + r"-\d\d?-\d\d?"
DATE_ONLY_PATTERN = YEAR_PATTERN + r"(?:-\d\d?){0,2}"
TIME_OF_DAY_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d++)?)?"
DURATION_PATTERN = r"\d{1,6}(?::[0-5]\d){0,2}(?:\.\d{1,3})?"


def _matches_trimmed(cell: str, pattern: str) -> str:
    return matches(cell, f"{WHITESPACE_PATTERN}(?:{pattern}){WHITESPACE_PATTERN}")


def is_null_marker(cell: str) -> str:
    """Check whether the cell equals the null marker. Evaluates to false for null."""
    return f"({cell} <=> {literal(NULL_MARKER)})"


def without_marker(cell: str, marker: str = NULL_MARKER) -> str:
    """Replace the cell with null if it exactly equals the marker (case-sensitive)."""
    return f"nullif({cell}, {literal(marker)})"


def trim_whitespace(cell: str) -> str:
    """Remove leading and trailing whitespace."""
    trim_pattern = literal(
        rf"\A{WHITESPACE_PATTERN}|(?<![\x00-\x20]){WHITESPACE_PATTERN}\z"
    )
    return f"regexp_replace({cell}, {trim_pattern}, '')"


def ascii_lower(cell: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({cell}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _to_integral(cell: str, sql_type: str) -> str:
    # Fast path: nearly every cell is plain digits, which the cast handles without the cost of a regex.
    # U+007F is excluded because the cast would trim it from the end, although it is not whitespace.
    use_fast_path = f"{cell} >= '0' AND {cell} < ':' AND NOT contains({cell}, '.') AND NOT contains({cell}, chr(127))"
    return (
        f"try_cast(CASE WHEN {use_fast_path} THEN {cell}"
        f" WHEN {_matches_trimmed(cell, DECIMAL_PATTERN)} THEN substring_index({cell}, '.', 1)"
        f" WHEN {_matches_trimmed(cell, BARE_FRACTION_PATTERN)} THEN '0' END AS {sql_type})"
    )


def to_int(cell: str) -> str:
    """Parse a plain decimal as a 32-bit int, truncating toward zero: ``007`` is 7, ``-1.9`` is -1, ``1e3`` is null."""
    return _to_integral(cell, "INT")


def to_bigint(cell: str) -> str:
    """Parse like :func:`to_int`, with no precision loss over the full 64-bit range."""
    return _to_integral(cell, "BIGINT")


def has_fraction(cell: str) -> str:
    """Check whether a decimal string has a non-zero fractional part."""
    return f"(contains({cell}, '.') AND {cell} RLIKE '[.]0*+[1-9]')"


def to_double(cell: str) -> str:
    """Parse a finite decimal with an optional exponent: ``2.5E-1`` is 0.25, ``16:44.718`` is null."""
    value = f"try_cast({cell} AS DOUBLE)"
    is_number = _matches_trimmed(
        cell, f"(?:{DECIMAL_PATTERN}|{BARE_FRACTION_PATTERN}){EXPONENT_PATTERN}"
    )
    return (
        f"CASE WHEN {is_number} AND abs({value}) < double('Infinity') THEN {value} END"
    )


def to_date(cell: str) -> str:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` as a valid Gregorian date, ignoring any time after a full date."""
    pattern = f"{DATE_ONLY_PATTERN}|{FULL_DATE_PATTERN}[ T](?s:.*)"
    return (
        f"CASE WHEN {_matches_trimmed(cell, pattern)} THEN try_cast({cell} AS DATE) END"
    )


def _concat_date_time(time_expr: str, date_expr: str) -> str:
    return (
        f"concat(string({date_expr}), ' ', regexp_extract({time_expr}, '[0-9:.]+', 0))"
    )


def time_to_timestamp(cell: str, date_expr: str) -> str:
    """Combine a time of day (``H:M``, ``H:M:S`` or ``H:M:S.fraction``) with ``date_expr`` into a timestamp."""
    return f"CASE WHEN {_matches_trimmed(cell, TIME_OF_DAY_PATTERN)} THEN try_cast({_concat_date_time(cell, date_expr)} AS TIMESTAMP_NTZ) END"


def to_timestamp(cell: str, anchor_date: datetime.date = DEFAULT_ANCHOR_DATE) -> str:
    """Parse a date (at midnight), a full date and time, or a time of day (on ``anchor_date``) as ``TIMESTAMP_NTZ``.

    A lap time such as ``1:38.109`` matches none of these formats; use :func:`span_millis` instead.
    """
    # A decimal point before the second colon filters out every lap time without the cost of a regex.
    is_candidate = f"NOT contains(substring_index({cell}, ':', 2), '.')"
    has_date = _matches_trimmed(
        cell, f"{DATE_ONLY_PATTERN}|{FULL_DATE_PATTERN}[ T]{TIME_OF_DAY_PATTERN}"
    )
    anchored_time = _concat_date_time(cell, literal(anchor_date.isoformat()))
    text = f"CASE WHEN {_matches_trimmed(cell, TIME_OF_DAY_PATTERN)} THEN {anchored_time} WHEN {has_date} THEN {cell} END"
    return f"CASE WHEN {is_candidate} THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def to_boolean(cell: str) -> str:
    """Parse ``true`` or ``false``, case-insensitively."""
    return f"CASE WHEN {_matches_trimmed(cell, '(?i:true|false)')} THEN try_cast({cell} AS BOOLEAN) END"


def span_millis(cell: str) -> str:
    """Parse a duration (``S``, ``M:SS`` or ``H:MM:SS``, with up to three decimal places) into milliseconds."""
    first_two_parts = f"substring_index({cell}, ':', 2)"
    first_part = f"try_cast(substring_index({cell}, ':', 1) AS BIGINT)"
    second_part = f"try_cast(substring_index({first_two_parts}, ':', -1) AS BIGINT)"
    minutes = (
        f"CASE WHEN NOT contains({cell}, ':') THEN 0 WHEN {first_two_parts} = {cell} THEN {first_part}"
        f" ELSE {first_part} * 60 + {second_part} END"
    )
    seconds = f"try_cast(substring_index({cell}, ':', -1) AS DOUBLE)"
    return f"CASE WHEN {_matches_trimmed(cell, DURATION_PATTERN)} THEN {minutes} * 60000 + bigint(rint({seconds} * 1000)) END"


_CONVERSIONS = {
    "int": to_int,
    "bigint": to_bigint,
    "double": to_double,
    "date": to_date,
    "boolean": to_boolean,
    "string": without_marker,
}


def convert(
    cell: str, dtype: str, anchor_date: datetime.date = DEFAULT_ANCHOR_DATE
) -> str:
    """Convert a string to the catalog type ``dtype``. The null marker becomes null for every type."""
    return (
        to_timestamp(cell, anchor_date)
        if dtype == "timestamp"
        else _CONVERSIONS[dtype](cell)
    )


def is_convertible(cell: str, dtype_expr: str) -> str:
    """Check whether the cell converts to a non-null value of the type named by the SQL expression ``dtype_expr``."""
    cases = " ".join(
        f"WHEN '{dtype}' THEN {convert(cell, dtype)} IS NOT NULL"
        for dtype in [*_CONVERSIONS, "timestamp"]
    )
    return f"CASE {dtype_expr} {cases} END"


def is_conversion_failure(cell: str, dtype: str) -> str:
    """Check whether a cell that is neither null nor the null marker converts to null."""
    return f"({cell} IS NOT NULL AND NOT {is_null_marker(cell)} AND {convert(cell, dtype)} IS NULL)"
