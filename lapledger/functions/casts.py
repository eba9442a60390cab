"""Lenient casts as ``Column`` functions, for use in ``select`` and ``withColumn``.

Each takes a column of any type or a column name, which is faster. Invalid values become null regardless of ANSI mode.
To cast whole tables, use :func:`lapledger.operators.conform.conform_schema`.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr

from lapledger.functions import conversions
from lapledger.functions.sql_text import identifier


def _apply_conversion(converter: Callable[[str], str], column: Column | str) -> Column:
    if isinstance(column, str):
        return expr(converter(identifier(column)))
    # Bind the expression to a lambda variable so the generated SQL can reference it by name.
    return call_function(
        "transform", array(column), expr(f"cell -> {converter('cell')}")
    )[0]


def _text_converter(converter: Callable[[str], str]) -> Callable[[str], str]:
    return lambda cell: converter(f"string({cell})")


def _numeric_or_text_converter(dtype: str) -> Callable[[str], str]:
    """Build a converter that casts fractional types by value, since their string form may use scientific notation.

    Spark constant-folds ``typeof`` during planning. Casting via string keeps the other branches valid for any type.
    """

    def convert(cell: str) -> str:
        text = f"string({cell})"
        fractional_types = {
            "float": "FLOAT",
            "double": "DOUBLE",
            "decimal": "DECIMAL(38, 18)",
        }
        finite_text = f"if({text} IN ('NaN', 'Infinity', '-Infinity'), NULL, {text})"
        cases = " ".join(
            f"WHEN '{name}' THEN try_cast(try_cast({finite_text} AS {source_type}) AS {dtype})"
            for name, source_type in fractional_types.items()
        )
        return f"coalesce(CASE substring_index(typeof({cell}), '(', 1) {cases} END, {conversions.convert(text, dtype)})"

    return convert


def cast_int(column: Column | str) -> Column:
    """Cast to a 32-bit integer, truncating toward zero."""
    return _apply_conversion(_numeric_or_text_converter("int"), column)


def cast_double(column: Column | str) -> Column:
    """Cast to a finite double."""
    return _apply_conversion(_numeric_or_text_converter("double"), column)


def cast_string(column: Column | str) -> Column:
    """Cast any type to its canonical string. Strings are unchanged, except that the null marker becomes null."""
    return _apply_conversion(_text_converter(conversions.without_marker), column)


def cast_date(column: Column | str) -> Column:
    """Cast to a Gregorian date."""
    return _apply_conversion(_text_converter(conversions.to_date), column)


def cast_timestamp(
    column: Column | str, anchor_date: datetime.date = conversions.DEFAULT_ANCHOR_DATE
) -> Column:
    """Cast to ``TIMESTAMP_NTZ``. Time-only values use ``anchor_date`` as their date."""
    return _apply_conversion(
        _text_converter(lambda cell: conversions.to_timestamp(cell, anchor_date)),
        column,
    )


def cast_time_of_day(column: Column | str, date_column: str) -> Column:
    """Combine a time of day with the date in ``date_column`` into a timestamp."""
    return _apply_conversion(
        _text_converter(
            lambda cell: conversions.time_to_timestamp(cell, identifier(date_column))
        ),
        column,
    )


def cast_span(column: Column | str) -> Column:
    """Parse a duration such as ``1:38.109`` into milliseconds."""
    return _apply_conversion(_text_converter(conversions.span_millis), column)
