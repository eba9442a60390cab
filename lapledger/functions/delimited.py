r"""Parse CSV text stored in a column.

Spark's CSV reader needs files on storage that share one header, and ``from_csv`` needs a fixed number of
fields. Exports arrive as column values, each with its own header, so they are parsed with SQL expressions.

Two dialects are supported. In *table files* each record is one line, and ``\"`` escapes a quote in a quoted field.
In *multi-line files* quoted fields may contain line breaks, ``""`` escapes a quote, and backslashes are literal.
"""

from __future__ import annotations

import re

from lapledger.functions.sql_text import literal, matches

_BYTE_ORDER_MARK = literal("\ufeff")
_LINE_END_PATTERN = literal(r"\r\n?|\n")
_NON_BLANK_LINE_PATTERN = literal(
    r"(?<![^\r\n])[\x00-\x09\x0b\x0c\x0e-\x20]*+[^\r\n]++"
)
_NON_BLANK_PATTERN = literal(r"[^\x00-\x20]")

# Contents of a quoted field in each dialect.
_BACKSLASH_QUOTED_PATTERN = r'(?:[^"\\]++|\\"?+)*+'
_DOUBLE_QUOTED_PATTERN = r'(?:[^"]++|"")*+'

_MULTILINE_FIELD_PATTERN = rf'(?:"{_DOUBLE_QUOTED_PATTERN})?+[^,\r\n]*+'
_MULTILINE_RECORD_PATTERN = (
    rf"(?=[^\r\n]){_MULTILINE_FIELD_PATTERN}(?:,{_MULTILINE_FIELD_PATTERN})*+"
)

# Matches a line whose quotes can be stripped without changing how its fields are parsed.
_SIMPLE_QUOTED_PATTERN = r'[^"]*+(?:(?<![^,])"[^",]*+(?<!\\)"[^"]*+)*+'


def strip_byte_order_mark(text: str) -> str:
    """Remove a leading byte order mark, if present."""
    return f"if(startswith({text}, {_BYTE_ORDER_MARK}), substr({text}, 2), {text})"


def is_non_blank(line: str) -> str:
    """Check whether the line contains a non-whitespace character."""
    return f"({line} >= '!' OR {line} RLIKE {_NON_BLANK_PATTERN})"


def split_lines(text: str) -> str:
    """Split text on LF, CRLF or CR, keeping blank lines."""
    return f"split({text}, {_LINE_END_PATTERN})"


def non_blank_lines(text: str) -> str:
    """Extract the lines that contain a non-whitespace character."""
    return f"regexp_extract_all({text}, {_NON_BLANK_LINE_PATTERN}, 0)"


def _one_field_per_line(line: str) -> str:
    # A line contains neither LF nor CR, so each field can be rewritten as LF, quoted text, CR, unquoted text.
    # The second pass removes the backslashes that escape a quote, but skips the unquoted text.
    field_pattern = literal(f',(?:"({_BACKSLASH_QUOTED_PATTERN})"?)?([^,]*+)')
    replacement = literal("\n$1\r$2")
    cleanup_pattern = literal(r'\A\n|\\(?=")|\r([^\n]*+)')
    return f"regexp_replace(regexp_replace(concat(',', {line}), {field_pattern}, {replacement}), {cleanup_pattern}, '$1')"


def line_fields(line: str) -> str:
    """Split one line of a table file into unquoted, untrimmed fields."""
    simple_split = f"""split(replace({line}, '"', ''), ',')"""
    return f"if({matches(line, _SIMPLE_QUOTED_PATTERN)}, {simple_split}, split({_one_field_per_line(line)}, chr(10)))"


def header_names(text: str) -> str:
    """Parse the column names from the first non-blank line of a table file; null if there is no such line."""
    line = f"regexp_substr({strip_byte_order_mark(text)}, {_NON_BLANK_LINE_PATTERN})"
    return f"split({_one_field_per_line(line)}, chr(10))"


def read_header(
    prefix: bytes, multiline: bool, separator: str
) -> tuple[list[str], int]:
    """Parse the first non-blank record in a file's leading bytes, returning its column names and end byte offset."""
    separator_swap = str.maketrans(f",{separator}", f"{separator},")
    text = prefix.decode(errors="surrogateescape").translate(separator_swap)
    record_pattern = _MULTILINE_RECORD_PATTERN if multiline else r"[^\r\n]++"
    match = re.match(
        rf"\ufeff?+(?>(?:[\x00-\x20]*[\r\n])?)(?=[\x00-\x20]*+[^\x00-\x20])({record_pattern})",
        text,
    )
    if not match:
        return [], len(prefix)
    quoted_pattern, escaped_quote = (
        (_DOUBLE_QUOTED_PATTERN, '""')
        if multiline
        else (_BACKSLASH_QUOTED_PATTERN, '\\"')
    )
    fields = re.findall(f',(?:"({quoted_pattern})"?)?([^,]*+)', "," + match[1])
    names = (
        (quoted.replace(escaped_quote, '"') + unquoted).translate(separator_swap)
        for quoted, unquoted in fields
    )
    decoded_names = [
        name.encode(errors="surrogateescape").decode(errors="replace") for name in names
    ]
    return decoded_names, len(match[0].encode(errors="surrogateescape"))


def multiline_records(text: str) -> str:
    """Split a multi-line file into records, keeping whitespace-only ones."""
    return f"regexp_extract_all({text}, {literal(_MULTILINE_RECORD_PATTERN)}, 0)"


def split_line_records(text: str) -> str:
    """Split like :func:`multiline_records`, for text that has no LF outside quotes and so is usually one record."""
    return f"if(contains({text}, chr(13)), {multiline_records(text)}, array({text}))"


def multiline_fields(record: str) -> str:
    """Split one record of a multi-line file into unquoted, untrimmed fields."""
    field_pattern = literal(f',("{_DOUBLE_QUOTED_PATTERN}|[^,]*+)[^,]*+')
    unquoted_field = (
        """if(startswith(field, '"'), replace(substr(field, 2), '""', '"'), field)"""
    )
    quote_aware_split = f"transform(regexp_extract_all(concat(',', {record}), {field_pattern}, 1), field -> {unquoted_field})"
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def field_at(fields: str, index: str) -> str:
    """Get the field at a zero-based index; null if the field is empty or the index is out of range."""
    return f"nullif(get({fields}, {index}), '')"


def header_indexes(header: str, names: str) -> str:
    """Map an array of names to their zero-based header indexes by exact match, using -1 for missing names."""
    return f"transform({names}, name -> int(array_position({header}, name)) - 1)"
