"""Helpers for safely quoting identifiers and literals in Spark SQL strings."""

from __future__ import annotations

from collections.abc import Collection, Iterable

# The dollar sign is escaped because Spark would otherwise expand ${...} as a variable.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def identifier(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.translate(_ESCAPES) + "'"


def is_in(cell: str, values: Collection[str | int | None]) -> str:
    """Build an ``IN`` predicate in which ``None`` matches null."""
    literals = [
        literal(value) if isinstance(value, str) else str(value)
        for value in values
        if value is not None
    ]
    conditions = [f"{cell} IN ({', '.join(literals)})" if literals else "false"]
    if None in values:
        conditions.append(f"{cell} IS NULL")
    return f"({' OR '.join(conditions)})"


def matches(cell: str, pattern: str) -> str:
    """Build a predicate that matches the whole cell against a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({cell} RLIKE {literal(anchored_pattern)})"


def array(exprs: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(exprs)})"


def text_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array(map(literal, values))
