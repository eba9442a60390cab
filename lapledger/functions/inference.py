"""Column type inference implemented as an aggregation.

Each cell maps to a bitmask of compatible types. ``bit_and`` over a column yields the types compatible with every
cell, so inference combines map-side, needs one pass, and doesn't depend on the order of rows or files.
"""

from __future__ import annotations

from lapledger.functions import conversions
from lapledger.functions.sql_text import matches

# Ordered from narrowest to widest. A column that matches none of them falls back to string.
_TYPE_BITS = {
    "int": 1,
    "bigint": 2,
    "double": 4,
    "date": 8,
    "timestamp": 16,
    "boolean": 32,
}

# Only null is compatible with every type, so this mask also identifies an all-null column.
ALL_TYPES_MASK = sum(_TYPE_BITS.values())


def _type_mask(**conditions: str) -> str:
    return " + ".join(
        f"if({condition}, {_TYPE_BITS[dtype]}, 0)"
        for dtype, condition in conditions.items()
    )


def compatible_types_mask(cell: str) -> str:
    """Compute the bitmask of types compatible with the cell. The null marker is compatible with none."""
    is_double = f"{conversions.to_double(cell)} IS NOT NULL"
    bigint_value = f"try_cast({cell} AS BIGINT)"
    short_integer_mask = _type_mask(
        int="true",
        bigint="true",
        double="true",
        timestamp=f"octet_length({cell}) = 4 AND {cell} > '0000'",
    )
    long_integer_mask = _type_mask(
        int=f"{bigint_value} >= {-(2**31)} AND {bigint_value} < {2**31}",
        bigint=f"{bigint_value} IS NOT NULL",
        double=is_double,
    )
    non_integer_mask = _type_mask(
        double=f"NOT contains({cell}, ':') AND {is_double}",
        date=f"octet_length({cell}) = 10 AND {matches(cell, '[0-9-]+')} AND {conversions.to_date(cell)} IS NOT NULL",
        timestamp=f"{conversions.to_timestamp(cell)} IS NOT NULL",
    )
    # A string that sorts after the digits can't be a number, a date or a time.
    return (
        f"CASE WHEN {cell} IS NULL THEN {ALL_TYPES_MASK}"
        f" WHEN {cell} >= ':' THEN {_type_mask(boolean=matches(cell, '(?i:true|false)'))}"
        f" WHEN {matches(cell, '[+-]?[0-9]++')} THEN if(octet_length({cell}) < 10, {short_integer_mask}, {long_integer_mask})"
        f" ELSE {non_integer_mask} END"
    )


def narrowest_type(mask: str) -> str:
    """Select a column's narrowest type name, given the ``bit_and`` of :func:`compatible_types_mask` over its cells."""
    cases = " ".join(
        f"WHEN ({mask} & {bit}) > 0 THEN '{dtype}'" for dtype, bit in _TYPE_BITS.items()
    )
    return (
        f"CASE WHEN {mask} = {ALL_TYPES_MASK} THEN 'string' {cases} ELSE 'string' END"
    )
