"""Value conversion rules as DuckDB SQL macros. ``@`` is the placeholder for the argument."""

FUNCTIONS = {
    "stripped": r"regexp_replace(@, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')",
    "ascii_lower": "translate(@, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
    "as_string": r"nullif(@, '\N')",
    "as_bigint": r"""
        CASE WHEN regexp_full_match(stripped(@), '[+-]?\.\d+') THEN 0
             WHEN regexp_full_match(stripped(@), '[+-]?\d+\.?\d*')
             THEN TRY_CAST(split_part(stripped(@), '.', 1) AS BIGINT) END""",
    "as_int": "TRY_CAST(as_bigint(@) AS INTEGER)",
    "as_double": r"""
        CASE WHEN regexp_full_match(stripped(@), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST(stripped(@) AS DOUBLE))
             THEN TRY_CAST(stripped(@) AS DOUBLE) END""",
    "as_date": r"""
        TRY_CAST(
            CASE WHEN starts_with(stripped(@), '0000') THEN NULL
                 WHEN regexp_full_match(stripped(@), '\d{4}') THEN stripped(@) || '-1-1'
                 WHEN regexp_full_match(stripped(@), '\d{4}-\d\d?') THEN stripped(@) || '-1'
                 ELSE regexp_extract(stripped(@), '^(\d{4}-\d\d?-\d\d?)($|[ T])', 1) END
            AS DATE)""",
    "trailing_clock": r"""
        TRY_CAST(
            regexp_extract(stripped(@), '(?:^|[ T])((?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?)$', 1)
                || if(@ LIKE '%:%:%', '', ':0')
            AS TIME)""",
    "as_clock": r"CASE WHEN regexp_full_match(stripped(@), '[\d:.]+') THEN trailing_clock(@) END",
    "as_timestamp": r"""
        CASE WHEN regexp_full_match(stripped(@), '[\d-]+') THEN as_date(@)::TIMESTAMP
             WHEN regexp_full_match(stripped(@), '[\d-]+[ T][\d:.]+') THEN as_date(@) + trailing_clock(@)
             ELSE DATE '1970-01-01' + as_clock(@) END""",
    "as_span": r"""
        CASE WHEN regexp_full_match(stripped(@), '\d{1,6}(:[0-5]\d){0,2}(\.\d{1,3})?')
             THEN 1000 * list_reduce(split(split_part(stripped(@), '.', 1), ':')::BIGINT[], lambda x, y: x * 60 + y)
                  + rpad(split_part(stripped(@), '.', 2), 3, '0')::BIGINT END""",
    # Takes a row with `kind` and `cell` columns and checks that the cell casts to a non-null value of that type.
    "conforms": """
        CASE @.kind WHEN 'int' THEN as_int(@.cell) IS NOT NULL
                    WHEN 'bigint' THEN as_bigint(@.cell) IS NOT NULL
                    WHEN 'double' THEN as_double(@.cell) IS NOT NULL
                    WHEN 'date' THEN as_date(@.cell) IS NOT NULL
                    WHEN 'timestamp' THEN as_timestamp(@.cell) IS NOT NULL
                    ELSE as_string(@.cell) IS NOT NULL END""",
    # Aggregate that returns the first type compatible with all non-null values.
    "narrowest_type": r"""
        CASE count(@) WHEN 0 THEN 'string'
             WHEN count(as_int(@)) FILTER (regexp_full_match(@, '[+-]?\d+')) THEN 'int'
             WHEN count(as_bigint(@)) FILTER (regexp_full_match(@, '[+-]?\d+')) THEN 'bigint'
             WHEN count(as_double(@)) THEN 'double'
             WHEN count(as_date(@)) FILTER (regexp_full_match(@, '\d{4}-\d\d-\d\d')) THEN 'date'
             WHEN count(as_timestamp(@)) THEN 'timestamp'
             WHEN count(*) FILTER (ascii_lower(@) IN ('true', 'false')) THEN 'boolean'
             ELSE 'string' END""",
}
