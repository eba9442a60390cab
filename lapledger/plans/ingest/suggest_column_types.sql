WITH shares AS (
    SELECT table_name, column_name, count(*) AS n_values, kind AS declared_type,
           ['int', 'double', 'date', 'timestamp', 'span'] AS readings,
           [
               avg((as_int(cell) IS NOT NULL AND NOT regexp_matches(cell, '\.\d*[1-9]'))::INTEGER),
               count(as_double(cell)) / count(*),
               count(as_date(cell)) FILTER (NOT contains(cell, ':')) / count(*),
               count(as_timestamp(cell)) / count(*),
               count(as_span(cell)) / count(*)
           ] AS kept
    FROM (
        SELECT * REPLACE (if(regexp_matches(c.cell, '^[^0-9.]*0[0-9]+([^-0-9:]|$)'), 'a label', c.cell) AS cell)
        FROM landed_cells c
        WHERE kind <> 'bigint' AND c.cell <> '\N'
    )
    GROUP BY table_name, column_name, kind
),
suggestions AS (
    SELECT *,
           if(list_max(kept) < 0.99, 'string', list_filter(readings, lambda r, i: kept[i] >= list_max(kept) - 0.005)[1])
               AS suggested_type
    FROM shares
)
SELECT table_name, column_name, n_values,
       declared_type, coalesce(kept[list_position(readings, declared_type)], 1) AS declared_share,
       suggested_type, coalesce(kept[list_position(readings, suggested_type)], 1) AS suggested_share
FROM suggestions
