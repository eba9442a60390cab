"""Reference implementations of the jobs in plain DuckDB SQL over the landing tables.

Each job's reference query is the ``<job>.sql`` file next to its code. The queries favour clarity over speed, and the
tests compare each job's output against them. They may use the single-argument macros in ``FUNCTIONS`` and these views:

- ``typed_<table>`` for each row table, and ``current_<table>`` for each event table (``stored`` holds the raw row);
- ``landed_columns`` and ``landed_cells``: the row tables' data columns, and all their values as strings;
- ``catalog``, and the views defined in ``shared_views.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

from lapledger.catalog import ARRIVAL_COLUMN, CATALOG, NATURAL_KEYS, ROW_TABLES, Catalog
from lapledger.crosscheck.functions import FUNCTIONS

_PACKAGE_DIR = Path(__file__).parent
_FUNCTION_CALL_RE = re.compile(rf"\b({'|'.join(FUNCTIONS)})\(([\w.]+)\)")


def _catalog_columns_cte(cte_name: str, catalog: Catalog) -> str:
    rows = [
        f"('{table}', {ordinal}, '{column}', '{dtype}')"
        for table, schema in catalog.items()
        for ordinal, (column, dtype) in enumerate(schema.items(), start=1)
    ]
    return f"{cte_name}(table_name, ordinal, column_name, kind) AS (VALUES {', '.join(rows)})"


def _table_views() -> list[str]:
    views, unpivot_queries = [], []
    for table, schema in ROW_TABLES.items():
        cast_exprs = ", ".join(
            f"as_{dtype}(t.{name}) AS {name}"
            for name, dtype in schema.items()
            if dtype != "bigint"
        )
        views.append(
            f"typed_{table} AS (SELECT * REPLACE ({cast_exprs}) FROM {table} t)"
        )
        cell_structs = ", ".join(
            f"{{column_name: '{name}', kind: '{dtype}', cell: t.{name}::VARCHAR}}"
            for name, dtype in schema.items()
        )
        unpivot_queries.append(
            f"SELECT '{table}' AS table_name, unnest([{cell_structs}], recursive := true) FROM {table} t"
        )
        if key_columns := NATURAL_KEYS.get(table):
            order_by = ", ".join(
                f"stored.{name} DESC NULLS LAST" for name in [ARRIVAL_COLUMN, *schema]
            )
            views.append(
                f"current_{table} AS (FROM (SELECT * REPLACE ({cast_exprs}), t AS stored FROM {table} t)"
                f" WHERE {' AND '.join(f'{name} IS NOT NULL' for name in key_columns)}"
                f" QUALIFY row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY {order_by}) = 1)"
            )
    return [*views, f"landed_cells AS ({' UNION ALL '.join(unpivot_queries)})"]


def build_standalone_sql(query: str) -> str:
    """Build a self-contained statement from a query by defining the views as CTEs and expanding the macros."""
    shared_views = (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    views = [
        _catalog_columns_cte("catalog", CATALOG),
        _catalog_columns_cte("landed_columns", ROW_TABLES),
        *_table_views(),
        shared_views,
    ]
    statement = "WITH " + ",\n".join(views) + f"\nSELECT * FROM (\n{query}\n)"
    while _FUNCTION_CALL_RE.search(statement):
        statement = _FUNCTION_CALL_RE.sub(
            lambda match: f"({FUNCTIONS[match[1]].replace('@', match[2])})", statement
        )
    return statement


def load_statements() -> dict[str, str]:
    """Load every reference query as a standalone statement, keyed by job name."""
    paths = sorted(
        path
        for path in _PACKAGE_DIR.parent.rglob("*.sql")
        if path.parent != _PACKAGE_DIR
    )
    return {
        path.stem: build_standalone_sql(path.read_text(encoding="utf-8"))
        for path in paths
    }
