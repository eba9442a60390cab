"""Read CSV tables of any size from storage, using the same parsing rules as for export files.

A dataset is a folder. Each ``<table>.csv`` in it is a single file, or a folder of part files that each have a header.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from contextlib import closing
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lapledger.functions import delimited
from lapledger.functions.sql_text import literal
from lapledger.operators.conform import conform_cell, rewrite_columns
from lapledger.operators.profile import infer_types
from lapledger.runtime import storage
from lapledger.runtime.session import map_concurrently
from lapledger.sources import exports, multiline_files

# Spark's CSV reader is only used to drop each file's header and blank lines. The separator can't occur within a line,
# and the quote is a Unicode noncharacter, which shouldn't appear in text.
_WHOLE_LINE_OPTIONS = {"header": True, "sep": "\r", "quote": "\ufdd0"}


def discover_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map table names to URIs for the non-empty ``<table>.csv`` entries directly under a folder."""
    return {
        entry.name.removesuffix(exports.TABLE_SUFFIX): entry.uri
        for entry in storage.list_folder(spark, folder)
        if re.fullmatch(exports.TABLE_PATH_PATTERN, entry.name)
        and (
            storage.get_total_bytes(spark, entry.uri) if entry.is_folder else entry.size
        )
    }


def _read_header(
    spark: SparkSession, uri: str, multiline: bool, sep: str
) -> tuple[tuple[str, ...], bytes]:
    """Return a file's column names and its bytes through the header. Empty or duplicate names get an index suffix."""
    names, prefix, header_end = [], b"", 0
    with closing(storage.iter_file_prefixes(spark, uri)) as prefixes:
        for prefix in prefixes:
            names, header_end = delimited.read_header(prefix, multiline, sep)
            if header_end < len(prefix):
                break
    unique_names = (
        name if name and names.index(name) == index else f"{name}_{index}"
        for index, name in enumerate(names)
    )
    return tuple(unique_names), prefix[:header_end]


def _read_lines(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    return spark.read.options(**_WHOLE_LINE_OPTIONS).csv(
        list(map(storage.exactly, files)), "text string"
    )


def _parse_records(
    records_df: DataFrame,
    header: Sequence[str],
    column_names: Sequence[str],
    multiline: bool,
    sep: str,
) -> DataFrame:
    def swap_delimiters(text_expr: str) -> str:
        return (
            text_expr
            if sep == ","
            else f"translate({text_expr}, {literal(',' + sep)}, {literal(sep + ',')})"
        )

    split_fields = delimited.multiline_fields if multiline else delimited.line_fields
    non_blank_df = (
        records_df.filter(delimited.is_non_blank("text")) if multiline else records_df
    )
    fields_df = non_blank_df.selectExpr(
        f"{split_fields(swap_delimiters('text'))} AS fields"
    )
    indexes = (header.index(name) if name in header else -1 for name in column_names)
    return fields_df.selectExpr(
        *(
            swap_delimiters(delimited.field_at("fields", str(index)))
            for index in indexes
        )
    )


def csv_scan(
    spark: SparkSession,
    uri: str,
    multiline: bool = False,
    sep: str = ",",
    optimistic: bool = False,
) -> DataFrame:
    """Read one table as string columns, matching columns across files by exact header name.

    Records end at LF, CRLF or CR, and blank records are skipped. By default a backslash escapes a quote, and the files
    are read in one pass without a shuffle. With ``multiline``, quotes are escaped by doubling and quoted fields may
    contain line breaks, which requires a pre-scan of the raw data. In both modes, large files are split across tasks.

    ``optimistic`` skips the pre-scan where it appears unnecessary; see :mod:`lapledger.sources.multiline_files`. The
    result is then only reliable in a job that reads every row, and that job fails if the pre-scan was actually needed.
    """
    if len(sep.encode()) != 1 or sep in '"\\\r\n':
        raise ValueError(f"{sep!r} can't separate fields")
    files = sorted(map(unquote, spark.read.text(storage.exactly(uri)).inputFiles()))
    files_by_header: dict[tuple[str, ...], dict[str, bytes]] = {}
    for file, (header, header_bytes) in map_concurrently(
        spark, lambda file: _read_header(spark, file, multiline, sep), files
    ).items():
        if header:
            files_by_header.setdefault(header, {})[file] = header_bytes
    column_names = list(
        dict.fromkeys(name for header in files_by_header for name in header)
    )
    read_records = (
        partial(multiline_files.read_records, optimistic=optimistic)
        if multiline
        else _read_lines
    )
    dfs = [
        _parse_records(
            read_records(spark, file_group), header, column_names, multiline, sep
        )
        for header, file_group in files_by_header.items()
    ]
    return (
        reduce(DataFrame.union, dfs).toDF(*column_names)
        if dfs
        else spark.range(0).select()
    )


def csv_infer_schema(spark: SparkSession, uri: str, **options) -> DataFrame:
    """Read one table, inferring the narrowest types that fit all rows. Columns containing a marker value stay strings."""
    df = csv_scan(spark, uri, **options)
    column_types = infer_types(df, df.columns)
    return rewrite_columns(
        df,
        lambda cell, field: (
            cell
            if column_types[field.name] == "string"
            else conform_cell(cell, field, column_types[field.name])
        ),
    )
