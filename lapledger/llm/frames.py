"""Helpers for accessing operator inputs: tables, columns and tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from lapledger.runtime import storage


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(storage.child(folder, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _resolve_by_position(
    df: DataFrame, columns: dict[str, str]
) -> tuple[DataFrame, list[Column]]:
    names = df.columns
    if missing := [name for name in columns.values() if name not in names]:
        raise ValueError(f"no column {missing[0]!r} among {names}")
    positional_df = df.toDF(*(f"_{position}" for position in range(len(names))))
    return positional_df, [
        col(f"_{names.index(name)}").alias(alias) for alias, name in columns.items()
    ]


def select_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Select and alias columns, given as ``new_name="exact old name"``. Duplicate names resolve to the first column."""
    positional_df, selected_cols = _resolve_by_position(df, columns)
    return positional_df.select(*selected_cols)


def select_with_original_row(df: DataFrame, **columns: str) -> DataFrame:
    """Like ``select_columns``, but also keep the full input row in the struct column ``carried``."""
    positional_df, selected_cols = _resolve_by_position(df, columns)
    return positional_df.select(struct("*").alias("carried"), *selected_cols)


def restore_original_rows(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Unpack the rows saved by ``select_with_original_row``, restoring the column names of ``original_df``."""
    return df.select("carried.*").toDF(*original_df.columns)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))
