"""Landing areas for tests, readable by both Spark and DuckDB."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lapledger import crosscheck
from lapledger.catalog import ROW_TABLES
from lapledger.jobs import JOBS
from lapledger.operators.skew import HOT_KEY_ROWS_CONF
from lapledger.sources.landed import landed_schema

TABLES = [*ROW_TABLES, "csv_files", "zip_archives"]

TIME_ZONE_SETTING = "spark.sql.session.timeZone"
ANSI_SETTING = "spark.sql.ansi.enabled"


def fork_session(
    spark: SparkSession, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Create a new session that inherits the time zone, ANSI and hot-key settings, then apply any overrides."""
    session = spark.newSession()
    inherited = {
        key: value
        for key in (TIME_ZONE_SETTING, ANSI_SETTING, HOT_KEY_ROWS_CONF)
        if (value := spark.conf.get(key, None))
    }
    for key, value in (inherited | (overrides or {})).items():
        session.conf.set(key, value)
    return session


@dataclass
class Dataset:
    spark: SparkSession
    folder: str

    @cached_property
    def duck(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{self.folder}/{table}.parquet'"
            )
        return connection

    def run(self, job: str, **kwargs) -> DataFrame:
        return JOBS[job](self.spark, self.folder, **kwargs)

    def run_all(self, jobs: Iterable[str]) -> dict[str, Future[pa.Table]]:
        """Run jobs concurrently, each in its own session. A job's exception is raised by its future's ``result()``."""

        def run_job(job: str) -> pa.Table:
            return JOBS[job](fork_session(self.spark), self.folder).toArrow()

        with ThreadPoolExecutor(8) as pool:
            return {job: pool.submit(run_job, job) for job in jobs}

    def query(self, sql: str) -> list[tuple]:
        """Run DuckDB SQL that may use the cross-check views and functions."""
        return self.duck.sql(crosscheck.build_standalone_sql(sql)).fetchall()

    def records(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()


def make_landed_table(table: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from records using the table's landed schema. Missing columns are null."""
    return pa.Table.from_pylist(records, to_arrow_schema(landed_schema(table)))


def make_landed_df(spark: SparkSession, table: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_landed_table(table, records), landed_schema(table)
    )


def write_landing(spark: SparkSession, folder: Path, **tables: list[dict]) -> Dataset:
    """Write a landing area. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_landed_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return Dataset(spark, str(folder))
