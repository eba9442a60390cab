"""Turn raw CSV exports of motor-racing results into clean, typed, published Parquet tables."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lapledger.catalog import CATALOG, Catalog, parse_catalog
from lapledger.functions.conversions import DEFAULT_ANCHOR_DATE
from lapledger.jobs import JOBS
from lapledger.operators.profile import row_counts
from lapledger.plans.ingest import refresh
from lapledger.plans.ingest.incremental import sync_exports
from lapledger.plans.models.unusual_exports import get_latest_unflagged_exports
from lapledger.plans.quality.files import preview_and_profile_archives
from lapledger.runtime.session import RECOMMENDED_SETTINGS
from lapledger.sinks.calendars import CALENDARS
from lapledger.sinks.feed_tables import FeedTables
from lapledger.sinks.snapshots import publish_staged
from lapledger.sources.archives import read_archives
from lapledger.sources.exports import (
    newest_exports,
    read_export_folders,
    filter_table_files,
)


def _time_options(given: argparse.Namespace) -> refresh.TimestampOptions:
    return refresh.TimestampOptions(given.anchor_date, given.calendar)


def _refresh(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Publish the tables in each feed's latest valid ZIP file under SOURCE, laid out as <feed>/<name>.zip."""
    archives_df = read_archives(spark, given.source)
    result = refresh.refresh(
        archives_df,
        given.destination,
        given.catalog,
        given.retries,
        times=_time_options(given),
    )
    return row_counts(spark, result.tables)


def _extract(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run only the extract step of a refresh, writing typed snapshots to the staging folder DESTINATION."""
    result = refresh.extract(
        read_archives(spark, given.source),
        given.destination,
        given.catalog,
        _time_options(given),
    )
    return row_counts(spark, result.tables)


def _publish(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run only the publish step of a refresh, copying the snapshots from the staging folder SOURCE."""
    return row_counts(spark, publish_staged(spark, given.source, given.destination))


def _ingest_exports(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Publish each feed's latest unzipped export under SOURCE, laid out as <feed>/<yyyy-mm-dd>/<table>.csv."""
    files_df = read_export_folders(spark, given.source)
    latest_df = (
        get_latest_unflagged_exports(files_df, given.catalog)
        if given.hold_back_unusual
        else newest_exports(files_df)
    )
    result = refresh.load_tables(
        filter_table_files(latest_df),
        given.destination,
        given.catalog,
        _time_options(given),
    )
    return row_counts(spark, result.tables)


def _sync_exports(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Like ingest-exports, but reload only the files that changed since the last sync to DESTINATION."""
    dataset = FeedTables(spark, given.destination, given.catalog, given.buckets)
    return sync_exports(read_export_folders(spark, given.source), dataset)


def _ingest_csv(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Publish the large tables in the folder SOURCE, each a <table>.csv file or folder of part files."""
    return refresh.ingest_folder_report(
        spark,
        given.source,
        given.destination,
        given.catalog,
        times=_time_options(given),
        multiline=given.multiline,
    )


def _ingest_zip(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Publish the tables in SOURCE, a single ZIP file of any size. Quoted fields may contain line breaks."""
    return refresh.ingest_archive_report(
        spark,
        given.source,
        given.destination,
        given.catalog,
        times=_time_options(given),
    )


def _explore(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Profile the columns, types and nulls of each feed's latest valid ZIP file under SOURCE."""
    return preview_and_profile_archives(
        read_archives(spark, given.source), given.catalog
    )


def _run(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run one JOB on the landing area SOURCE. The command "jobs" lists them."""
    job_kwargs = {"destination": given.destination} if given.destination else {}
    return JOBS[given.job](spark, given.source, **job_kwargs)


def _read_catalog(path: str) -> Catalog:
    return parse_catalog(json.loads(Path(path).read_text(encoding="utf-8")))


_ARGUMENTS = {
    "job": {"choices": JOBS, "metavar": "JOB"},
    "source": {"metavar": "SOURCE"},
    "destination": {"metavar": "DESTINATION"},
    "--destination": {
        "help": "folder for the tables that the job stores (default: scratch space)"
    },
    "--catalog": {
        "type": _read_catalog,
        "default": CATALOG,
        "help": 'JSON file like {"seasons": "year int"}',
    },
    "--anchor-date": {
        "type": datetime.date.fromisoformat,
        "default": DEFAULT_ANCHOR_DATE,
        "help": "the day on which clock times without a date fall (default: %(default)s)",
    },
    "--calendar": {
        "type": str.upper,
        "choices": CALENDARS,
        "help": "store timestamps as INT96 in this calendar",
    },
    "--retries": {
        "type": int,
        "default": 1,
        "help": "how often a failed step is tried again (default: 1)",
    },
    "--buckets": {
        "type": int,
        "default": 16,
        "help": "groups of feeds that a new table is split into (default: 16)",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quotes are doubled and quoted fields may hold line breaks",
    },
    "--hold-back-unusual": {
        "action": "store_true",
        "help": "pass over exports that look broken beside the others",
    },
    "--report": {
        "help": "new folder for the whole result as Parquet (default: print its first rows)"
    },
}

_FULL_LOAD = ["source", "destination", "--catalog", "--anchor-date", "--calendar"]

_COMMANDS = {
    "refresh": (_refresh, [*_FULL_LOAD, "--retries"]),
    "extract": (_extract, _FULL_LOAD),
    "publish": (_publish, ["source", "destination"]),
    "ingest-exports": (_ingest_exports, [*_FULL_LOAD, "--hold-back-unusual"]),
    "sync-exports": (
        _sync_exports,
        ["source", "destination", "--catalog", "--buckets"],
    ),
    "ingest-csv": (_ingest_csv, [*_FULL_LOAD, "--multiline"]),
    "ingest-zip": (_ingest_zip, _FULL_LOAD),
    "explore": (_explore, ["source", "--catalog"]),
    "run": (_run, ["job", "source", "--destination"]),
}


def _parse(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lapledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs.")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in [*arg_names, "--report"]:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    if args.command == "run" and args.destination:
        if "destination" not in inspect.signature(JOBS[args.job]).parameters:
            parser.error(
                f"{args.job} stores no tables; use --report to keep its result"
            )
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Configure the master and resources through ``spark-submit`` or ``spark-defaults.conf``."""
    args = _parse(argv)
    if args.command == "jobs":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"lapledger {args.command}").config(
        map=RECOMMENDED_SETTINGS
    )
    result_df = args.action(
        SparkSession.getActiveSession() or builder.getOrCreate(), args
    )
    if args.report:
        result_df.write.parquet(args.report)
    else:
        result_df.show(200, truncate=60)
