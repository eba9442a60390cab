"""Test that no rows are lost or duplicated when tasks fail after processing their input, as on executor loss."""

from pyspark import TaskContext

from lapledger.catalog import struct_type
from lapledger.operators.ordered import OrderedGroups, sum_before
from lapledger.operators.skew import find_hot_keys
from lapledger.plans.ingest.refresh import refresh
from lapledger.sinks.partitions import BucketedTable
from tests.support.compare import assert_same_rows
from tests.support.datasets import make_landed_df
from tests.support.messy_data import TIMESTAMPS, make_zip_bytes


def inject_task_failures(df):
    """Return the same rows, but make every task that reads them fail at the end of its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("task lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_refresh_tolerates_task_failures(spark, tmp_path):
    records = [
        {
            "archive_id": n,
            "feed": str(n),
            "fetched_at": TIMESTAMPS[0],
            "content": make_zip_bytes([("t.csv", f"n\n{n}\n{n}")]),
        }
        for n in range(3)
    ]
    result = refresh(
        inject_task_failures(make_landed_df(spark, "zip_archives", records)),
        str(tmp_path),
        retries=0,
    )
    assert_same_rows(result.tables["t"], [(str(n), n) for n in range(3)] * 2)


def test_in_place_overwrite_tolerates_task_failures(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), struct_type("id bigint"), "id", buckets=1
    )
    table.replace(spark.range(100, numPartitions=2), [0])

    table.replace(inject_task_failures(table.read()).selectExpr("id + 1 AS id"), [0])

    assert_same_rows(table.read(), zip(range(1, 101)))


def test_skewed_running_count_tolerates_task_failures(awkward_spark):
    df = awkward_spark.range(500, numPartitions=2).selectExpr("0 AS key", "id")
    groups = OrderedGroups(["key"], ["id"], find_hot_keys(df, ["key"]))
    assert_same_rows(
        groups.annotate(inject_task_failures(df), n_before=sum_before("1")),
        [(0, n, n) for n in range(500)],
    )
