"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate tables live there rather than on executors, so losing an executor never loses them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lapledger.runtime import storage
from lapledger.runtime.session import (
    UNSORTED_WRITE_SETTINGS,
    get_shuffle_partitions,
    temporary_settings,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. If none is configured, only local mode falls back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lapledger-"))
    return spark.sparkContext.getCheckpointDir()


class ScratchFolder:
    """A uniquely named temporary folder, created on initialization.

    It is deleted when the Spark application ends or, when used as a context manager, on exiting the block.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.uri = storage.child(
            shared_folder(spark), f"lapledger-{label}-{uuid.uuid4().hex}"
        )
        self._system, self._path = storage.resolve(spark, self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def child(self, *parts: str) -> str:
        """Return the URI of a path under this folder."""
        return storage.child(self.uri, *parts)

    def materialize(self, df: DataFrame, name: str, **parquet_options) -> DataFrame:
        """Write ``df`` to this folder as Parquet and read it back, truncating its lineage."""
        df.write.options(**parquet_options).parquet(self.child(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.child(name))

    def materialize_bucketed(
        self, df: DataFrame, name: str, key: str, **parquet_options
    ) -> DataFrame:
        """Like :meth:`materialize`, but bucket by ``key`` so that joins on it don't shuffle the stored rows.

        Spark reads bucketing metadata only from its catalog, so the files are registered as an external table until loaded.
        """
        spark = df.sparkSession
        table = f"spark_catalog.default.lapledger_{uuid.uuid4().hex}"
        writer = df.write.options(**parquet_options).bucketBy(
            get_shuffle_partitions(spark), key
        )
        try:
            with temporary_settings(spark, UNSORTED_WRITE_SETTINGS):
                writer.saveAsTable(table, "parquet", path=self.child(name))
            return spark.table(table)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")

    def rename(self, old_path: str, new_path: str) -> None:
        """Move a file or subfolder. Both paths are relative to this folder."""
        target = self._path.suffix("/" + new_path)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._path.suffix("/" + old_path), target):
            raise OSError(
                f"could not rename {self.child(old_path)} to {self.child(new_path)}"
            )


def materialize(df: DataFrame, label: str, **parquet_options) -> DataFrame:
    """Materialize ``df`` as a scratch table that persists until the application ends.

    Unlike a cached DataFrame, the table has a measured size, which Spark uses to choose a join strategy.
    """
    return ScratchFolder(df.sparkSession, label).materialize(
        df, "rows", **parquet_options
    )


def resolve_output_folder(spark: SparkSession, destination: str | None) -> str:
    """Return a job's output folder: ``destination`` if given, otherwise a new scratch folder for a trial run."""
    return str(destination) if destination else ScratchFolder(spark, "output").uri
