"""Materialize intermediate results so they are computed once and survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skytally.storage import folders


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a single-machine session without the setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="skytally-"))
    return configured_dir or sc.getCheckpointDir()


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return folders.qualify_path(
        spark, f"{get_shared_folder(spark)}/skytally-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared folder and read it back, so that Spark knows its size."""
    return _materialize_to_folder(df, new_work_folder(df.sparkSession))


@contextmanager
def staged(df: DataFrame, staging_dir: str | None = None) -> Iterator[DataFrame]:
    """Yield `df` as a temporary Parquet table in `staging_dir` (default: the shared folder), deleted on exit."""
    spark = df.sparkSession
    with folders.TemporaryFolder(
        spark, staging_dir or get_shared_folder(spark)
    ) as folder:
        yield _materialize_to_folder(df, folder)


class LoopState:
    """State of an iterative algorithm, stored as a table in the shared folder. Only the latest version is kept.

    Checkpoints would accumulate, and each inherits the size estimate of its source plan. Joins multiply these
    estimates, so repeated self-joins inflate them until query planning stalls.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder: folders.TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize and return the new state. The DataFrame from the previous call can no longer be read."""
        old_folder, self._folder = self._folder, folders.TemporaryFolder(
            self._spark, get_shared_folder(self._spark)
        )
        materialized = _materialize_to_folder(df, self._folder.location)
        if old_folder:
            old_folder.remove()
        return materialized


def _materialize_to_folder(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
