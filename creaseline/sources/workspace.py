"""Intermediate results, kept in the shared folder `spark.checkpoint.dir` so that they outlive any executor."""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from creaseline.sources.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, setting it if needed. Only local mode may omit the config."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="creaseline-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return ManagedFolder(spark, shared_folder(spark), prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid rescanning its large inputs on every use."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    A checkpoint inherits its plan's size estimate, whereas a written table has accurate size statistics. Iterative
    jobs need these because estimates multiply with every join, and broadcast decisions should use actual sizes.
    """
    return _write_and_read(df, new_work_folder(df.sparkSession, prefix))


class LoopTable:
    """A `work_table` that is rewritten on every iteration. Only the last two versions are retained."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._versions: list[ManagedFolder] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Write the next version and read it back. `df` may depend on either of the previous two versions."""
        spark = df.sparkSession
        self._versions.append(ManagedFolder(spark, shared_folder(spark), self._purpose))
        materialized_df = _write_and_read(df, self._versions[-1].path)
        if len(self._versions) > 2:
            self._versions.pop(0).discard()
        return materialized_df
