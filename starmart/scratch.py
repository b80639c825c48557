"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.folders import Folder

_RUN_FOLDER = f"starmart-{uuid.uuid4().hex}"
_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the application exits."""
    return f"{(_scope.get() or _run_folder(spark)).path}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, so they do not accumulate in long-running jobs."""
    with _run_folder(spark).temporary_child() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    The result is computed once, survives executor loss and has its lineage truncated. Unlike a checkpoint,
    it supports column pruning and gives Spark accurate size statistics for choosing broadcast joins.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def _run_folder(spark: SparkSession) -> Folder:
    folder = Folder(spark, get_checkpoint_dir(spark)).child(_RUN_FOLDER)
    folder.create_temporary()
    return folder
