"""Replay a stored table through a streaming job in arrival order, as in a backfill."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.scratch import scratch_path
from starmart.sources.export_files import unpack_archive
from starmart.sources.folders import Folder
from starmart.streaming.runtime import read_landing

NUM_REPLAY_BATCHES = 3


def replay_table(
    df: DataFrame,
    order_column: str,
    job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Stream all rows of `df` to `job` in `num_batches` batches, ordered by the integer column `order_column`."""
    spark = df.sparkSession
    pending = Folder(spark, scratch_path(spark, "waiting"))
    _assign_replay_batches(df, order_column, num_batches).write.partitionBy(
        "wave"
    ).parquet(pending.path)
    _replay_batches(
        pending, lambda landing_path: job(read_landing(spark, landing_path, df.schema))
    )


def replay_files(
    lines: DataFrame,
    job: Callable[[str], StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Deliver all archived export files in `num_batches` batches to the landing folder passed to `job`."""
    pending = Folder(lines.sparkSession, scratch_path(lines.sparkSession, "waiting"))
    unpack_archive(
        _assign_replay_batches(lines, "file_id", num_batches), pending.path, "wave"
    )
    _replay_batches(pending, job)


def _assign_replay_batches(
    df: DataFrame, order_column: str, num_batches: int
) -> DataFrame:
    bounds = df.approxQuantile(
        order_column, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    return df.withColumn(
        "wave",
        sum(((col(order_column) > bound).cast("int") for bound in bounds), lit(0)),
    )


def _replay_batches(pending: Folder, job: Callable[[str], StreamingQuery]) -> None:
    """Move batches to the landing folder one at a time, restarting the job from its checkpoint for each."""
    landing = Folder(pending.spark, scratch_path(pending.spark, "landing"))
    landing.create()
    batch_ids = sorted(
        int(name.removeprefix("wave=")) for name in pending.names("wave=*")
    )
    for batch_id in batch_ids:
        pending.move(f"wave={batch_id}", landing, f"wave-{batch_id}")
        job(landing.path).awaitTermination()
    if not batch_ids:
        job(landing.path).awaitTermination()
