"""Shared streaming utilities: file sources and exactly-once publishing of micro-batches."""

import uuid
from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from starmart.scratch import scratch_scope
from starmart.session import temporary_settings
from starmart.sources.folders import ALL_FILES_OPTIONS, Folder
from starmart.sources.releases import Release

BatchHandler = Callable[[Release, DataFrame], None]

# A backlog is processed in micro-batches of about this many input bytes.
MAX_BATCH_BYTES = 16 << 30

_STATE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


def batched_reader(
    spark: SparkSession, batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that reads up to `batch_bytes` per micro-batch, but always at least one file."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files that land in `folder` or its subfolders as a stream."""
    return (
        batched_reader(spark, batch_bytes)
        .schema(schema)
        .options(**ALL_FILES_OPTIONS)
        .parquet(str(folder))
    )


def create_tables(
    spark: SparkSession, target: str, schemas: Mapping[str, StructType | str]
) -> None:
    """Publish any missing tables as empty tables, so that they can be read before the first micro-batch."""
    release = Release.latest(spark, target)
    if not schemas.keys() <= release.tables.keys():
        for name, schema in schemas.items():
            release.create(name, schema)
        release.publish()


def publish_batches(
    stream: DataFrame, mode: str, handler: BatchHandler, target: str, every: str | None
) -> StreamingQuery:
    """Start a query that runs `handler` on each micro-batch and publishes its writes as one release.

    `mode` is the output mode. `every` is the trigger interval (e.g. '5 minutes'); without it, the query processes
    the available data and stops. `handler` must fully consume its batch exactly once, because only then do stateful
    operators commit their state. State uses the session's shuffle partition count, or one partition per core if unset.
    """
    spark = stream.sparkSession
    if "last_batch" in Release.latest(spark, target).notes and not Folder(
        spark, target
    ).has("_checkpoint"):
        raise ValueError(
            f"{target} has lost its checkpoint, so a stream would load everything a second time"
        )
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{target}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup, so the original settings can be restored afterwards.
    with _QUERY_START_LOCK:
        num_partitions = spark.conf.get(
            _STATE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
        )
        with temporary_settings(spark, {_STATE_PARTITIONS_SETTING: num_partitions}):
            return writer.foreachBatch(_exactly_once(spark, target, handler)).start()


def _exactly_once(
    spark: SparkSession, target: str, handler: BatchHandler
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent `foreachBatch` callback that records batch ids and skips a batch replayed after a crash."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        release = Release.latest(spark, target)
        if batch_id == release.notes.get("last_batch"):
            # The batch is already published, but must still be consumed for Spark to commit its state.
            batch_df.write.format("noop").mode("overwrite").save()
            return

        # AQE is disabled in a stateful query's own session, so pass the batch to the caller's session through a view.
        view = f"batch_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view)
        try:
            with scratch_scope(spark):
                handler(
                    release,
                    spark.table(
                        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
                    ),
                )
        finally:
            spark.catalog.dropGlobalTempView(view)
        release.notes["last_batch"] = batch_id
        release.publish()

    return publish_batch
