"""Sinks for streaming aggregates on plain Parquet, and how to run a stream to completion.

A streaming aggregate in update mode emits only the keys a micro-batch
changed. ``write_changelog`` stores each micro-batch's output in its own
``_batch`` partition, overwritten if the batch is replayed, so the sink is
exactly-once without a transactional table format. ``read_latest`` folds the
changelog into the current value per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblake.sources.bronze import qualified

BATCH_COLUMN = "_batch"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CHANGELOG_SETTING = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

CHECKPOINT_FILES_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
SIMPLE_CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session names a provider.

    The stateful streams keep every event id, window and key (no lateness
    cut-off), so their state grows with the data; RocksDB holds it on local
    disk with checkpointed changes instead of in executor memory. A restarted
    query keeps the provider recorded in its checkpoint. A micro-batch stores
    only what it changed, unless the session says otherwise.
    """
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    if spark.conf.get(STATE_CHANGELOG_SETTING, None) is None:
        spark.conf.set(STATE_CHANGELOG_SETTING, "true")


def write_local_checkpoints_directly(spark: SparkSession, checkpoint: str) -> None:
    """Write checkpoint files on a local disk without starting other programs, unless the session names a way.

    Spark's usual way asks the shell about each local file, several times in a
    micro-batch and for each state partition. Other file systems keep that way,
    which renames atomically there.
    """
    if spark.conf.get(CHECKPOINT_FILES_SETTING, None) in (None, SIMPLE_CHECKPOINT_FILES):
        if qualified(spark, checkpoint).startswith("file:"):
            spark.conf.set(CHECKPOINT_FILES_SETTING, SIMPLE_CHECKPOINT_FILES)
        else:
            spark.conf.unset(CHECKPOINT_FILES_SETTING)


def run(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``handle`` on every micro-batch.

    Without ``processing_time`` the stream processes everything available
    and stops (``availableNow``), which is also how a scheduled job catches
    up; with it, the query keeps running at that interval. The returned
    query has finished when ``processing_time`` is None.
    """
    keep_state_on_disk(stream.sparkSession)
    write_local_checkpoints_directly(stream.sparkSession, checkpoint)
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def write_changelog(batch: DataFrame, epoch_id: int, path: str) -> None:
    """Store one micro-batch's changed rows under ``_batch=<epoch_id>`` (replays overwrite it)."""
    (
        batch.withColumn(BATCH_COLUMN, F.lit(epoch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def changelog_stream(
    aggregate: DataFrame,
    sink: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a changelog at ``sink``."""
    return run(
        aggregate, checkpoint, lambda df, epoch: write_changelog(df, epoch, sink), "update", processing_time
    )


def read_latest(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current value per key: the row from the latest micro-batch that changed it."""
    log = spark.read.parquet(sink)
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
