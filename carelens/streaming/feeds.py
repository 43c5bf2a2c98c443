"""Helpers for reading tables as streams and writing streams to stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from carelens.sources import files
from carelens.sources.schemas import Table
from carelens.sources.stored import StoredTable

# State grows with the input, so store it in RocksDB rather than on the heap. Values already
# configured on the session take precedence over these defaults.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a file stream.

    With an ``interval``, such as ``"1 minute"``, a job runs indefinitely. Without one, it processes
    the available files and returns. ``batch_bytes`` limits the micro-batch size, which also bounds
    the number of rows that a skewed key can send to one task.
    """

    interval: str | None = None
    batch_bytes: int = 4 * 2**30


def read_feed(
    spark: SparkSession, folder: str, table: Table, settings: Pace
) -> DataFrame:
    """Read the ``<table>.parquet`` file or folder as a stream, using its declared schema."""
    if not files.exists(spark, f"{folder}/{table.name}.parquet"):
        raise FileNotFoundError(f"{folder} holds no feed named {table.name}.parquet")
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", settings.batch_bytes
    )
    # Process files regardless of their modification time.
    reader = reader.option("maxFileAge", "36500d")
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{folder}/{table.name}[.]parquet")


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str, settings: Pace
) -> None:
    """Run a streaming query, resuming from the offsets and state in ``checkpoint_path``."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    unset_keys = [
        name for name in STATE_STORE_SETTINGS if spark.conf.get(name, None) is None
    ]
    try:
        for name in unset_keys:
            spark.conf.set(name, STATE_STORE_SETTINGS[name])
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_changes(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    table: StoredTable,
    settings: Pace,
) -> DataFrame:
    """Call ``process_batch`` on each batch's new or updated rows and return the target table."""

    def on_batch(batch_df, _):
        # Persist so that reading the batch twice does not rerun the stateful operators.
        batch_df.persist()
        try:
            if batch_df.count():
                process_batch(batch_df)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
    run_stream(stream_df.sparkSession, writer, f"{table.folder}/_progress", settings)
    return table.read()


def upsert_stream(
    aggregated_df: DataFrame, folder: str, key: Sequence[str], settings: Pace
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a stored table, and return it."""
    table = StoredTable(aggregated_df.sparkSession, folder, aggregated_df.schema, key)
    return process_changes(aggregated_df, table.upsert, table, settings)
