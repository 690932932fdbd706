"""Read tables as file streams and run streaming queries with checkpoints stored alongside their output."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, spark_partition_id

from heartwood.session import shuffle_partitions
from heartwood.sources.tables import OutputFolder, table_path
from heartwood.storage import join_path, exists

BatchWriter = Callable[[DataFrame, int], None]

CHECKPOINT = "checkpoint"

# Input bytes per shuffle partition in each micro-batch. Limits the batch size when processing a backlog.
BATCH_BYTES_PER_PARTITION = 128 * 1024**2
MIN_ROWS_PER_TASK = 10_000

# Arbitrarily late records are accepted, so no watermark can evict state. RocksDB stores it on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream."""
    table_path(spark, data_dir, table_name)
    # A glob pattern lets the path match either a single file or a directory.
    path_glob = join_path(data_dir, f"{{{table_name}}}.parquet")
    batch_bytes = BATCH_BYTES_PER_PARTITION * shuffle_partitions(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path_glob)
    )


def first_arrivals(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, however late the duplicates arrive. Only keys are stored in state.

    Unlike batch deduplication, Spark's streaming deduplication shuffles every duplicate. To avoid skew, rows are first
    deduplicated by key and input partition, which spreads a hot key's duplicates across tasks.
    """
    partially_deduplicated = rows.withColumn(
        "_reader", spark_partition_id()
    ).dropDuplicates([key, "_reader"])
    return partially_deduplicated.drop("_reader").dropDuplicates([key])


def updated_arrivals(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream of narrow rows in update mode.

    Unlike ``first_arrivals``, this stores whole rows in state but needs only one shuffle. Partial aggregation removes
    duplicates before that shuffle. A row is new if all its occurrences so far are in the same micro-batch.
    """
    timestamped = rows.withColumn("_batch_time", current_timestamp())
    flagged = timestamped.groupBy(rows.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")


def has_started(out: OutputFolder) -> bool:
    """Return whether the output directory contains a streaming checkpoint from a previous run."""
    return exists(out.spark, out.path(CHECKPOINT))


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so a query can copy them at startup."""
    unset_keys = [name for name in STATE_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def reads_batch_repeatedly(write: BatchWriter) -> BatchWriter:
    """Wrap a multi-output writer to cache its micro-batch, so that each output does not repeat the state update.

    Small batches are coalesced to avoid writing one tiny file per state partition.
    """

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        try:
            n_rows = batch_df.persist().count()
            write(batch_df.coalesce(1 + n_rows // MIN_ROWS_PER_TASK), batch_id)
        finally:
            batch_df.unpersist()

    return write_cached


def run_stream(
    rows: DataFrame,
    output_mode: str,
    out: OutputFolder,
    write: BatchWriter,
    every: str | None,
) -> None:
    """Call ``write`` with each micro-batch and its batch ID, resuming from the checkpoint in ``out``.

    By default, this returns once all available files are processed. If ``every`` is set to a trigger interval such as
    ``"1 minute"``, it keeps polling for new files. An interrupted batch is replayed with the same batch ID.
    """
    writer = rows.writeStream.outputMode(output_mode).option(
        "checkpointLocation", out.path(CHECKPOINT)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _state_defaults(out.spark):
        query = writer.foreachBatch(write).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
