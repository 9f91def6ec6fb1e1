"""Read a table as a stream and run a job's micro-batches against a table store."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens.session import default_settings
from staylens.sources import schemas
from staylens.sources.store import TableStore

# Split a large backlog into batches so that a restart reprocesses only one of them.
MAX_BYTES_PER_BATCH = 256 * 2**30

# State never expires, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports (numRowsTotal) costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with the table's declared schema."""
    reader = spark.readStream.schema(schemas.SCHEMA_BY_TABLE[table])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # The streaming file source accepts a single file only as a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side step, so rows are first deduplicated within each Arrow
    batch. This prevents a repeatedly redelivered row from overloading the task that handles its key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start_job(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch's new or updated rows to ``process_batch``.

    If ``every`` gives a trigger interval, such as ``"1 minute"``, the query keeps running; otherwise
    it stops after processing the available data. The checkpoint is stored with the tables, so a
    restart resumes the query. An interrupted batch is replayed with the same batch ID, so the
    handler must label its writes with :func:`format_batch_label` to make them idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_progress/{name}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        return writer.start()


def format_batch_label(batch_id: int) -> str:
    """Return the label used as the idempotency key for a micro-batch's writes."""
    return f"batch-{batch_id}"


def _use_state_store_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults for unset state store options; a query copies them at startup."""
    return default_settings(spark, STATE_STORE_CONFIG)
