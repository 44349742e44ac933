"""Read and write file-based change feeds, and run streaming queries over them.

A feed is a directory to which Parquet files are appended in arrival order. Files are never rewritten,
since the file stream source would not detect it. :func:`append_to_feed` adds a set of files atomically,
so a micro-batch never sees a later record without the earlier ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cdcflow.functions.names import named
from cdcflow.operators.changes import ARRIVAL_ORDER, with_record_pos
from cdcflow.session import session_settings
from cdcflow.sources.feed import RECORD_SCHEMA
from cdcflow.sources.files import partition_value, read_files
from cdcflow.sources.folders import Folder
from cdcflow.streaming.seen import RangeBits, aggregate_seen_deliveries

BatchHandler = Callable[[DataFrame, str], None]

# State never expires here, and Spark's default state store would keep several versions of all of it on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.maxMemoryUsageMB": "256",
    # Tracking the row count would cost a lookup before every write.
    "rocksdb.trackTotalNumberOfRows": "false",
}
# Each row group is read by one task, so small row groups let all cores parse a delivery that has only a few files.
# Images are mostly unique, so every row group would build a dictionary only to fall back to plain encoding.
_SPLITTABLE_PARQUET_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.enable.dictionary#new_image": "false",
}
# Keeping a writer open for each of the few output partitions avoids sorting full records by partition first.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def read_feed_stream(
    spark: SparkSession, feed_path: str, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(Folder(spark, feed_path).make())
    )


def _start_query(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query with the RocksDB state store, unless the session or checkpoint config overrides it."""
    spark = writer._spark
    defaults = {
        f"spark.sql.streaming.stateStore.{name}": value
        for name, value in _ROCKSDB_STATE_STORE_CONF.items()
    }
    with session_settings(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def run_streams(
    stages: Sequence[tuple[DataStreamWriter, str]], interval: str | None = None
) -> None:
    """Run streaming queries from their checkpoints. Later queries may read the output of earlier ones.

    Without ``interval``, they run sequentially until caught up. With it, they run concurrently until one fails.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with ExitStack() as stack:
        queries = []
        for writer, checkpoint in stages:
            queries.append(_start_query(writer.trigger(**trigger), checkpoint))
            stack.callback(queries[-1].stop)
            if not interval:
                queries[-1].awaitTermination()
        while interval and not any(query.awaitTermination(1) for query in queries):
            pass


def run_stream(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> None:
    run_streams([(writer, checkpoint)], interval)


@contextmanager
def running(
    writer: DataStreamWriter, checkpoint: str, interval: str = "0.2 seconds"
) -> Iterator[StreamingQuery]:
    """Run a streaming query in the background and stop it when the context exits."""
    query = _start_query(writer.trigger(processingTime=interval), checkpoint)
    try:
        yield query
    finally:
        query.stop()


def build_batch_writer(
    stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each micro-batch and a unique batch name.

    After a failure, Spark retries the last batch under the same name, which lets the handler write
    idempotently. The name includes the query id, so a new checkpoint never reuses a name.
    """
    spark_context = stream.sparkSession.sparkContext

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(
            batch,
            f"{spark_context.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
        )

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    run_stream(build_batch_writer(stream, handler, output_mode), checkpoint, interval)


def build_deduplicating_writer(
    records: DataFrame, handler: BatchHandler, range_bits: RangeBits | None = None
) -> DataStreamWriter:
    """Build a writer that passes only each change's first delivery to ``handler``, however late duplicates arrive.

    Spark's keyed state stores only the source table and ``seq`` of each delivery. A change is new if all its deliveries
    so far are in the current micro-batch, and the same shuffle determines which arrived first. Records with a null in
    either column cannot be deduplicated and always pass through. ``handler`` must consume all rows exactly once, as a
    write does, for Spark to commit the state. ``range_bits`` must not change for the lifetime of the checkpoint.
    """
    has_key = F.col("source_table").isNotNull() & F.col("seq").isNotNull()
    seen = aggregate_seen_deliveries(records.where(has_key), range_bits).withColumn(
        "_is_remembered", F.lit(True)
    )
    # Sorting is fast only with a high-cardinality leading key. Records without a key are distributed by arrival.
    change_window = Window.partitionBy(
        "seq", "source_table", F.when(~has_key, F.xxhash64(*ARRIVAL_ORDER))
    )
    ordered_window = change_window.orderBy("_is_remembered", *ARRIVAL_ORDER)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_delivery_count = F.sum(F.when(F.col("_is_remembered"), 1).otherwise(-1)).over(
        full_window
    )
    is_first = (F.row_number().over(ordered_window) == 1) & (prior_delivery_count == 0)

    def deduplicate_batch(batch: DataFrame, batch_name: str) -> None:
        flagged = with_record_pos(batch).withColumn("_passes", ~has_key | is_first)
        handler(
            flagged.where("_passes").select(*map(named, records.columns)), batch_name
        )

    return build_batch_writer(
        records.unionByName(seen, allowMissingColumns=True), deduplicate_batch, "update"
    )


def copy_new_files(
    spark: SparkSession,
    feed_path: str,
    schema: StructType,
    output_path: str,
    checkpoint: str,
    run_no: int,
) -> None:
    """Append rows from all files not committed by an earlier run to ``output_path``, tagged with ``run_no``."""
    tagged = read_feed_stream(spark, feed_path, schema).withColumn(
        "run_no", F.lit(run_no)
    )
    run_stream(
        tagged.writeStream.format("parquet").option("path", output_path), checkpoint
    )


def read_feed(
    spark: SparkSession, feed_path: str, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Read the current contents of a feed directory as a batch DataFrame."""
    return read_files(
        spark,
        Folder(spark, feed_path).make(),
        "parquet",
        schema,
        recursiveFileLookup="true",
    )


def append_to_feed(df: DataFrame, feed_path: str) -> None:
    """Atomically append rows to a feed directory as a single delivery."""
    folder = Folder(df.sparkSession, feed_path)
    delivery_id = uuid.uuid4().hex
    df.write.options(**_SPLITTABLE_PARQUET_OPTIONS).parquet(
        folder.path(f"_{delivery_id}")
    )
    folder.reveal(f"_{delivery_id}", f"delivery-{delivery_id}")


def _stage_partitions(df: DataFrame, part: Column, folder: Folder) -> dict[str, str]:
    """Write rows to hidden staging directories in one pass, and return the paths keyed by ``part`` value."""
    staging_dir = f"_{uuid.uuid4().hex}"
    with session_settings(df.sparkSession, _CONCURRENT_WRITERS_CONF):
        df.withColumn("part", part).write.options(
            **_SPLITTABLE_PARQUET_OPTIONS
        ).partitionBy("part").parquet(folder.path(staging_dir))
    return {
        partition_value(name): f"{staging_dir}/{name}"
        for name in folder.names(staging_dir)
    }


def route_to_feeds(df: DataFrame, destination: Column, root: str, batch: str) -> None:
    """Write each row to the feed directory under ``root`` named by ``destination``. Idempotent per ``batch``."""
    folder = Folder(df.sparkSession, root)
    for feed_name, staging_path in _stage_partitions(df, destination, folder).items():
        delivery_path = f"{feed_name}/delivery-{batch}"
        if not folder.has(delivery_path):
            folder.reveal(staging_path, delivery_path)


def replay(
    df: DataFrame,
    order_column: str,
    feed_path: str,
    catch_up: Callable[[], None],
    num_deliveries: int = 3,
) -> None:
    """Replay stored records into a feed directory in roughly equal deliveries, split by ``order_column``.

    ``catch_up`` runs the stream after each delivery, so the job is stopped and restarted between deliveries.
    """
    folder = Folder(df.sparkSession, feed_path)
    bounds = df.approxQuantile(
        order_column, [i / num_deliveries for i in range(1, num_deliveries)], 0.01
    )
    staging_paths = _stage_partitions(
        df,
        sum(((F.col(order_column) > bound).cast("int") for bound in bounds), F.lit(0)),
        folder,
    )
    for partition in map(str, range(num_deliveries)):
        if partition in staging_paths:
            folder.reveal(staging_paths[partition], f"delivery-{uuid.uuid4().hex}")
        catch_up()
