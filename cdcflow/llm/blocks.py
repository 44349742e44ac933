"""Block-based shuffle for workloads with one key per word, or per few bytes, of a corpus.

One Spark row per key would produce shuffle files several times the size of the corpus. Instead, documents are packed
into *blocks* of a few megabytes. Each block pre-aggregates its keys and sends one *message* (a ``PARCEL_SCHEMA`` row)
to each *bucket* of the key space. Spark groups the messages by bucket; responses are shuffled back the same way and
cogrouped with their blocks. This limits skew: even a hot key that makes up a third of the corpus reaches its bucket
only once per block. When there are too many receivers for one message each, records are batched into shared rows and
routed through :mod:`cdcflow.llm.routes`.

Blocks are materialized before use, so a retried task sends exactly the same messages.
"""

from __future__ import annotations

import gc
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cdcflow.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    sizes_to_offsets,
    run_offsets,
    split_batches,
    iter_tiles,
    weighted_bincount,
)
from cdcflow.llm.routes import Route
from cdcflow.session import new_temp_path, scratch, session_settings

BLOCK_SCHEMA = "block long, weight long, body binary"
PARCEL_SCHEMA = (
    "receiver long, sender long, size long, is_squeezed boolean, body binary"
)
LARGE_ROWS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#body": "false",
}

# Messages averaging fewer records than this are too small to benefit from individual compression.
_SQUEEZE_FROM = 128
# A task buffers this many bytes of records before sorting them by relay.
_GATHER_BYTES = 32 << 20
# Task code accounts for a few thousand GC-tracked objects. A count above this means the worker has loaded modules.
_MOST_LOOSE_OBJECTS = 10_000
_TALLY = np.dtype([("key", "u4"), ("count", "u4")])
_TOTAL = np.dtype([("count", "u4")])
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Disable catalog partition management so a table stays readable after its catalog entry is dropped.
_SELF_CONTAINED = {"spark.sql.hive.manageFilesourcePartitions": "false"}

Block = dict[str, np.ndarray]
Columns = dict[str, object]
ReceivedRecords = tuple[np.ndarray, np.ndarray]


class Interim:
    """An intermediate result materialized to a new table in shared storage. Its shuffle files are cleaned up."""

    def __init__(self, df: DataFrame, *partition_by: str, **options: str):
        self._spark = df.sparkSession
        self._path = new_temp_path(df.sparkSession)
        self._write(df, *partition_by, **options)

    def _write(self, df: DataFrame, *partition_by: str, **options: str) -> None:
        writer = df.write.options(
            **(LARGE_ROWS if "body" in df.columns else {}), **options
        )
        with session_settings(self._spark, _FREE_SHUFFLES):
            writer.partitionBy(*partition_by).parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def discard(self, partition: str = "") -> None:
        """Delete this table or one of its partitions. Call only when the data will not be read again."""
        sc = self._spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{self._path}/{partition}")
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


class MaterializedResult(Interim):
    """The materialized result of ``compute``. Any intermediate tables it creates are deleted afterwards."""

    def __init__(self, spark: SparkSession, compute: Callable[[], DataFrame]):
        self._spark = spark
        self._path = new_temp_path(spark)
        with scratch(spark):
            self._write(compute())


class BucketedTable(Interim):
    """A table bucketed by ``block``, so that :func:`visit` shuffles only the messages and not the blocks.

    ``parts`` are written sequentially, and each part's shuffle files are cleaned up before the next write.
    """

    def __init__(
        self, parts: list[DataFrame], buckets: int, partition_by: str | None = None
    ):
        self._spark = parts[0].sparkSession
        table_name = f"interim_{uuid.uuid4().hex}"
        self._path = new_temp_path(self._spark)
        buckets = max(
            1,
            min(
                buckets,
                int(self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
        )
        with session_settings(self._spark, _FREE_SHUFFLES | _SELF_CONTAINED):
            try:
                for part in parts:
                    writer = part.write.options(path=self._path, **LARGE_ROWS).bucketBy(
                        buckets, "block"
                    )
                    writer.saveAsTable(table_name, "parquet", "append", partition_by)
                self.rows = self._spark.table(table_name)
            finally:
                self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class ShuffleMessages(NamedTuple):
    """Message rows, the dtype of their records, and the approximate number of receivers (``spread``).

    ``spread`` determines the route, so it affects performance but not results.
    """

    parcels: DataFrame
    dtype: np.dtype
    spread: int = 1

    def where(self, condition: Column) -> ShuffleMessages:
        return self._replace(parcels=self.parcels.where(condition))


def as_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _freeze_worker_gc() -> None:
    """Exclude the modules loaded by a Python worker from cyclic garbage collection.

    Spark runs a collection after every task, and scanning all module objects takes longer than a short task.
    """
    if len(gc.get_objects()) > _MOST_LOOSE_OBJECTS:
        gc.collect()
        if len(gc.get_objects()) > _MOST_LOOSE_OBJECTS:
            gc.freeze()


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns, casting them to ``schema``."""
    arrow_schema = as_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        for columns in work(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    column: str,
    limit: int,
) -> DataFrame:
    """Apply ``work`` to slices of rows with at most ``limit`` bytes or elements in ``column``."""
    return map_batches(
        df, lambda batches: map(work, split_batches(batches, column, limit)), schema
    )


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from ``fields``, ignoring any that are not in ``dtype``."""
    result = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        result[name] = fields[name]
    return result


def _as_bytes(values: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
    )


def _compress_array(values: np.ndarray) -> bytes:
    """Compress with zstd after splitting into byte planes, so small or sorted numbers compress well."""
    rows = _as_bytes(values)
    planes = np.empty((values.itemsize, len(values)), np.uint8)
    for tile in iter_tiles(values):
        planes[:, tile] = rows[tile].T
    return pa.compress(planes.ravel(), "zstd", asbytes=True)


def _decompress_array(body: bytes | pa.Buffer, out: np.ndarray) -> np.ndarray:
    """Decompress the output of :func:`_compress_array` into ``out``, which must be zero-filled.

    All-zero byte planes, which are common for small numbers, are skipped.
    """
    planes = np.frombuffer(pa.decompress(body, out.nbytes, "zstd"), np.uint8).reshape(
        out.itemsize, len(out)
    )
    rows = _as_bytes(out)
    nonzero_planes = np.flatnonzero(planes.max(axis=1, initial=0)).tolist()
    for tile in iter_tiles(out):
        part = rows[tile]
        for plane in nonzero_planes:
            part[:, plane] = planes[plane, tile]
    return out


def pack(number: int, block: Block, weight: int = 0) -> Columns:
    """Serialize a block to a ``BLOCK_SCHEMA`` row."""
    body = pickle.dumps(
        {
            name: (values.dtype, len(values), _compress_array(values))
            for name, values in block.items()
        }
    )
    return {"block": [number], "weight": [weight], "body": [body]}


def _deserialize_block(body: pa.Scalar) -> Block:
    fields = pickle.loads(body.as_buffer())
    return {
        name: _decompress_array(compressed, np.zeros(size, dtype))
        for name, (dtype, size, compressed) in fields.items()
    }


def build_blocks(
    df: DataFrame,
    build_fn: Callable[[pa.RecordBatch], tuple[Block, int]],
    column: str,
    limit: int,
) -> DataFrame:
    """Build one block per slice of ``df``. The result must be materialized before use.

    ``build_fn`` returns the block and its weight.
    """

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_block_number = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(
            split_batches(batches, column, limit), first_block_number
        ):
            yield pack(number, *build_fn(rows))

    return map_batches(df, build_partition, BLOCK_SCHEMA)


def total_weight(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("weight")).collect()[0][0] or 0


def store_blocks(
    df: DataFrame,
    build_fn: Callable[[pa.RecordBatch], tuple[Block, int]],
    column: str,
    limit: int,
) -> tuple[Interim, int]:
    """Materialize the output of :func:`build_blocks` and return the table and its total weight."""
    blocks = Interim(build_blocks(df, build_fn, column, limit))
    return blocks, total_weight(blocks.rows)


def id_fields(ids: pa.Array) -> Block:
    """Convert ids to block fields. Nulls are stored as the maximum int64 so they sort last."""
    return {
        "ids": ids.fill_null(np.iinfo(np.int64).max).to_numpy(),
        "no_id": ids.is_null().to_numpy(False),
    }


def id_column(block: Block, rows: np.ndarray | slice = slice(None)) -> pa.Array:
    return pa.array(block["ids"][rows], mask=block["no_id"][rows])


def numbered_ids(number: int, block: Block) -> Columns:
    """Return the block number, row index and ``doc_id`` of each row in a block."""
    num_rows = len(block["ids"])
    return {
        "block": np.full(num_rows, number),
        "row": np.arange(num_rows),
        "doc_id": id_column(block),
    }


def map_blocks(
    blocks: DataFrame, work: Callable[[int, Block], Columns], schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for number, body in zip(
                batch["block"].to_pylist(), batch["body"], strict=True
            ):
                yield work(number, _deserialize_block(body))

    return map_batches(blocks, process_partition, schema)


def bucket_count(weight: int, weight_per_bucket: int) -> int:
    return max(1, -(-weight // weight_per_bucket))


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 64-bit keys into equal-width buckets, so sorted keys are also sorted by bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int64
    )


def short_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Return the high 32 bits of each key's relative position within its bucket."""
    return (keys * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)


def send(sender: int, receivers: np.ndarray, payload: np.ndarray) -> Columns:
    """Pack records into one ``PARCEL_SCHEMA`` row per receiver. ``receivers`` must be sorted, one entry per record."""
    offsets = run_offsets(receivers)
    num_messages = len(offsets) - 1
    should_compress = len(payload) >= _SQUEEZE_FROM * num_messages
    if should_compress:
        bodies = [
            _compress_array(payload[start:end])
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        ]
    else:
        bodies = to_binary_array(_as_bytes(payload).ravel(), offsets * payload.itemsize)
    return {
        "receiver": receivers[offsets[:-1]],
        "sender": np.full(num_messages, sender),
        "size": np.diff(offsets),
        "is_squeezed": np.full(num_messages, should_compress),
        "body": bodies,
    }


def receive(parcels: pa.Table, dtype: np.dtype) -> ReceivedRecords:
    """Unpack messages into records and their senders, sorted by sender and then by send order."""
    parcels = parcels.sort_by([("is_squeezed", "ascending"), ("sender", "ascending")])
    sizes = parcels["size"].to_numpy()
    num_uncompressed = parcels.num_rows - (pc.sum(parcels["is_squeezed"]).as_py() or 0)
    offsets = sizes_to_offsets(sizes).tolist()
    message_senders = parcels["sender"].to_numpy()
    payload = np.zeros(offsets[-1], dtype)
    senders = np.empty(offsets[-1], message_senders.dtype)
    senders[: offsets[num_uncompressed]] = np.repeat(
        message_senders[:num_uncompressed], sizes[:num_uncompressed]
    )
    payload[: offsets[num_uncompressed]].view(np.uint8)[:] = to_byte_buffers(
        parcels["body"][:num_uncompressed]
    )[0]
    for row, body in enumerate(parcels["body"][num_uncompressed:], num_uncompressed):
        _decompress_array(body.as_buffer(), payload[offsets[row] : offsets[row + 1]])
        senders[offsets[row] : offsets[row + 1]] = message_senders[row]
    if 0 < num_uncompressed < parcels.num_rows:
        order = np.argsort(senders, kind="stable")
        return payload.take(order), senders[order]
    return payload, senders


def envelope_dtype(dtype: np.dtype) -> np.dtype:
    """Return the dtype of an *envelope*: a record tagged with its receiver and sender.

    Envelopes let records with different senders and receivers share a message.
    """
    return np.dtype([("receiver", "i8"), ("sender", "i8"), ("record", dtype)])


def to_envelopes(parcels: pa.Table, dtype: np.dtype) -> np.ndarray:
    indexed = parcels.drop_columns("sender").append_column(
        "sender", pa.array(np.arange(parcels.num_rows))
    )
    payload, row_indices = receive(indexed, dtype)
    endpoints = {
        name: parcels[name].to_numpy()[row_indices] for name in ("receiver", "sender")
    }
    return records(envelope_dtype(dtype), **endpoints, record=payload)


def forward_envelopes(letters: np.ndarray, route: Route, hop: int) -> Columns:
    """Pack envelopes into next-hop messages, keeping those of each sender-receiver pair together and in order."""
    destinations = route.stops(letters["sender"], letters["receiver"], hop)
    order = np.lexsort((letters["sender"], destinations))
    return send(0, destinations[order], letters.take(order))


def _send_first_hop(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, route: Route
) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(to_envelopes(pa.table(batch), dtype))
        if sum(envelopes.nbytes for envelopes in buffer) >= _GATHER_BYTES:
            yield forward_envelopes(np.concatenate(buffer), route, 1)
            buffer = []
    if buffer:
        yield forward_envelopes(np.concatenate(buffer), route, 1)


def _relay_envelopes(
    stop: int, letters: np.ndarray, senders: np.ndarray, route: Route, hop: int
) -> Columns:
    return forward_envelopes(letters, route, hop)


def open_letters(parcels: pa.Table, dtype: np.dtype) -> ReceivedRecords:
    """Unpack relayed messages into records and their original senders, like :func:`receive`."""
    envelopes, _ = receive(parcels, envelope_dtype(dtype))
    order = np.argsort(envelopes["sender"], kind="stable")
    return envelopes["record"].take(order), envelopes["sender"][order]


def _last_hop(
    mail: ShuffleMessages,
) -> tuple[DataFrame, Callable[[pa.Table], ReceivedRecords]]:
    """Route messages through any relays. Return the final-hop rows and a decoder for one receiver's rows."""
    messages_df = mail.parcels.select(*StructType.fromDDL(PARCEL_SCHEMA).names)
    route = Route.over(mail.spread)
    if route.hops == 1:
        return messages_df, partial(receive, dtype=mail.dtype)
    messages_df = map_batches(
        messages_df,
        partial(_send_first_hop, dtype=mail.dtype, route=route),
        PARCEL_SCHEMA,
    )
    for hop in range(2, route.hops + 1):
        relay = partial(_relay_envelopes, route=route, hop=hop)
        messages_df = by_bucket(
            ShuffleMessages(messages_df, envelope_dtype(mail.dtype)),
            relay,
            PARCEL_SCHEMA,
        )
    return messages_df, partial(open_letters, dtype=mail.dtype)


def by_bucket(
    mail: ShuffleMessages,
    work: Callable[[int, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call ``work(bucket, records, senders)`` once per bucket."""
    (messages_df, decoder), arrow_schema = _last_hop(mail), as_arrow_schema(schema)

    def process_bucket(key: tuple[pa.Scalar], parcels: pa.Table) -> pa.Table:
        _freeze_worker_gc()
        return pa.table(work(key[0].as_py(), *decoder(parcels)), schema=arrow_schema)

    return messages_df.groupBy("receiver").applyInArrow(process_bucket, schema)


def visit(
    blocks: DataFrame,
    work: Callable[..., Columns],
    schema: str,
    *message_sets: ShuffleMessages,
) -> DataFrame:
    """Call ``work(number, block, *received)`` once per block, with its ``(records, senders)`` from each message set.

    A receiver with no matching block is passed an empty block.
    """
    (message_dfs, decoders), arrow_schema = zip(
        *map(_last_hop, message_sets), strict=True
    ), as_arrow_schema(schema)
    tagged_dfs = [
        df.withColumn("kind", F.lit(kind)) for kind, df in enumerate(message_dfs)
    ]

    def process_block(
        key: tuple[pa.Scalar], block: pa.Table, parcels: pa.Table
    ) -> pa.Table:
        _freeze_worker_gc()
        received = [
            decoder(parcels.filter(pc.equal(parcels["kind"], kind)))
            for kind, decoder in enumerate(decoders)
        ]
        block_data = _deserialize_block(block["body"][0]) if block.num_rows else {}
        return pa.table(
            work(key[0].as_py(), block_data, *received), schema=arrow_schema
        )

    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.union, tagged_dfs).groupBy("receiver"))
        .applyInArrow(process_block, schema)
    )


def visit_with_rows(
    blocks: DataFrame,
    rows: DataFrame,
    work: Callable[[Block, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Call ``work(block, block_rows)`` once per block referenced by the ``block`` column of ``rows``."""
    arrow_schema = as_arrow_schema(schema)

    def process_block(block: pa.Table, block_rows: pa.Table) -> pa.Table:
        return (
            pa.table(
                work(_deserialize_block(block["body"][0]), block_rows),
                schema=arrow_schema,
            )
            if block_rows.num_rows
            else arrow_schema.empty_table()
        )

    return (
        blocks.groupBy("block")
        .cogroup(rows.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def count_keys(
    blocks: DataFrame,
    get_key_counts: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    buckets: int,
    max_count: int,
) -> tuple[Interim, ShuffleMessages]:
    """Count each block's keys across all blocks, capped at ``max_count``, and address the totals to that block.

    ``get_key_counts`` returns a block's sorted distinct keys and their counts, and responses follow that order. Keys
    are truncated for the shuffle, so collisions may inflate a few counts. Counts are never underestimated, and equal
    keys get equal counts.
    """

    def send_local_counts(number: int, block: Block) -> Columns:
        keys, counts = get_key_counts(block)
        local_counts = records(
            _TALLY, key=short_keys(keys, buckets), count=np.minimum(counts, max_count)
        )
        return send(number, assign_buckets(keys, buckets), local_counts)

    def aggregate_counts(
        bucket: int, local_counts: np.ndarray, senders: np.ndarray
    ) -> Columns:
        keys, inverse = np.unique(local_counts["key"], return_inverse=True)
        totals = np.minimum(
            weighted_bincount(inverse, local_counts["count"], len(keys)), max_count
        )
        return send(bucket, senders, records(_TOTAL, count=totals[inverse]))

    responses = Interim(
        by_bucket(
            ShuffleMessages(
                map_blocks(blocks, send_local_counts, PARCEL_SCHEMA), _TALLY, buckets
            ),
            aggregate_counts,
            PARCEL_SCHEMA,
        )
    )
    return responses, ShuffleMessages(responses.rows, _TOTAL, buckets)
