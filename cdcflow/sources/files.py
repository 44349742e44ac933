"""File readers and writers that round-trip values losslessly."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cdcflow.functions.names import named, quoted
from cdcflow.session import session_settings
from cdcflow.sources.folders import Folder

# Spark's default partition name, used for both null and empty values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# File systems limit names to 255 bytes, and Spark percent-encodes each of these characters as three bytes.
_MAX_FOLDER_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""

# A partition value too long for a folder name gets a truncated key with this suffix. The full value is stored in
# a lookup table (_folder_key, _whole_value) in this subfolder, which data scans skip.
TRUNCATED_KEY_PATTERN = "~[0-9a-f]{64}$"
FULL_VALUES_FOLDER = "_whole_values"

# CSV follows RFC 4180.
_CSV = {"header": "true", "escape": '"', "lineSep": "\n"}
READ_OPTIONS = {
    "csv": {
        **_CSV,
        "multiLine": "true",
        "mode": "FAILFAST",
        # An empty field is null and "" is the empty string. The reader treats both as null unless nullValue
        # is set to something else, so use a sentinel with Unicode noncharacters that is never written.
        "nullValue": "\ufdd0null\ufdd1",
        # The default is the NUL character, which would be dropped from values that contain a quote.
        "charToEscapeQuoteEscaping": '"',
    },
    "json": {"lineSep": "\n"},
    "parquet": {},
    "text": {},
}
WRITE_OPTIONS = {
    # Multiline CSV is not splittable across tasks, so keep the files small.
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "1000000",
    },
    "json": {"lineSep": "\n", "ignoreNullFields": "true"},
    "parquet": {},
    "text": {},
}

# Task time also depends on the number of files opened, so AQE should not reduce parallelism for small writes.
_WRITE_PARALLELISM_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: str | None = None,
    append: bool = False,
    **options: str,
) -> None:
    """Write ``df`` without repartitioning. Fails if ``path`` exists, unless ``append`` is set."""
    mode = "append" if append else "errorifexists"
    writer = (
        df.write.format(file_format)
        .options(**WRITE_OPTIONS[file_format] | options)
        .mode(mode)
    )
    (writer.partitionBy(partition_by) if partition_by else writer).save(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: str,
    append: bool = False,
    sort_by: str | None = None,
    **options: str,
) -> None:
    """Write ``df`` partitioned by ``partition_by``, with few files per partition.

    Rebalancing sends a small partition to one task and splits a large one across many. Values too long
    for a folder name are stored in a sidecar lookup table, from which :func:`read_files` restores them.
    """
    value = named(partition_by)
    key = (
        to_partition_key(value, partition_by)
        if df.schema[partition_by].dataType == StringType()
        else value
    )
    rebalanced_df = df.withColumn(partition_by, key).hint("rebalance", partition_by)
    with session_settings(df.sparkSession, _WRITE_PARALLELISM_CONF):
        output_df = (
            rebalanced_df.sortWithinPartitions(partition_by, sort_by)
            if sort_by
            else rebalanced_df
        )
        write_files(output_df, path, file_format, partition_by, append, **options)
    if filter_truncated_folders(Folder(df.sparkSession, path).names()):
        lookup_df = df.where(key != value).select(
            key.alias("_folder_key"), value.alias("_whole_value")
        )
        write_files(
            lookup_df.distinct(), f"{path}/{FULL_VALUES_FOLDER}", "parquet", append=True
        )


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    schema: StructType,
    **options: str,
) -> DataFrame:
    """Read files with an explicit schema, keeping all columns, including the partition column, in schema order."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**READ_OPTIONS[file_format] | options)
    )
    # Partition discovery defaults to one task per folder; one task per core is faster.
    discovery_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with session_settings(spark, discovery_conf):
        df = reader.load(paths).selectExpr(*map(quoted, schema.names))
    truncated_folders = (
        filter_truncated_folders(Folder(spark, paths).names())
        if isinstance(paths, str)
        else []
    )
    return (
        restore_partition_values(
            df, unquote(truncated_folders[0].split("=")[0]), [paths]
        )
        if truncated_folders
        else df
    )


def to_partition_key(value: Column, column: str) -> Column:
    """Return the partition key: the value itself, or a prefix plus its hash if it is too long for a folder name.

    Values that already look like truncated keys are truncated too, to prevent collisions.
    """
    max_bytes = _MAX_FOLDER_NAME_BYTES - len(column) - 1
    num_bytes = F.octet_length(value)
    is_too_long = (num_bytes * 3 > max_bytes) & (
        num_bytes + 2 * F.regexp_count(value, F.lit(_ESCAPED_CHARS_PATTERN)) > max_bytes
    )
    truncated_key = F.concat(F.left(value, F.lit(32)), F.lit("~"), F.sha2(value, 256))
    return F.when(
        is_too_long | (value.contains("~") & value.rlike(TRUNCATED_KEY_PATTERN)),
        truncated_key,
    ).otherwise(value)


def filter_truncated_folders(folders: Iterable[str]) -> list[str]:
    return [folder for folder in folders if re.search(TRUNCATED_KEY_PATTERN, folder)]


def restore_partition_values(
    df: DataFrame, partition_by: str, load_paths: Sequence[str]
) -> DataFrame:
    """Replace truncated partition keys with their full values from the lookup tables under ``load_paths``.

    Only partitions with truncated keys are joined, so partition pruning still applies to all others.
    """
    key = named(partition_by)
    lookup_paths = [f"{path}/{FULL_VALUES_FOLDER}" for path in load_paths]
    is_truncated = key.rlike(TRUNCATED_KEY_PATTERN).eqNullSafe(True)
    lookup_df = df.sparkSession.read.parquet(*lookup_paths).distinct()
    restored_df = df.where(is_truncated).join(
        lookup_df, key == F.col("_folder_key"), "left"
    )
    restored_df = restored_df.withColumn(
        partition_by, F.coalesce("_whole_value", key)
    ).drop(*lookup_df.columns)
    return df.where(~is_truncated).union(restored_df)


def partition_value(folder: str) -> str | None:
    """Decode the partition key from a folder name such as ``day=2025-03-09T17%3A05``."""
    value = unquote(folder.rsplit("/", 1)[-1].split("=", 1)[1])
    return None if value == NULL_PARTITION else value
