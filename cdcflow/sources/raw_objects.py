"""Read a raw zone with one JSON object per file as a table of object keys, modification times and bodies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.sources.folders import Folder
from cdcflow.specs import schema_of

OBJECT_SCHEMA = schema_of(object_key="string", modified_at="timestamp", body="string")

# Object keys contain ":", which Hadoop's local file system can't handle in checksum file names.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_object_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under ``root`` as one row, keyed by its path relative to ``root``."""
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", **_NO_LOCAL_CHECKSUMS)
        .load(root)
    )
    prefix = Folder(spark, root).location + "/"
    return files_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("object_key"),
        F.col("modificationTime").alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
