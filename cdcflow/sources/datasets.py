"""Read input tables from a folder in which each is stored as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cdcflow.campaigns import CAMPAIGN_SPEC, PROGRESS_SPEC
from cdcflow.sources.feed import BATCH_SCHEMA, RECORD_SCHEMA, repartition_for_parsing
from cdcflow.sources.raw_objects import OBJECT_SCHEMA
from cdcflow.specs import TableSpec, schema_of


def puts_schema(spec: TableSpec) -> StructType:
    """Return the schema of a bulk load: full items plus ``put_no``, their position in the load order."""
    return schema_of(schema_of(put_no="bigint"), spec.schema)


SCHEMAS = {
    "change_records": RECORD_SCHEMA,
    "change_batches": BATCH_SCHEMA,
    "raw_objects": OBJECT_SCHEMA,
    "user_campaign": PROGRESS_SPEC.schema,
    "campaign_info": CAMPAIGN_SPEC.schema,
    "progress_items": PROGRESS_SPEC.schema,
    "progress_backup": PROGRESS_SPEC.schema,
    "progress_puts": puts_schema(PROGRESS_SPEC),
    "campaign_puts": puts_schema(CAMPAIGN_SPEC),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table, repartitioning if needed to spread CPU-intensive JSON parsing across all cores."""
    return repartition_for_parsing(
        load(spark, data_dir, name), SCHEMAS[name].fieldNames()[0]
    )
