"""Convert raw documents to token ids: filter, clean, deduplicate, decontaminate and tokenise.

Each stage takes ``(spark, docs, data_dir)``. Its output is written as Parquet and read back by the next stage, so a
failure loses at most one stage of work. All stages except the last preserve their input columns.

Edge cases are described in each operator's docstring. In summary: the first stage drops null or empty texts, a null
language or source is treated as empty, the third stage keeps one of each set of duplicate rows, a null id is treated
like any other id, text length is unlimited, empty input gives empty output, and extra columns pass through until the
last stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm.blocks import Interim, MaterializedResult
from cdcflow.llm.boilerplate import drop_boilerplate
from cdcflow.llm.bpe import decode_tokens, encode_texts, read_ranks
from cdcflow.llm.decontamination import drop_contaminated
from cdcflow.llm.near_duplicates import drop_near_duplicates
from cdcflow.llm.quality import filter_by_quality
from cdcflow.llm.queries import read_table
from cdcflow.llm.rows import unique_column_name, text_or_empty


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and fall within their language's perplexity bands.

    Rule thresholds and band bounds are inclusive. Null or empty texts are dropped. Duplicate rows get the same result.
    """
    return filter_by_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and update ``n_chars`` if the column exists.

    Lines exactly at the ratio threshold are kept. Documents containing only boilerplate are dropped, while those that
    were already null or empty pass through. Exact and near duplicates count as one page, so they reach the next stage
    intact.
    """
    dropped_count_col = unique_column_name("dropped")
    cleaned = drop_boilerplate(docs, count_as=dropped_count_col)
    is_changed = F.col(dropped_count_col) > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", F.when(is_changed, length).otherwise(F.col("n_chars"))
        )
    return cleaned.where(~is_changed | F.col("text").rlike(r"\S")).drop(
        dropped_count_col
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each cluster of exact and near duplicates.

    The similarity threshold is inclusive, and identical rows are reduced to one. Texts without words never match.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the ``benchmark`` table.

    The word overlap threshold is inclusive. Null or empty texts are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document and flag whether its token ids decode back to the original text.

    Null or empty texts produce no tokens, duplicate rows are preserved, and extra columns are dropped.
    """
    ranks = read_ranks()
    metadata_columns = ["doc_id", "lang", "source"]
    hashed = docs.withColumn("text_sha256", F.sha2(text_or_empty(), 256))
    # Encoding and decoding in one task would need two Python workers per core, which executors keep for all later jobs.
    encoded = Interim(
        encode_texts(hashed, ranks, [*metadata_columns, "text_sha256"])
    ).rows
    decoded = decode_tokens(encoded, ranks)
    return decoded.select(
        *metadata_columns,
        "n_tokens",
        "token_ids",
        F.expr("sha2(decoded, 256) = text_sha256 AS round_trips"),
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", decontaminate),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output remains in storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = MaterializedResult(spark, partial(stage, spark, docs, sf_dir))
        if previous is not None:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs
