"""Queries that run each corpus operator on its full input table, as functions of ``(spark, data_dir)``.

``data_dir`` holds the tables as ``<table>.parquet``. Large outputs are summarised as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm.blocks import Interim
from cdcflow.llm.boilerplate import drop_boilerplate
from cdcflow.llm.bpe import decode_tokens, encode_texts, read_ranks
from cdcflow.llm.chat import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
    text_parts,
)
from cdcflow.llm.collocations import mine_collocations
from cdcflow.llm.decontamination import find_contamination
from cdcflow.llm.near_duplicates import find_near_duplicate_groups
from cdcflow.llm.packing import pack_documents
from cdcflow.llm.pitman_yor import score_documents
from cdcflow.llm.quality import evaluate_quality
from cdcflow.llm.repeats import remove_repeats, find_repeat_groups
from cdcflow.llm.sharding import shard_documents
from cdcflow.llm.token_ids import read_tokenizer
from cdcflow.llm.warc import assemble_captures, read_warc, write_warc
from cdcflow.operators.joins import join_on
from cdcflow.session import Workspace
from cdcflow.sources.datasets import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, perplexities and pass/fail flag."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format text turns, parse them back, and return digests of the turns and loss-mask text per conversation."""
    formatted = format_conversations(
        turns.withColumn("parts", text_parts(F.col("text")))
    )

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed = formatted.withColumn("turns", parse_turns(F.col("formatted"))).withColumn(
        "texts",
        F.struct(
            F.col("segment").isNull(),
            "segment",
            F.array_join(F.transform("turns", format_turn), "").alias("turns"),
            F.array_join(
                extract_masked_texts(F.col("formatted"), F.col("loss_spans")), ""
            ).alias("loss"),
        ),
    )
    # A digest covers the whole conversation, so aggregate its segments into one row.
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list("texts")).alias("texts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    loss_text = F.array_join("texts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("texts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
    )


def site_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    cleaned = drop_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_dropped_lines")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks = read_ranks()
    decoded = decode_tokens(
        encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    sharded = shard_documents(read_table(spark, data_dir, "documents"))
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages seen in an earlier document; return removal counts and a digest of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeat_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maximal repeats of 50+ bytes and their parents, mapping each start position to its longest repeat."""
    return find_repeat_groups(read_table(spark, data_dir, "documents"))


def pitman_yor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 90% of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(
        read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with five-word shingle Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC, read them back, and summarise each capture."""
    path = Workspace(spark, "warc").path("archives")
    write_warc(read_table(spark, data_dir, "pages"), path)
    # Drop the page bodies, since their sizes and digests were already computed on read.
    records = read_warc(spark, path).withColumn(
        "payload", F.when(F.col("type") == "metadata", F.col("payload"))
    )
    page_id = F.regexp_extract(
        F.get("metadata", 0)["payload"].cast("string"), r"page-id: (-?\d+)", 1
    )
    payload_cols = [
        F.coalesce(f"original.{name}", f"response.{name}").alias(name)
        for name in ("payload_bytes", "payload_digest")
    ]
    captures = assemble_captures(Interim(records).rows).select(
        "capture_id",
        page_id.try_cast("long").alias("page_id"),
        *payload_cols,
        F.col("response.type").alias("record_type"),
        F.coalesce("original.record_id", "capture_id").alias("source_id"),
        F.size("requests").alias("n_requests"),
    )
    captures = Interim(captures).rows
    sources = captures.select(
        F.col("capture_id").alias("source_id"), F.col("page_id").alias("source_page")
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("source_page")).alias(
        "refers_to"
    )
    return join_on(captures, sources, ["source_id"]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        "n_requests",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenised documents into 1,024-token sequences and return each chunk's position and token id digest."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
    digest = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
