"""Chat formatting from typed content parts, using only built-in DataFrame functions.

A turn is rendered as ``<|im_start|>role\\n``, its newline-separated parts, and ``<|im_end|>\\n``. An image, audio clip
or document becomes a numbered placeholder such as ``<|image:1|>``, which a data loader expands later.

Every special token starts with ``<|``, so that sequence must be escaped in text. Escaping adds one backslash between
any ``<`` and ``|`` separated by zero or more backslashes. It is reversible and leaves all other text unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions.counts import count_where, zero_if_null
from cdcflow.llm.blocks import Interim
from cdcflow.llm.rows import once, text_or_empty
from cdcflow.operators.joins import join_on

PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_parts(text: Column) -> Column:
    """Build the parts array for a text-only turn."""
    part = F.struct(F.lit("text"), text.cast("string"), *[F.lit(None)] * 5)
    return F.array(part.cast(PART_TYPE))


@dataclass(frozen=True)
class PartVisitor:
    """Defines the rendered text and expanded token count for each part type.

    To support another type, add it to ``types`` and implement ``visit_<type>`` in a subclass. A missing or
    negative size counts as one patch, one audio token or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 768
    types: tuple[str, ...] = ("text", "image", "audio", "document")

    def visit(self, part: Column, attachment_number: Column) -> Column:
        """Dispatch on the part type and return a struct of ``body`` and ``n_tokens``."""
        result = self.visit_unknown(part, attachment_number)
        for part_type in self.types:
            type_result = getattr(self, f"visit_{part_type}")(part, attachment_number)
            result = F.when(_get_part_type(part) == part_type, type_result).otherwise(
                result
            )
        return result

    def visit_text(self, part: Column, attachment_number: Column) -> Column:
        """Escape the text and estimate its token count as the number of words and symbols."""
        text = F.coalesce(part["text"], F.lit(""))
        return _build_visit_result(
            escape(text), F.regexp_count(text, F.lit(r"(?U)\w+|[^\w\s]"))
        )

    def visit_image(self, part: Column, attachment_number: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_at_least_one(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _build_placeholder("image", attachment_number, patch_cols * patch_rows)

    def visit_audio(self, part: Column, attachment_number: Column) -> Column:
        return _build_placeholder(
            "audio",
            attachment_number,
            _ceil_at_least_one(part["seconds"] * self.tokens_per_second),
        )

    def visit_document(self, part: Column, attachment_number: Column) -> Column:
        return _build_placeholder(
            "document",
            attachment_number,
            _ceil_at_least_one(part["pages"]) * self.tokens_per_page,
        )

    def visit_unknown(self, part: Column, attachment_number: Column) -> Column:
        return _build_placeholder("attachment", attachment_number, F.lit(1))


def _get_part_type(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text"))


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value), F.lit(1))


def _build_visit_result(body: Column, n_tokens: Column) -> Column:
    return F.struct(body.alias("body"), n_tokens.cast("long").alias("n_tokens"))


def _build_placeholder(
    part_type: str, attachment_number: Column, n_tokens: Column
) -> Column:
    return _build_visit_result(
        F.concat(
            F.lit(f"<|{part_type}:"), attachment_number.cast("string"), F.lit("|>")
        ),
        n_tokens,
    )


def _with_prior_attachment_counts(turns: DataFrame) -> DataFrame:
    """Add ``earlier``, the attachment count of the conversation's prior segments. Only segment totals are windowed."""
    n_attachments = count_where(
        F.col("parts"), lambda part: _get_part_type(part) != "text"
    )
    totals = (
        turns.where(n_attachments > 0)
        .groupBy("conv_id", "segment")
        .agg(F.sum(n_attachments).alias("own"))
    )
    running_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("segment"))
    prior_counts = totals.select(
        "conv_id",
        "segment",
        (F.sum("own").over(running_window) - F.col("own")).alias("earlier"),
    )
    return join_on(
        turns,
        Interim(prior_counts.where("earlier > 0")).rows,
        ["conv_id", "segment"],
        "left",
        match_nulls=True,
    )


def _explode_parts_with_offsets(
    turns: DataFrame, visitor: PartVisitor, segment_turns: int
) -> DataFrame:
    """Return one row per part, with its formatted text in ``piece`` and the byte offsets of its body."""
    normalized = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        text_or_empty("role"),
        F.col("parts").cast(f"array<{PART_TYPE}>").alias("parts"),
    ).withColumn("segment", F.floor(F.col("turn") / segment_turns))
    segment_window = Window.partitionBy("conv_id", "segment")
    turn_position = F.row_number().over(segment_window.orderBy("turn", "role", "parts"))
    numbered = _with_prior_attachment_counts(normalized).withColumn(
        "place", turn_position
    )
    parts = numbered.select(
        "*",
        F.array_size("parts").alias("count"),
        F.posexplode_outer("parts").alias("n", "part"),
    )
    running_window = segment_window.orderBy("place", "n").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    is_first = F.coalesce(F.col("n") == 0, F.lit(True))
    is_last = F.coalesce(F.expr("n = count - 1"), F.lit(True))
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = F.col("visited.body")
    footer = F.when(is_last, TURN_END).otherwise("")
    return (
        parts.drop("parts")
        .withColumns(
            {"is_text": _get_part_type(F.col("part")) == "text", "is_first": is_first}
        )
        .withColumn(
            "number",
            zero_if_null("earlier")
            + F.count_if(~F.col("is_text")).over(running_window),
        )
        .withColumn("visited", visitor.visit(F.col("part"), F.col("number")))
        .withColumn(
            "piece", F.concat(F.when(is_first, header).otherwise("\n"), body, footer)
        )
        .withColumn(
            "end",
            F.sum(F.octet_length("piece")).over(running_window)
            - F.octet_length(footer),
        )
        .withColumn("start", F.col("end") - F.octet_length(body))
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    segment_turns: int = 4096,
) -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` rows, where ``parts`` is an array of ``PART_TYPE``.

    Returns one row per ``conv_id`` and ``segment`` of ``segment_turns`` turn numbers, so a typical conversation is
    one row and a very long one is split across tasks. Each row has the ``formatted`` text, ``n_turns``, the expanded
    ``n_tokens`` (including three overhead tokens per turn), ``loss_spans`` covering the text parts of ``loss_role``,
    and ``attachments`` with the number, type, uri, span and token count of each placeholder. Attachment numbering
    continues across segments, so concatenating them gives the full conversation. Spans are UTF-8 byte offsets into
    the same row's text.

    - A null role or text is treated as empty, a part without a type is text, and a turn without parts has an empty
      body. An unknown part type is rendered as ``<|attachment:n|>``. Roles are URL-encoded. Text length is unlimited.
    - Turns with duplicate numbers are all kept, ordered by role and content. Turns with a null number form the null
      segment, which sorts last. Rows with a null ``conv_id`` form one conversation. Empty input returns no rows.
    - Other columns are ignored.
    """
    n_tokens = F.col("visited.n_tokens")
    attachment = F.struct(
        "number", "part.type", "part.uri", "start", "end", n_tokens.alias("n_tokens")
    )
    in_loss_mask = F.col("is_text") & (F.col("role") == loss_role)
    return (
        _explode_parts_with_offsets(turns, visitor, segment_turns)
        .groupBy("conv_id", "segment")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("end", "piece")))["piece"], ""
            ).alias("formatted"),
            F.count_if("is_first").alias("n_turns"),
            (F.sum(n_tokens) + 3 * F.count_if("is_first")).alias("n_tokens"),
            F.sort_array(
                F.collect_list(F.when(in_loss_mask, F.struct("start", "end")))
            ).alias("loss_spans"),
            F.sort_array(F.collect_list(F.when(~F.col("is_text"), attachment))).alias(
                "attachments"
            ),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substr(
            turn,
            F.length(role) + 2,
            F.length(turn) - F.length(role) - 1 - len(TURN_END),
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.filter(F.split(formatted, re.escape(TURN_START)), lambda turn: turn != ""),
        parse_turn,
    )


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each of the ``spans`` in a formatted conversation."""

    def extract_span(data: Column, span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = (span["end"] - span["start"]).cast("int")
        return unescape(F.substr(data, start, length).cast("string"))

    return once(
        formatted.cast("binary"),
        lambda data: F.transform(spans, lambda span: extract_span(data, span)),
    )
