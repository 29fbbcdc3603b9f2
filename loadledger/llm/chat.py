r"""Format conversations as training text with the ChatML template, `<|im_start|>role\ntext<|im_end|>\n` per turn.

Content is escaped to prevent control token injection. In message text, a backslash is inserted after any `<`
followed by `|` or a backslash, and roles are percent-encoded. Both are reversible and leave ordinary values unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    instr,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from loadledger.llm.reply_trees import select_best_turns

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Maximum number of turns concatenated into one row.
SEGMENT_TURNS = 4_096


def escape(text: Column) -> Column:
    """Escape `text` so that it cannot contain the start of a control token."""
    return regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return replace(text, lit("<\\"), lit("<"))


def format_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_role: str = TRAINED_ROLE,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return one row per `find_best_paths` path: `conv_id`, `branch`, `path_score`, `formatted` and `loss_mask`.

    Paths with more than `segment_turns` turns are split across rows, each built by a separate task. `segment` is the
    row's zero-based index and `segments` is the path's total. Concatenating the segments gives the full conversation.

    The loss mask lists the text spans of `trained_role` in order, as `start` and `length` in UTF-8 bytes of `formatted`.
    Null roles and texts are treated as empty, and text is never truncated. See `find_best_paths` for other edge cases.
    """
    small, large = select_best_turns(messages, branches, segment_turns)
    small = small.selectExpr("*", "0L AS segment", "1L AS segments")
    large = large.selectExpr(
        "*",
        f"position div {segment_turns} AS segment",
        f"ceil(path_length / {segment_turns}) AS segments",
    )
    return _format_segments(small, trained_role).union(
        _format_segments(large, trained_role)
    )


def _concat_ordered(text_col: str, order_col: str) -> Column:
    """Return an aggregate expression that concatenates `text_col`, ordered by `order_col`."""
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], ""
    )


def _format_segments(turns: DataFrame, trained_role: str) -> DataFrame:
    header = concat(lit(TURN_START), url_encode(coalesce("role", lit(""))), lit("\n"))
    window = Window.partitionBy("conv_id", "branch", "segment").orderBy("position")
    turns = (
        turns.withColumn("body", escape(coalesce("text", lit(""))))
        .withColumns(
            {
                "turn": concat(header, "body", lit(TURN_END)),
                "length": octet_length("body"),
            }
        )
        .withColumn(
            "start",
            (
                F.sum(octet_length("turn")).over(window) - len(TURN_END) - col("length")
            ).cast("int"),
        )
    )
    loss_span = when(col("role") == trained_role, struct("start", "length"))
    return turns.groupBy("conv_id", "branch", "path_score", "segment", "segments").agg(
        _concat_ordered("turn", "position").alias("formatted"),
        sort_array(collect_list(loss_span)).alias("loss_mask"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring(substring_index(turn, "\n", 1), len(TURN_START) + 1, 2**31 - 1)
        text = substr(turn, instr(turn, "\n") + 1)
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in `loss_mask`."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: unescape(
                substr(data, span.start + 1, span.length).cast("string")
            ),
        )

    # Wrap the bytes in a one-element array so that the cast runs once per row rather than once per span.
    return transform(array(formatted.cast("binary")), extract_spans)[0]


def summarize_conversations(conversations: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation, using only its formatted text and loss mask.

    SHA-256 has no partial aggregation, so multi-segment paths are each shuffled to one task. Other rows are not shuffled.
    """
    segments = conversations.withColumn("turns", parse_turns(col("formatted"))).select(
        "conv_id",
        "branch",
        "segment",
        "segments",
        size("turns").cast("long").alias("n_turns"),
        expr(
            r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS spoken"
        ),
        array_join(extract_masked_texts(col("formatted"), col("loss_mask")), "").alias(
            "trained"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    count_aggs = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    text_aggs = (
        _concat_ordered(name, "segment").alias(name) for name in ("spoken", "trained")
    )
    reassembled = (
        segments.filter("segments > 1")
        .groupBy("conv_id", "branch")
        .agg(*count_aggs, *text_aggs)
    )
    return reassembled.union(
        segments.filter("segments = 1").select(reassembled.columns)
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(spoken, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )
