"""Format chat turns as training text with a loss mask, using only native Spark expressions.

    <|im_start|>user
    Hello<|im_sep|>Anyone there?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Consecutive turns with the same role are merged into one message. Within a text or role, `<|` is escaped as `<\\|`,
and any existing run of backslashes between the two characters gains one more. This prevents marker injection,
leaves ordinary text unchanged, and lets the turns be parsed back losslessly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    length,
    lit,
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
    try_element_at,
    when,
)

from nextshelf.llm.expressions import let, null_to_empty
from nextshelf.llm.frames import with_struct_fields
from nextshelf.operators.windows import number_rows
from nextshelf.sources.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# Placeholder for a newline inside a role, where a literal newline would end the header.
NEWLINE = "<|newline|>"

# Duplicate or null turn numbers may grow a part up to this multiple of its target row count.
MAX_PART_SIZE_FACTOR = 4

_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


def format_chats(
    turns_df: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows as (`conv_id`, `part`, `formatted`, `loss_spans`).

    Each span holds the zero-based `start` and the `length`, in code points, of one text from `trained_role`. A
    conversation produces one row unless its turn numbers reach `turns_per_part`, in which case it is split into
    parts so that no task has to hold an arbitrarily long conversation in memory.

    Null texts and roles are treated as empty. Turns with a null number come last, in a null part. Ties on turn
    number are ordered by role and text, and duplicate rows are kept. Rows with a null `conv_id` form one
    conversation. If such rows push a part over `MAX_PART_SIZE_FACTOR * turns_per_part` rows, that conversation is
    split by row position instead, preserving its order.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        replace(escape(null_to_empty("role")), lit("\n"), lit(NEWLINE)).alias("role"),
        escape(null_to_empty("text")).alias("text"),
        col("role").eqNullSafe(trained_role).alias("trained"),
    )
    parts_df = turns_df.select(
        "conv_id", floor(col("turn") / turns_per_part).alias("part"), turn.alias("turn")
    )
    parts_df = _resplit_oversized_parts(parts_df, turns_per_part)
    parts_df = parts_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    return with_struct_fields(
        parts_df, let(_merge_consecutive_turns(col("turns")), _render_messages)
    ).drop("turns")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the original `role` and `text` of each turn."""

    def parse_message(message: Column) -> Column:
        header = substring_index(message, "\n", 1)
        role = unescape(
            replace(substr(header, lit(len(START) + 1)), lit(NEWLINE), lit("\n"))
        )
        texts = _split_at(substr(message, length(header) + 2), SEPARATOR)
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    return flatten(
        transform(array_remove(_split_at(formatted, END), ""), parse_message)
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Unescape the text covered by the loss spans and concatenate it without a separator."""
    texts = transform(
        spans, lambda span: substring(formatted, span["start"] + 1, span["length"])
    )
    return concat_ws("", transform(texts, unescape))


def escape(text: Column) -> Column:
    """Escape any sequence that looks like the start of a marker."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _split_at(text: Column, marker: str) -> Column:
    return split(text, rf"\Q{marker}\E")


def _resplit_oversized_parts(parts_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Reassign `part` by row position instead of turn number in conversations that have an oversized part."""
    oversized_df = (
        parts_df.groupBy("conv_id", "part")
        .count()
        .filter(col("count") > MAX_PART_SIZE_FACTOR * turns_per_part)
    )
    oversized_df = materialize(oversized_df.selectExpr("conv_id AS crowded"))
    if oversized_df.isEmpty():
        return parts_df
    join_condition = col("conv_id").eqNullSafe(col("crowded"))
    numbered_df = number_rows(
        parts_df.join(oversized_df, join_condition, "semi"),
        ["conv_id"],
        ["turn"],
        "position",
    ).rows
    resplit_df = numbered_df.withColumn(
        "part", floor((col("position") - 1) / turns_per_part)
    ).drop("position")
    return parts_df.join(oversized_df, join_condition, "anti").unionByName(resplit_df)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each holding the `texts` of consecutive turns with the same role."""

    def add_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return struct(
                turn["role"].alias("role"),
                turn["trained"].alias("trained"),
                texts.alias("texts"),
            )

        last = try_element_at(messages, lit(-1))
        preceding = F.slice(messages, 1, size(messages) - 1)
        with_merged_turn = array_append(
            preceding, build_message(array_append(last["texts"], turn["text"]))
        )
        with_new_message = array_append(messages, build_message(array(turn["text"])))
        return when(last["role"] == turn["role"], with_merged_turn).otherwise(
            with_new_message
        )

    empty_messages = array().cast(
        "array<struct<role: string, trained: boolean, texts: array<string>>>"
    )
    return aggregate(turns, empty_messages, add_turn)


def _render_messages(messages: Column) -> Column:
    """Wrap each text in its markers, concatenate the results, and compute loss spans for the trained texts."""

    def build_segments(message: Column) -> Column:
        header = concat(lit(START), message["role"], lit("\n"))
        texts = message["texts"]
        return transform(
            texts,
            lambda text, idx: struct(
                when(idx == 0, header).otherwise(SEPARATOR).alias("before"),
                text.alias("text"),
                when(idx == size(texts) - 1, END).otherwise("").alias("after"),
                message["trained"].alias("trained"),
            ),
        )

    def render_segment(segment: Column) -> Column:
        return concat(segment["before"], segment["text"], segment["after"])

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["chars"] + length(segment["before"])
        span = struct(start.alias("start"), length(segment["text"]).alias("length"))
        spans = when(segment["trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (acc["chars"] + length(render_segment(segment))).alias("chars"),
            spans.alias("spans"),
        )

    initial_state = struct(
        lit(0).alias("chars"), array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return let(
        flatten(transform(messages, build_segments)),
        lambda segments: struct(
            concat_ws("", transform(segments, render_segment)).alias("formatted"),
            aggregate(segments, initial_state, accumulate_spans)["spans"].alias(
                "loss_spans"
            ),
        ),
    )
