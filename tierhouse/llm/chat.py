"""Build training examples from multi-party conversations, one from each participant's perspective."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)

from tierhouse.llm.tasks import materialize_to_storage
from tierhouse.operators.joins import join_on
from tierhouse.operators.keys import add_group_row_number

# ChatML message delimiters.
OPENING, CLOSING = "<|im_start|>", "<|im_end|>"
SYSTEM, UNNAMED = "system", "unknown"


def rotate_perspectives(
    turns: DataFrame, speaker_col: str = "role", max_messages: int = 512
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    `turns` has one row per message, with `conv_id`, `turn`, `text` and the column named by `speaker_col`. Other
    columns are ignored. Every speaker except `system` is a participant. Long conversations are split into
    consecutive parts of up to `max_messages` messages, each rendered only for the participants who speak in it. A
    part with only system messages produces no example.

    Returns `conv_id`, `part` (zero-based), `perspective`, `messages` (role, name, content, train), the ChatML `text`
    and the loss `mask`, an array of zero-based, end-exclusive character spans to train on. Each span covers an
    assistant message's content and closing delimiter; `n_trained_chars` is their total length.

    Messages are ordered by turn (nulls first), then by speaker and text. Duplicate rows are kept. Null text is
    treated as empty, a null or blank speaker becomes `unknown`, and rows with a null id form one conversation.
    ChatML delimiters in text or names are escaped with a space to prevent speaker spoofing. Whitespace within a name
    is replaced with an underscore, and speakers with the same normalized name are treated as one participant.
    """
    if max_messages < 1:
        raise ValueError("A part holds at least one message")
    speaker_name = regexp_replace(
        trim(_escape_special_tokens(col(speaker_col).cast("string"))), r"\s+", "_"
    )
    messages = turns.select(
        "conv_id",
        "turn",
        coalesce(nullif(speaker_name, lit("")), lit(UNNAMED)).alias("speaker"),
        _escape_special_tokens(coalesce("text", lit(""))).alias("content"),
    )
    sorted_messages = sort_array(collect_list(struct("turn", "speaker", "content")))
    parts = (
        _split_conversations(messages, max_messages)
        .groupBy("conv_id", "part")
        .agg(sorted_messages.alias("said"))
    )
    participants = array_remove(array_distinct("said.speaker"), SYSTEM)
    examples = parts.withColumn("perspective", explode(participants))
    examples = examples.select(
        "conv_id",
        "part",
        "perspective",
        transform("said", _assign_role).alias("messages"),
    )

    examples = examples.withColumn("rendered", transform("messages", _render_message))
    masked = examples.withColumns(
        {"text": array_join("rendered", ""), "mask": _build_loss_mask()}
    ).drop("rendered")
    n_trained_chars = aggregate(
        "mask", lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return masked.withColumn("n_trained_chars", n_trained_chars)


def _split_conversations(messages: DataFrame, max_messages: int) -> DataFrame:
    """Assign each message a `part`. Only long conversations need row numbers; a parallel sort handles any length."""
    counts = messages.groupBy("conv_id").count()
    long_ids = materialize_to_storage(
        counts.where(col("count") > max_messages).select("conv_id"),
        "long-conversations",
    )
    first_part = lit(0).cast("long")
    if long_ids.isEmpty():
        return messages.withColumn("part", first_part)
    short_df, long_df = (
        join_on(messages, long_ids, ["conv_id"], how, nulls_match=True)
        for how in ("anti", "semi")
    )
    numbered = add_group_row_number(
        long_df, ["conv_id"], ["turn", "speaker", "content"], "part"
    )
    return short_df.withColumn("part", first_part).union(
        numbered.withColumn("part", expr(f"part div {max_messages}"))
    )


def _escape_special_tokens(text: Column) -> Column:
    for delimiter in (OPENING, CLOSING):
        text = replace(text, lit(delimiter), lit(f"{delimiter[0]} {delimiter[1:]}"))
    return text


def _assign_role(message: Column) -> Column:
    is_assistant = message["speaker"] == col("perspective")
    is_system = message["speaker"] == SYSTEM
    return struct(
        when(is_assistant, "assistant")
        .when(is_system, SYSTEM)
        .otherwise("user")
        .alias("role"),
        when(~is_assistant & ~is_system, message["speaker"]).alias("name"),
        message["content"].alias("content"),
        is_assistant.alias("train"),
    )


def _render_message(message: Column) -> Column:
    header = concat_ws(" name=", message["role"], message["name"])
    return concat(
        lit(OPENING), header, lit("\n"), message["content"], lit(f"{CLOSING}\n")
    )


def _build_loss_mask() -> Column:
    def append_end_offset(offsets: Column, rendered: Column) -> Column:
        return array_append(
            offsets,
            coalesce(try_element_at(offsets, lit(-1)), lit(0)) + length(rendered),
        )

    def get_train_span(message: Column, end_offset: Column) -> Column:
        end = end_offset - 1
        start = end - len(CLOSING) - length(message["content"])
        return when(message["train"], struct(start.alias("start"), end.alias("end")))

    end_offsets = aggregate("rendered", array().cast("array<int>"), append_end_offset)
    return array_compact(zip_with("messages", end_offsets, get_train_span))
