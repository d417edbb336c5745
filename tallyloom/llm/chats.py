"""Format chat logs as canonical JSON, linking each tool result to its call.

A message's tool calls are grouped into waves in dependency order. Calls and results are hash-joined on the call id,
and each result is placed directly after its wave, regardless of where it was logged. As a result, a transcript never
shows a result before its call, or a call before the results it depends on.

A conversation that fits in one part has to be collected in a single task anyway, so it is shuffled once and linked
in memory. Longer conversations use distributed joins and range-partitioned row numbering, which give the same output
and scale to any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from tallyloom.llm.batches import map_batches, slice_by_rows
from tallyloom.llm.corpus import store, stored
from tallyloom.llm.tool_calls import (
    Schema,
    schedule_call_waves,
    require_supported_schema,
)
from tallyloom.llm.transcripts import (
    ROLES,
    LoggedMessage,
    serialise_chat,
    link_conversation,
    serialise_message,
)
from tallyloom.operators.numbering import number_rows
from tallyloom.operators.skew import lookup_join, salted_join
from tallyloom.runtime import get_parallelism

_RESULT_SCHEMA = "part bigint, n_messages bigint, n_calls bigint, problems array<string>, valid boolean, chat string"
_MESSAGE_FIELDS = ("role", "content", "tool_calls", "tool_call_id", "name")
_SORT_COLUMNS = ("turn", "message", "wave", "place", "logged_turn", "logged_message")
_CALL_JOIN_KEYS = ["conv_id", "tool_call_id"]
_MAX_TURN = 2**63 - 1
_BATCH_ROWS = 256


def format_chats(
    messages: DataFrame, tools: Mapping[str, Schema], *, part_messages: int = 1_024
) -> DataFrame:
    """Build transcripts from rows of `conv_id`, `turn`, `role` and `text`. `tools` maps tool names to JSON Schemas.

    Two more columns are optional. `tool_calls` is a JSON array of objects with `id`, `name`, `arguments` and an
    optional `depends_on` list of ids. `tool_call_id` identifies the call that a `tool` message responds to.

    The output has `conv_id`, `part`, `n_messages`, `n_calls`, `problems`, `valid` (true if there are no problems) and
    the canonical JSON `chat`. Each conversation is one row, or is split into several parts if it has more than
    `part_messages` messages. No message is dropped for failing validation. Errors are reported in `problems`:
    `unknown_role`, `malformed_calls` (the calls are omitted), `malformed_arguments`, `unknown_tool`,
    `invalid_arguments`, `dependency_cycle`, `unmet_dependency`, `repeated_call_id` (the id resolves to the first
    call), `unanswered_call`, `repeated_result` and `orphan_result`.

    Duplicate rows are removed. Null turns sort last, and ties are broken deterministically by content. A null text or
    role stays null, rows with a null `conv_id` form one conversation, and empty input produces empty output.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be positive")
    for schema in tools.values():
        require_supported_schema(schema)
    optional_cols = [
        (col(name) if name in messages.columns else lit(None))
        .cast("string")
        .alias(name)
        for name in ("tool_calls", "tool_call_id")
    ]
    turn = coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn")
    log_df = messages.select(
        "conv_id", turn, "role", col("text").alias("content"), *optional_cols
    )
    long_conversations = store(
        log_df.groupBy("conv_id").count().filter(col("count") > part_messages)
    )
    if long_conversations.isEmpty():
        return _link_in_memory(log_df, tools, part_messages)
    flagged_df = lookup_join(log_df, long_conversations, "conv_id", match_nulls=True)
    short_df, long_df = (
        flagged_df.filter(condition).drop("count")
        for condition in ("count is null", "count is not null")
    )
    return _link_in_memory(short_df, tools, part_messages).union(
        _link_with_joins(long_df, tools, part_messages)
    )


def _message_digest() -> Column:
    """Return a hash that identifies a message and breaks ties between messages with the same turn."""
    return unhex(md5(to_json(struct("conv_id", *LoggedMessage._fields))))


def _link_in_memory(
    log_df: DataFrame, tools: Mapping[str, Schema], part_messages: int
) -> DataFrame:
    """Build transcripts for conversations of bounded length. Each task holds one conversation in memory at a time."""

    def build_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in slice_by_rows(batches, _BATCH_ROWS)
            for row in zip(*batch.to_pydict().values())
        )
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            messages = [LoggedMessage(*row[1:]) for row in dict.fromkeys(conv_rows)]
            for part, entries in enumerate(
                batched(link_conversation(messages, tools), part_messages)
            ):
                serialised, message_problems, call_counts = zip(*entries)
                problems = sorted(set().union(*message_problems))
                yield conv_id, part, len(entries), sum(
                    call_counts
                ), problems, not problems, serialise_chat(serialised)

    def build_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            list(zip(*output_rows))
            for output_rows in batched(build_parts(batches), _BATCH_ROWS)
        )

    partitioned_df = log_df.repartition(get_parallelism(log_df.sparkSession), "conv_id")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "turn", _message_digest()
    ).select("conv_id", *LoggedMessage._fields)
    return map_batches(
        sorted_df,
        build_batches,
        f"{log_df.select('conv_id').schema.toDDL()}, {_RESULT_SCHEMA}",
    )


def _link_with_joins(
    log_df: DataFrame, tools: Mapping[str, Schema], part_messages: int
) -> DataFrame:
    """Build transcripts for conversations of any length. No task holds more than one part of a conversation."""
    with stored(log_df.distinct().withColumn("message", _message_digest())) as messages:
        with stored(_explode_call_waves(messages, tools)) as waves:
            events = store(_build_linked_events(messages, waves))
    transcripts = (
        _assign_parts(events, part_messages)
        .groupBy("conv_id", "part")
        .agg(
            count("*").alias("n_messages"),
            coalesce(F.sum("n_calls"), lit(0)).alias("n_calls"),
            sort_array(array_distinct(flatten(collect_set("problems")))).alias(
                "problems"
            ),
            bool_and(size("problems") == 0).alias("valid"),
            sort_array(
                collect_list(
                    struct(*_SORT_COLUMNS, struct(*_MESSAGE_FIELDS).alias("fields"))
                )
            )["fields"].alias("chat"),
        )
    )
    return map_batches(
        transcripts,
        _serialise_chats,
        transcripts.withColumn("chat", lit(None).cast("string")).schema,
    )


def _explode_call_waves(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Explode assistant messages with tool calls into one row per `wave`. Only the first wave keeps the text."""
    call_messages = messages.filter(_has_tool_calls()).select(
        "conv_id", "turn", "message", "role", "content", "tool_calls"
    )

    def split_into_waves(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_by_rows(batches, _BATCH_ROWS):
            wave_rows = [
                (
                    row_index,
                    None if wave_index else batch["content"][row_index].as_py(),
                    wave_index,
                    *wave,
                )
                for row_index, tool_calls in enumerate(batch["tool_calls"].to_pylist())
                for wave_index, wave in enumerate(
                    schedule_call_waves(tool_calls, tools)
                )
            ]
            row_indices, *columns = map(list, zip(*wave_rows))
            yield [
                *batch.drop_columns(["content", "tool_calls"])
                .take(row_indices)
                .columns,
                *columns,
            ]

    wave_schema = (
        "wave int, tool_calls string, calls array<struct<tool_call_id: string, name: string>>, "
        "needs array<string>, problems array<string>"
    )
    return map_batches(
        call_messages,
        split_into_waves,
        f"{call_messages.drop('tool_calls').schema.toDDL()}, {wave_schema}",
    )


def _has_tool_calls() -> Column:
    return col("role").eqNullSafe("assistant") & col("tool_calls").isNotNull()


def _build_linked_events(messages: DataFrame, waves: DataFrame) -> DataFrame:
    """Return one row per transcript message, with its `problems` and sort keys."""
    is_result = col("role").eqNullSafe("tool")
    results = messages.filter(is_result)
    calls = waves.select("*", posexplode("calls").alias("place", "own")).select(
        "conv_id", *_SORT_COLUMNS[:4], "own.*"
    )
    position = struct(*_SORT_COLUMNS[:4], "name")
    first_calls = calls.groupBy(*_CALL_JOIN_KEYS).agg(F.min(position).alias("call"))
    result_counts = results.groupBy(*_CALL_JOIN_KEYS).agg(count("*").alias("answers"))
    links = store(
        salted_join(
            first_calls,
            result_counts.hint("shuffle_hash"),
            _CALL_JOIN_KEYS,
            "left",
            match_nulls=True,
        )
    )

    def join_links(df: DataFrame) -> DataFrame:
        return salted_join(
            df, links.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left", match_nulls=True
        )

    call = col("call")
    has_result = col("answers").isNotNull()
    dependencies = waves.select(
        "conv_id", "turn", "message", "wave", explode("needs").alias("tool_call_id")
    )
    is_satisfied = has_result & (
        (call["turn"] < col("turn")) | (call["message"] == col("message"))
    )
    call_problem = when(call != position, "repeated_call_id").when(
        ~has_result, "unanswered_call"
    )
    wave_problems = (
        join_links(calls)
        .select("message", "wave", call_problem.alias("problem"))
        .union(
            join_links(dependencies).select(
                "message", "wave", when(~is_satisfied, "unmet_dependency")
            )
        )
        .dropna()
        .groupBy("message", "wave")
        .agg(collect_set("problem").alias("findings"))
    )
    call_events = waves.join(wave_problems, ["message", "wave"], "left").select(
        "conv_id",
        *_SORT_COLUMNS[:3],
        *_MESSAGE_FIELDS[:3],
        size("calls").alias("n_calls"),
        coalesce(concat("problems", "findings"), "problems").alias("problems"),
    )
    result_events = join_links(results).select(
        "conv_id",
        *[
            when(call.isNull(), col(name)).otherwise(call[name]).alias(name)
            for name in ("turn", "message")
        ],
        *[col(name).alias(f"logged_{name}") for name in ("turn", "message")],
        *["call.wave", "call.place", "call.name", "role", "content", "tool_call_id"],
        _problems_array(
            when(call.isNull(), "orphan_result").when(
                col("answers") > 1, "repeated_result"
            )
        ),
    )
    role_problem = when(col("role").isin(*ROLES), None).otherwise("unknown_role")
    unexpected_calls_problem = when(col("tool_calls").isNotNull(), "malformed_calls")
    text_events = messages.filter(~is_result & ~_has_tool_calls()).select(
        "conv_id",
        "turn",
        "message",
        "role",
        "content",
        _problems_array(role_problem, unexpected_calls_problem),
    )
    events = call_events.unionByName(
        result_events, allowMissingColumns=True
    ).unionByName(text_events, allowMissingColumns=True)
    return events.fillna({"wave": 0, "place": -1, "logged_turn": _MAX_TURN})


def _problems_array(*problems: Column) -> Column:
    return array_compact(array(*problems)).alias("problems")


def _assign_parts(events: DataFrame, part_messages: int) -> DataFrame:
    """Add each message's `part`, based on its global row number relative to its conversation's first message."""
    numbered = store(number_rows(events, ["conv_id", *_SORT_COLUMNS], "position"))
    start_positions = numbered.groupBy("conv_id").agg(F.min("position").alias("origin"))
    part = expr(f"(position - origin) div {part_messages}")
    return lookup_join(
        numbered, start_positions, "conv_id", match_nulls=True
    ).withColumn("part", part)


def _serialise_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slice_by_rows(batches, _BATCH_ROWS):
        chats = [
            serialise_chat(serialise_message(**fields) for fields in chat.as_py())
            for chat in batch["chat"]
        ]
        yield [*batch.columns[:-1], chats]
