"""Tests for chat formatting and tool call validation. All conversations are synthetic."""

import json
import random

import pytest

from tallyloom.llm.chats import format_chats
from tallyloom.llm.tool_calls import (
    schedule_call_waves,
    canonical_json,
    matches_schema,
    parse_json,
    require_supported_schema,
)
from tests.support import rows

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer", "minimum": 0}},
        "required": ["n"],
    }
}


def make_tool_call(call_id, *dependencies, name="add", arguments='{"n": 1}'):
    return {
        "name": name,
        "id": call_id,
        "arguments": arguments,
        "depends_on": dependencies,
    }


def make_tool_call_message(*calls, text=None):
    return "assistant", text, json.dumps(calls), None


def make_tool_result_message(call_id, text="ok"):
    return "tool", text, None, call_id


def make_text_message(text, role="user"):
    return role, text, None, None


def to_message_rows(*conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]


# Rows are counted before deduplication, so with 8 rows per part, 9 copies make every conversation count as long.
parametrize_conversation_length = pytest.mark.parametrize(
    "copies, part_messages", [(2, 1_024), (9, 8)], ids=["short", "long"]
)


@parametrize_conversation_length
def test_tool_results_follow_their_calls_in_dependency_order(
    table, copies, part_messages
):
    conversation = [
        make_tool_result_message("b", "B"),
        make_text_message('é "q"\n\x1f'),
        make_tool_call_message(
            make_tool_call("b", "a"),
            make_tool_call("a", arguments={"z": [2.50], "n": 1.0}),
            text="On it.",
        ),
        make_text_message("Well?"),
        make_tool_result_message("a", "A"),
    ]
    expected = (
        '{"messages":[{"content":"é \\"q\\"\\n\\u001f","role":"user"},'
        '{"content":"On it.","role":"assistant","tool_calls":[{"arguments":{"n":1,"z":[2.5]},"id":"a","name":"add"}]},'
        '{"content":"A","name":"add","role":"tool","tool_call_id":"a"},'
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{"n":1},"id":"b","name":"add"}]},'
        '{"content":"B","name":"add","role":"tool","tool_call_id":"b"},'
        '{"content":"Well?","role":"user"}]}'
    )
    messages_df = table(
        MESSAGES_SCHEMA, *to_message_rows(conversation, conversation) * copies
    )
    conflicting_columns_df = messages_df.selectExpr(
        "*", "0 wave", "0 name", "0 content", "0 count"
    )
    result_df = format_chats(conflicting_columns_df, TOOLS, part_messages=part_messages)
    assert rows(result_df) == [
        (conv_id, 0, 6, 2, [], True, expected) for conv_id in (0, 1)
    ]


@parametrize_conversation_length
def test_reports_each_validation_error_without_dropping_messages(
    table, salting, copies, part_messages
):
    conversations_by_error = {
        "unknown_role": [
            make_text_message("hi", "narrator"),
            make_text_message(None, None),
        ],
        "malformed_calls": [
            ("assistant", "x", "[{", None),
            ("assistant", "y", '[{"id": 1}]', None),
        ],
        "malformed_arguments": [
            make_tool_call_message(make_tool_call("a", arguments="{n")),
            make_tool_result_message("a"),
        ],
        "unknown_tool": [
            make_tool_call_message(make_tool_call("a", name="other")),
            make_tool_result_message("a"),
        ],
        "invalid_arguments": [
            make_tool_call_message(make_tool_call("a", arguments={"n": True})),
            make_tool_result_message("a"),
        ],
        "dependency_cycle": [
            make_tool_call_message(make_tool_call("a", "b"), make_tool_call("b", "a")),
            make_tool_result_message("a"),
            make_tool_result_message("b"),
        ],
        "unmet_dependency": [
            make_tool_call_message(make_tool_call("a", "b")),
            make_tool_result_message("a"),
            make_tool_call_message(make_tool_call("b", "nowhere")),
            make_tool_result_message("b"),
        ],
        "repeated_call_id": [
            make_tool_call_message(make_tool_call("a")),
            make_tool_result_message("a"),
            make_tool_call_message(make_tool_call("a")),
        ],
        "unanswered_call": [make_tool_call_message(make_tool_call("a"))],
        "repeated_result": [
            make_tool_call_message(make_tool_call("a")),
            *[make_tool_result_message("a")] * 5,
        ],
        "orphan_result": [
            make_tool_result_message("a"),
            make_tool_result_message(None),
        ],
        None: [
            make_tool_call_message(make_tool_call("a")),
            make_tool_result_message("a"),
            make_tool_call_message(make_tool_call("b", "a")),
            make_tool_result_message("b"),
            make_tool_call_message(text="Done."),
        ],
    }
    result_df = format_chats(
        table(
            MESSAGES_SCHEMA, *to_message_rows(*conversations_by_error.values()) * copies
        ),
        TOOLS,
        part_messages=part_messages,
    )
    assert rows(result_df, "conv_id", "n_messages", "problems", "valid") == [
        (conv_id, len(messages), [error] if error else [], not error)
        for conv_id, (error, messages) in enumerate(conversations_by_error.items())
    ]


@parametrize_conversation_length
def test_duplicate_call_id_resolves_to_call_with_non_null_turn(
    table, copies, part_messages
):
    input_rows = [
        (0, None, *make_tool_call_message(make_tool_call("a"), text="late")),
        (0, 1, *make_tool_call_message(make_tool_call("a"), text="early")),
        (0, 2, *make_tool_result_message("a")),
    ]
    [(chat,)] = rows(
        format_chats(
            table(MESSAGES_SCHEMA, *input_rows * copies),
            TOOLS,
            part_messages=part_messages,
        ),
        "chat",
    )
    assert [message["content"] for message in json.loads(chat)["messages"]] == [
        "early",
        "ok",
        "late",
    ]


def test_in_task_and_join_based_linking_agree_on_malformed_logs(table):
    rng = random.Random(0)

    def generate_random_message():
        call_ids = rng.choices("abcde", k=rng.randrange(5))
        calls = [
            make_tool_call(
                call_id,
                *rng.sample("abcde", rng.randrange(2)),
                name=rng.choice(["add", "x"]),
            )
            for call_id in call_ids
        ]
        role = rng.choice(["assistant", "assistant", "tool", "tool", "user", None])
        tool_calls = rng.choice([json.dumps(calls)] * 4 + [None, "["])
        turn, text, tool_call_id = (
            rng.choice([None, *values]) for values in (range(4), ["", "é"], "abc")
        )
        return turn, role, text, tool_calls, tool_call_id

    input_rows = [
        (conv_id, *generate_random_message())
        for conv_id in [None, *range(300)]
        for _ in range(rng.randint(3, 6))
    ]
    short_result, long_result = (
        rows(
            format_chats(
                table(MESSAGES_SCHEMA, *input_rows * copies), TOOLS, part_messages=6
            )
        )
        for copies in (1, 3)
    )
    assert short_result == long_result
    assert any(part for _, part, *_ in short_result)
    assert all(chat == canonical_json(json.loads(chat)) for *_, chat in short_result)


def test_short_conversations_require_one_shuffle(table, capsys):
    format_chats(
        table(
            MESSAGES_SCHEMA,
            *to_message_rows(
                [
                    make_tool_call_message(make_tool_call("a")),
                    make_tool_result_message("a"),
                ]
            ),
        ),
        TOOLS,
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_long_conversations_are_split_into_parts_and_null_turns_sort_last(table):
    long_rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id in (None, 1)
        for turn in [None, *range(6_000)]
    ]
    short_rows = [
        (2, None, "user", "last"),
        (2, 0, "user", "x" * 1_000_000),
        (2, 0, "user", "tied"),
    ]
    result_df = format_chats(
        table(
            "conv_id bigint, turn bigint, role string, text string",
            *long_rows * 2,
            *short_rows,
        ),
        {},
    )
    contents = {}
    for conv_id, _, chat in rows(result_df, "conv_id", "part", "chat"):
        assert len(messages := json.loads(chat)["messages"]) <= 1_024
        contents.setdefault(conv_id, []).extend(
            message["content"] for message in messages
        )
    assert contents[1] == contents[None] == [*map(str, range(6_000)), "None"]
    assert len(contents[2]) == 3 and contents[2][-1] == "last"


def test_empty_input_returns_empty_output(table):
    assert format_chats(table(MESSAGES_SCHEMA), TOOLS).count() == 0


def test_independent_calls_are_scheduled_in_same_wave():
    waves = schedule_call_waves(
        json.dumps(
            [
                make_tool_call("d", "b", "c"),
                make_tool_call("c", "a"),
                make_tool_call("b", "a"),
                make_tool_call("a"),
            ]
        ),
        TOOLS,
    )
    assert [[call["tool_call_id"] for call in wave.calls] for wave in waves] == [
        ["a"],
        ["c", "b"],
        ["d"],
    ]


@pytest.mark.parametrize(
    "schema, valid, invalid",
    [
        ({"type": ["number", "null"], "maximum": 2}, [None, 2, -0.5], [True, 3, "1"]),
        ({"enum": [1, "a"]}, [1, "a"], [True, "b"]),
        ({"minLength": 2, "pattern": "^a"}, ["ab", 5], ["a", "ba"]),
        ({"items": {"type": "string"}, "maxItems": 1}, [[], ["a"]], [[1], ["a", "b"]]),
        ({"properties": {"a": {"required": ["b"]}}}, [{"a": {"b": 0}}], [{"a": {}}]),
        (
            {"properties": {"a": {}}, "additionalProperties": False},
            [{"a": 0}],
            [{"c": 0}],
        ),
        ({"anyOf": [{"type": "boolean"}, {"type": "array"}]}, [False, []], [0]),
    ],
)
def test_json_schema_validation(schema, valid, invalid):
    require_supported_schema(schema)
    assert all(matches_schema(value, schema) for value in valid) and not any(
        matches_schema(value, schema) for value in invalid
    )


def test_rejects_unsupported_schema_keywords_and_unserializable_json():
    with pytest.raises(ValueError, match="patternProperties"):
        require_supported_schema({"properties": {"a": {"patternProperties": {}}}})
    assert [
        parse_json(text) for text in ("[NaN]", "[1e999]", '["\\ud800"]', "[" * 100_000)
    ] == [None] * 4
