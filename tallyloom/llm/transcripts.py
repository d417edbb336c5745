"""Build transcripts for conversations small enough to link within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from tallyloom.llm.tool_calls import (
    Schema,
    CallWave,
    schedule_call_waves,
    canonical_json,
)

ROLES = ("system", "user", "assistant", "tool")


class LoggedMessage(NamedTuple):
    """A raw message from the conversation log."""

    turn: int
    role: str | None
    content: str | None
    tool_calls: str | None
    tool_call_id: str | None


class TranscriptEntry(NamedTuple):
    """A transcript message as canonical JSON, with its validation errors."""

    json: str
    problems: list[str]
    n_calls: int = 0


def serialise_message(
    role: str | None,
    content: str | None,
    tool_calls: str | None = None,
    tool_call_id: str | None = None,
    name: str | None = None,
) -> str:
    """Serialise a message to canonical JSON. `tool_calls` is already canonical JSON and is appended, as its key sorts last."""
    tool_fields = {
        key: value
        for key, value in (("tool_call_id", tool_call_id), ("name", name))
        if value is not None
    }
    base_json = canonical_json({"role": role, "content": content, **tool_fields})
    return (
        base_json
        if tool_calls is None
        else f'{base_json[:-1]},"tool_calls":{tool_calls}}}'
    )


def serialise_chat(messages: Iterable[str]) -> str:
    """Combine messages produced by `serialise_message` into a canonical JSON transcript."""
    return '{"messages":[' + ",".join(messages) + "]}"


def link_conversation(
    messages: Sequence[LoggedMessage], tools: Mapping[str, Schema]
) -> Iterator[TranscriptEntry]:
    """Hash-join tool calls to their results and yield transcript entries. `messages` must be distinct and in log order."""
    waves_by_message: dict[LoggedMessage, list[CallWave]] = {}
    first_call_by_id: dict[str, dict] = {}
    caller_by_id: dict[str, LoggedMessage] = {}
    results_by_id: dict[str | None, list[LoggedMessage]] = {}
    for message in messages:
        if message.role == "tool":
            results_by_id.setdefault(message.tool_call_id, []).append(message)
        elif message.role == "assistant" and message.tool_calls is not None:
            waves_by_message[message] = list(
                schedule_call_waves(message.tool_calls, tools)
            )
            for call in (
                call for wave in waves_by_message[message] for call in wave.calls
            ):
                first_call_by_id.setdefault(call["tool_call_id"], call)
                caller_by_id.setdefault(call["tool_call_id"], message)

    def is_dependency_met(call_id: str, message: LoggedMessage) -> bool:
        return (
            call_id in caller_by_id
            and call_id in results_by_id
            and (
                caller_by_id[call_id].turn < message.turn
                or caller_by_id[call_id] is message
            )
        )

    def build_wave_entries(
        wave: CallWave, message: LoggedMessage, content: str | None
    ) -> Iterator[TranscriptEntry]:
        unique_calls = [
            call
            for call in wave.calls
            if first_call_by_id[call["tool_call_id"]] is call
        ]
        problems = _failed_checks(
            repeated_call_id=len(unique_calls) < len(wave.calls),
            unanswered_call=any(
                call["tool_call_id"] not in results_by_id for call in unique_calls
            ),
            unmet_dependency=not all(
                is_dependency_met(call_id, message) for call_id in wave.needs
            ),
        )
        yield TranscriptEntry(
            serialise_message("assistant", content, wave.tool_calls),
            wave.problems + problems,
            len(wave.calls),
        )
        for call in unique_calls:
            results = results_by_id.get(call["tool_call_id"], [])
            for result in results:
                yield TranscriptEntry(
                    serialise_message("tool", result.content, **call),
                    _failed_checks(repeated_result=len(results) > 1),
                )

    for message in messages:
        if message in waves_by_message:
            for index, wave in enumerate(waves_by_message[message]):
                yield from build_wave_entries(
                    wave, message, None if index else message.content
                )
        elif message.role != "tool":
            problems = _failed_checks(
                unknown_role=message.role not in ROLES,
                malformed_calls=message.tool_calls is not None,
            )
            yield TranscriptEntry(
                serialise_message(message.role, message.content), problems
            )
        elif message.tool_call_id not in caller_by_id:
            yield TranscriptEntry(
                serialise_message(
                    "tool", message.content, tool_call_id=message.tool_call_id
                ),
                ["orphan_result"],
            )


def _failed_checks(**checks: bool) -> list[str]:
    return [problem for problem, failed in checks.items() if failed]
