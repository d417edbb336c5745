"""Parse a message's tool calls, validate them against their schemas, sort by dependency and serialise to canonical JSON."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any, NamedTuple

Schema = Mapping[str, Any] | bool

# Maps JSON Schema type names to the Python types that `parse_json` returns.
_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each validation keyword to the JSON type it applies to and a predicate on the value and the keyword's setting.
_LIMIT_CHECKS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "exclusiveMinimum": ("number", lambda value, limit: value > limit),
    "exclusiveMaximum": ("number", lambda value, limit: value < limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "uniqueItems": (
        "array",
        lambda value, unique: not unique
        or len(set(map(canonical_json, value))) == len(value),
    ),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
# Maps each schema composition keyword to the function that combines its subschemas' validation results.
_COMBINERS = {"allOf": all, "anyOf": any, "oneOf": lambda results: sum(results) == 1}
_SUPPORTED_KEYWORDS = {
    *_LIMIT_CHECKS,
    *_COMBINERS,
    "type",
    "enum",
    "const",
    "items",
    "properties",
    "additionalProperties",
    "$ref",
}
_ANNOTATIONS = {
    "$schema",
    "$defs",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
}
_CANONICAL_ENCODER = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False
)


class CallWave(NamedTuple):
    """A group of tool calls that can run concurrently. `needs` lists the call IDs they depend on."""

    tool_calls: str | None
    calls: list[dict]
    needs: list[str]
    problems: list[str]


def canonical_json(value: Any) -> str:
    """Serialise to JSON with keys in code point order, no whitespace and only the required escapes."""
    return _CANONICAL_ENCODER.encode(value)


def parse_json(text: str) -> Any:
    """Parse JSON, converting whole numbers such as 1.0 to int. Return None if it is invalid or cannot be re-serialised."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    try:
        value = json.loads(text, parse_float=parse_number)
        canonical_json(value).encode()
    except (ValueError, RecursionError):
        return None
    return value


def require_supported_schema(schema: Schema, root: Schema | None = None) -> None:
    """Raise ValueError for a keyword that `matches_schema` would ignore or a `$ref` that it cannot resolve."""
    if isinstance(schema, bool):
        return
    root = root or schema
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported JSON Schema keywords: {', '.join(sorted(unsupported))}"
        )
    if "$ref" in schema and schema["$ref"] not in _ref_targets(root):
        raise ValueError(
            f"unsupported $ref, to neither the schema nor one of its $defs: {schema['$ref']}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    subschemas += [
        subschema for keyword in _COMBINERS for subschema in schema.get(keyword, [])
    ]
    for subschema in [
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("$defs", {}).values(),
    ]:
        require_supported_schema(subschema, root)


def matches_schema(value: Any, schema: Schema, root: Schema | None = None) -> bool:
    """Return whether a parsed value is valid against a JSON Schema, which may be a subschema of `root`."""
    if isinstance(schema, bool):
        return schema
    root, properties = root or schema, schema.get("properties", {})
    json_types = schema.get("type", list(_JSON_TYPES))
    additional_schema = schema.get("additionalProperties", True)
    limit_checks = [
        (check, schema[keyword])
        for keyword, (json_type, check) in _LIMIT_CHECKS.items()
        if keyword in schema and _is_json_type(value, json_type)
    ]
    combiners = [
        (combine, schema[keyword])
        for keyword, combine in _COMBINERS.items()
        if keyword in schema
    ]
    return (
        any(
            _is_json_type(value, json_type)
            for json_type in (
                [json_types] if isinstance(json_types, str) else json_types
            )
        )
        and all(check(value, limit) for check, limit in limit_checks)
        and (
            "enum" not in schema
            or canonical_json(value) in map(canonical_json, schema["enum"])
        )
        and (
            "const" not in schema
            or canonical_json(value) == canonical_json(schema["const"])
        )
        and (
            "$ref" not in schema
            or matches_schema(value, _ref_targets(root)[schema["$ref"]], root)
        )
        and all(
            combine(matches_schema(value, subschema, root) for subschema in subschemas)
            for combine, subschemas in combiners
        )
        and (
            not _is_json_type(value, "array")
            or all(
                matches_schema(item, schema.get("items", True), root) for item in value
            )
        )
        and (
            not _is_json_type(value, "object")
            or all(
                matches_schema(
                    value[name], properties.get(name, additional_schema), root
                )
                for name in value
            )
        )
    )


def _ref_targets(root: Mapping[str, Any]) -> dict[str, Schema]:
    return {"#": root} | {
        f"#/$defs/{name}": subschema
        for name, subschema in root.get("$defs", {}).items()
    }


def _is_json_type(value: Any, json_type: str) -> bool:
    return type(value) in _JSON_TYPES[json_type]


def schedule_call_waves(
    tool_calls: str, tools: Mapping[str, Schema]
) -> Iterator[CallWave]:
    """Yield a message's calls as topologically sorted waves. Calls blocked by a cycle come last; ties keep input order."""
    calls = parse_json(tool_calls)
    if (
        calls == []
        or not isinstance(calls, list)
        or not all(map(_is_well_formed_call, calls))
    ):
        yield CallWave(None, [], [], [] if calls == [] else ["malformed_calls"])
        return
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependencies = [call.get("depends_on") or [] for call in calls]
    sorter = TopologicalSorter(
        {
            index: [index_by_id[dep] for dep in deps if dep in index_by_id]
            for index, deps in enumerate(dependencies)
        }
    )

    def build_wave(indices: list[int], *problems: str) -> CallWave:
        parsed_calls, call_problems = zip(
            *(_validate_call(calls[index], tools) for index in indices)
        )
        dependency_ids = {dep for index in indices for dep in dependencies[index]}
        call_refs = [
            {"tool_call_id": call["id"], "name": call["name"]} for call in parsed_calls
        ]
        return CallWave(
            canonical_json(parsed_calls),
            call_refs,
            sorted(dependency_ids),
            sorted({*problems, *filter(None, call_problems)}),
        )

    # After a CycleError the sorter still returns every node that is not blocked by a cycle.
    with suppress(CycleError):
        sorter.prepare()
    blocked = set(range(len(calls)))
    while ready := sorted(sorter.get_ready()):
        yield build_wave(ready)
        sorter.done(*ready)
        blocked.difference_update(ready)
    if blocked:
        yield build_wave(sorted(blocked), "dependency_cycle")


def _is_well_formed_call(call: Any) -> bool:
    if not isinstance(call, dict) or not isinstance(
        dependencies := call.get("depends_on") or [], list
    ):
        return False
    return all(
        isinstance(value, str)
        for value in (call.get("id"), call.get("name"), *dependencies)
    )


def _validate_call(call: dict, tools: Mapping[str, Schema]) -> tuple[dict, str | None]:
    """Return the call, with its arguments parsed if they were a JSON string, and its validation error or None."""
    raw_arguments = call.get("arguments", {})
    arguments = (
        parse_json(raw_arguments) if isinstance(raw_arguments, str) else raw_arguments
    )
    if not isinstance(arguments, dict):
        arguments = raw_arguments
        problem = "malformed_arguments"
    elif call["name"] not in tools:
        problem = "unknown_tool"
    else:
        try:
            problem = (
                None
                if matches_schema(arguments, tools[call["name"]])
                else "invalid_arguments"
            )
        except RecursionError:
            problem = "malformed_arguments"
    return {"id": call["id"], "name": call["name"], "arguments": arguments}, problem
