import json

import pytest

from tallyloom.llm.tool_calls import schedule_call_waves, require_supported_schema

# JSON Schema for a synthetic test tool.
DRAW_TOOL_SCHEMA = {
    "$defs": {
        "Size": {"type": "number", "exclusiveMinimum": 0, "exclusiveMaximum": 100},
        "Circle": {
            "properties": {
                "kind": {"const": "circle"},
                "radius": {"$ref": "#/$defs/Size"},
            }
        },
        "Square": {
            "properties": {
                "kind": {"const": "square"},
                "side": {"allOf": [{"$ref": "#/$defs/Size"}]},
            }
        },
    },
    "type": "object",
    "properties": {
        "shape": {"oneOf": [{"$ref": "#/$defs/Circle"}, {"$ref": "#/$defs/Square"}]},
        "tags": {"type": "array", "uniqueItems": True},
        "due": {"type": "string", "format": "date"},
        "inside": {"$ref": "#"},
    },
}


def problems(arguments: str) -> list[str]:
    (wave,) = schedule_call_waves(
        json.dumps([{"id": "a", "name": "draw", "arguments": arguments}]),
        {"draw": DRAW_TOOL_SCHEMA},
    )
    return wave.problems


@pytest.mark.parametrize(
    "arguments, valid",
    [
        ({"shape": {"kind": "circle", "radius": 0.5}, "due": "soon"}, True),
        ({"shape": {"kind": "circle", "radius": 0}}, False),
        ({"shape": {"kind": "square", "side": 100}}, False),
        ({"shape": {"kind": "oval"}}, False),
        ({"shape": {}}, False),
        ({"tags": [1, True, "1"]}, True),
        ({"tags": [1, 1.0]}, False),
        ({"inside": {"inside": {"shape": {"kind": "square", "side": 9}}}}, True),
        ({"inside": {"inside": {"due": 1}}}, False),
    ],
)
def test_validates_arguments_against_refs_and_composed_schemas(arguments, valid):
    assert problems(json.dumps(arguments)) == ([] if valid else ["invalid_arguments"])


def test_reports_excessively_nested_arguments_as_malformed():
    assert problems('{"inside":' * 2_000 + "{}" + "}" * 2_000) == [
        "malformed_arguments"
    ]


@pytest.mark.parametrize(
    "part",
    [{"$ref": "#/$defs/Oval"}, {"$ref": "other.json"}, {"oneOf": [{"multipleOf": 2}]}],
)
def test_rejects_unsupported_schema_definitions(part):
    require_supported_schema(DRAW_TOOL_SCHEMA)
    with pytest.raises(ValueError, match="unsupported"):
        require_supported_schema(
            {**DRAW_TOOL_SCHEMA, "$defs": {**DRAW_TOOL_SCHEMA["$defs"], "Extra": part}}
        )
