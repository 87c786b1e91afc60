"""Strict JSON parsing, canonical serialisation, and validation for the JSON Schema subset used by tool definitions."""

import json
import re
from collections.abc import Callable, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

MAX_DEPTH = 100
TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each non-nesting validation keyword to the type it applies to (None for any type) and its predicate.
CONSTRAINTS: dict[str, tuple[str | None, Callable[[Any, Any], Any]]] = {
    "type": (
        None,
        lambda value, names: any(
            type(value) in TYPES[name] for name in _as_list(names)
        ),
    ),
    "enum": (
        None,
        lambda value, allowed: to_canonical_json(value) in map(_canonicalise, allowed),
    ),
    "const": (
        None,
        lambda value, allowed: to_canonical_json(value) == _canonicalise(allowed),
    ),
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
NESTING_KEYWORDS = {"properties", "additionalProperties", "items", "anyOf"}
ANNOTATIONS = {"$schema", "default", "description", "examples", "format", "title"}


def parse_json(text: str) -> Any:
    """Parse JSON, reading 1.0 as 1. Raise ``ValueError`` if it is invalid, too deep or has no canonical form."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    try:
        value = json.loads(text, parse_float=parse_number)
        too_deep = _depth(value) > MAX_DEPTH
    except RecursionError:
        too_deep = True
    if too_deep:
        raise ValueError("nested too deeply")
    # Serialise and encode to reject NaN, infinities and lone surrogates.
    to_canonical_json(value).encode()
    return value


def to_canonical_json(value: Any) -> str:
    """Serialise a value to compact JSON with sorted keys and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def require_supported_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses a keyword that ``matches_schema`` would silently fail to enforce."""
    if isinstance(schema, bool):
        return
    if unknown := schema.keys() - CONSTRAINTS.keys() - NESTING_KEYWORDS - ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    subschemas = [*schema.get("properties", {}).values(), *schema.get("anyOf", ())]
    for subschema in [
        *subschemas,
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ]:
        require_supported_schema(subschema)


def matches_schema(
    value: Any, schema: Schema, stands_for_any: Callable[[Any], bool] = lambda _: False
) -> bool:
    """Check a value against a schema. Placeholders identified by ``stands_for_any`` match any schema but ``False``."""
    if isinstance(schema, bool):
        return schema
    if stands_for_any(value):
        return True
    for keyword in schema.keys() & CONSTRAINTS.keys():
        json_type, predicate = CONSTRAINTS[keyword]
        if (json_type is None or type(value) in TYPES[json_type]) and not predicate(
            value, schema[keyword]
        ):
            return False
    if not any(
        matches_schema(value, subschema, stands_for_any)
        for subschema in schema.get("anyOf", [True])
    ):
        return False
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        return all(
            matches_schema(item, properties.get(key, additional), stands_for_any)
            for key, item in value.items()
        )
    items = value if isinstance(value, list) else ()
    return all(
        matches_schema(item, schema.get("items", True), stands_for_any)
        for item in items
    )


def _as_list(names: str | list[str]) -> list[str]:
    return [names] if isinstance(names, str) else names


def _canonicalise(value: Any) -> str:
    return to_canonical_json(parse_json(json.dumps(value)))


def _depth(value: Any) -> int:
    if isinstance(value, dict):
        value = list(value.values())
    return 1 + max(map(_depth, value), default=0) if isinstance(value, list) else 0
