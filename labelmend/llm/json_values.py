"""Strict parsing, canonical serialization and schema validation of JSON values."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema bound keyword to (applicable type, measure function, comparison operator).
_BOUNDS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "exclusiveMinimum": ("number", operator.pos, operator.gt),
    "exclusiveMaximum": ("number", operator.pos, operator.lt),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}
_SUPPORTED_KEYWORDS = {
    *_BOUNDS,
    *"type enum const pattern anyOf items properties required additionalProperties".split(),
    *"$schema title description default examples format".split(),
}
_MAX_EXACT_INTEGER = 2**53


def parse_json(text: str) -> Any:
    """Parse a JSON string, converting whole numbers to integers.

    Raises ``ValueError`` for malformed JSON, duplicate keys, NaN, infinities and lone surrogates.
    """
    try:
        value = json.loads(
            text, object_pairs_hook=_parse_object, parse_float=_parse_number
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("The value is nested too deeply") from error
    return value


def canonical(value: Any) -> str:
    """Serialize a value to canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def require_supported_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if the schema uses a keyword ``iter_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := sorted(schema.keys() - _SUPPORTED_KEYWORDS):
        raise ValueError(f"Unsupported JSON Schema keywords: {', '.join(unsupported)}")
    nested = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *nested,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        require_supported_schema(subschema)


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield ``<path>:<keyword>`` for each JSON Schema constraint that a parsed value violates."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}:unexpected"]
        return
    yield from (
        f"{path}:{keyword}"
        for keyword, rule in schema.items()
        if not _satisfies_keyword(keyword, rule, value)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        missing = (key for key in schema.get("required", ()) if key not in value)
        yield from (f"{path}.{key}:required" for key in missing)
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[key], subschema, f"{path}.{key}")


def _satisfies_keyword(keyword: str, rule: Any, value: Any) -> bool:
    if keyword == "type":
        return any(
            type(value) in _TYPES[name]
            for name in ([rule] if type(rule) is str else rule)
        )
    if keyword in ("enum", "const"):
        allowed = parse_json(canonical(rule if keyword == "enum" else [rule]))
        return canonical(value) in map(canonical, allowed)
    if keyword == "pattern":
        return not isinstance(value, str) or re.search(rule, value) is not None
    if keyword == "anyOf":
        return any(not any(iter_violations(value, subschema)) for subschema in rule)
    if keyword in _BOUNDS:
        json_type, measure, compare = _BOUNDS[keyword]
        return type(value) not in _TYPES[json_type] or compare(measure(value), rule)
    return True


def _parse_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("A key occurs twice")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    return (
        int(number)
        if number.is_integer() and abs(number) <= _MAX_EXACT_INTEGER
        else number
    )
