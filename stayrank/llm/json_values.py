"""Strict JSON parsing, canonical serialization and schema validation."""

import json
import math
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
# The JSON Schema keywords that bound a number, or the length of a string or an array.
_BOUNDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_KEYWORDS = ("type", "enum", "required", "properties", "additionalProperties", "items")
_ANNOTATIONS = ("title", "description", "default")
MAX_DEPTH = 64


def parse(text: str | None) -> Any:
    """Parse JSON, converting whole numbers such as ``1.0`` or ``1e2`` to integers.

    Raises ValueError for input that parsers handle inconsistently: duplicate keys, non-finite numbers, unpaired
    surrogates, or nesting beyond ``MAX_DEPTH``.
    """
    try:
        value = json.loads(
            text or "",
            object_pairs_hook=_parse_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    _check_depth(value, MAX_DEPTH)
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialize to canonical JSON: keys sorted by code point, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema_supported(schema: Mapping | bool) -> None:
    """Raise ValueError if the schema uses keywords that ``iter_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := set(schema).difference(
        _KEYWORDS, _ANNOTATIONS, *_BOUNDS.values()
    ):
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        check_schema_supported(subschema)


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield each schema violation in a parsed value, formatted as ``keyword at path``."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"unexpected at {path}"]
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[type_name]
        for type_name in ([types] if isinstance(types, str) else types)
    ):
        yield f"type at {path}"
        return
    if "enum" in schema and canonical(value) not in map(
        canonical, parse(canonical(schema["enum"]))
    ):
        yield f"enum at {path}"
    if type(value) in _BOUNDS:
        min_keyword, max_keyword = _BOUNDS[type(value)]
        size = len(value) if isinstance(value, (str, list)) else value
        if not schema.get(min_keyword, size) <= size <= schema.get(max_keyword, size):
            yield f"{min_keyword if size < schema.get(min_keyword, size) else max_keyword} at {path}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"required at {path}.{name}"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[name], subschema, f"{path}.{name}")


def _parse_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(obj := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return obj


def _parse_number(text: str) -> int | float:
    if not math.isfinite(number := float(text)):
        raise ValueError("not a finite number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def _check_depth(value: Any, remaining_depth: int) -> None:
    if isinstance(value, (list, dict)):
        if not remaining_depth:
            raise ValueError("nested too deeply")
        for child in value.values() if isinstance(value, dict) else value:
            _check_depth(child, remaining_depth - 1)
