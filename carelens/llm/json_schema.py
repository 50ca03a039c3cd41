"""Validate variants against the JSON Schema subset used by tool definitions, using built-in Spark expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    exists,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

Schema = Mapping[str, Any]

# Prefix of the `schema_of_variant` result for each JSON type.
_VARIANT_TYPE_PATTERNS = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "array": "ARRAY",
    "object": "OBJECT",
}
# Maps each limit keyword to the JSON type it applies to and the comparison that detects a violation.
_LIMITS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *_LIMITS,
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's distinct schema violations as `<path>: <keyword>` strings. A missing value has none.

    Raises:
        ValueError: If the schema uses an unsupported keyword.
    """
    if unsupported := set(schema) - _SUPPORTED_KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"{path} uses unsupported JSON Schema keywords: {', '.join(sorted(unsupported))}."
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"{path} may only set additionalProperties to true or false.")
    value_violations = [
        when(is_violated, f"{path}{rule}")
        for rule, is_violated in _iter_value_checks(value, schema)
    ]
    violations = [array(*value_violations).cast("array<string>")]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_violations(
                try_element_at(_as_map(value), lit(name)), subschema, f"{path}.{name}"
            )
        )
    if "items" in schema:
        item_violations = transform(
            _as_array(value),
            lambda item: find_violations(item, schema["items"], f"{path}[]"),
        )
        violations.append(coalesce(flatten(item_violations), array()))
    return array_distinct(array_compact(concat(*violations)))


def _iter_value_checks(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    """Yield a (rule, violation condition) pair for each constraint on the value itself."""
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", ~reduce(
            operator.or_,
            (_has_json_type(value, json_type) for json_type in allowed_types),
        )
    if "enum" in schema:
        choices = [
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        ]
        yield ": enum", ~to_json(value).isin(choices)
    if "pattern" in schema:
        yield ": pattern", _has_json_type(value, "string") & ~value.try_cast(
            "string"
        ).rlike(schema["pattern"])
    for keyword, (json_type, violates) in _LIMITS.items():
        if keyword in schema:
            yield f": {keyword}", _has_json_type(value, json_type) & violates(
                _value_or_length(value, json_type), schema[keyword]
            )
    for name in schema.get("required", ()):
        yield f".{name}: required", ~map_contains_key(_as_map(value), name)
    if schema.get("additionalProperties") is False:
        allowed_keys = list(schema.get("properties", {}))
        yield ": additionalProperties", exists(
            map_keys(_as_map(value)), lambda name: ~name.isin(allowed_keys)
        )


def _has_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_json_type(value, "number") & (
            _value_or_length(value, "number") % 1 == 0
        )
    return schema_of_variant(value).rlike(f"^({_VARIANT_TYPE_PATTERNS[json_type]})")


def _value_or_length(value: Column, json_type: str) -> Column:
    if json_type == "number":
        return value.try_cast("double")
    return (
        length(value.try_cast("string"))
        if json_type == "string"
        else size(_as_array(value))
    )


def _as_map(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _as_array(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")
