"""Validation of JSON values, stored as Spark variants, against the JSON Schemas that tools declare."""

import json
import operator
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that match the start of each JSON type's canonical serialization.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "number": r"-?\d",
    "integer": r"-?\d+(\.0)?$",
    "boolean": "true|false",
    "null": "null",
}
# The JSON type that each bound applies to, and the comparison that detects a violation.
_BOUNDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_VALIDATION_KEYWORDS = {
    *("type", "enum", "const", "pattern", *_BOUNDS),
    *("required", "properties", "additionalProperties", "items", "uniqueItems"),
    *("allOf", "anyOf", "oneOf", "$ref"),
}
_ANNOTATION_KEYWORDS = {
    "title",
    "description",
    "default",
    "examples",
    "format",
    "$schema",
    "$defs",
}

Schema = Mapping[str, Any]


def schema_violations(value: Column, schema: Schema) -> Column:
    """Return a variant's distinct schema violations as ``<keyword> <path>`` strings; a missing value has none.

    ``pattern`` is a Java regular expression, and ``$ref`` must point to an entry in the root schema's ``$defs``.
    Raises ``ValueError`` for a recursive reference or an unsupported keyword instead of silently accepting values.
    """
    definitions = {
        f"#/$defs/{name}": subschema
        for name, subschema in schema.get("$defs", {}).items()
    }
    return _collect_violations(value, schema, "$", definitions)


def _collect_violations(
    value: Column, schema: Schema, path: str, definitions: Mapping[str, Schema]
) -> Column:
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    checks = (
        *_value_checks(value, schema, path),
        *_object_checks(value, schema, path, definitions),
        *_array_checks(value, schema, path, definitions),
        *_combined_checks(value, schema, path, definitions),
    )
    return F.array_distinct(
        F.array_compact(F.concat(F.array().cast("array<string>"), *checks))
    )


def _violation_if(condition: Column, keyword: str, path: str) -> Column:
    return F.array(F.when(condition, f"{keyword} {path}"))


def _value_checks(value: Column, schema: Schema, path: str) -> Iterator[Column]:
    json_text = F.to_json(value)

    def has_type(*names: str) -> Column:
        return json_text.rlike(
            f"^(?:{'|'.join(_TYPE_PATTERNS[name] for name in names)})"
        )

    def is_in(*allowed: Any) -> Column:
        return json_text.isin(
            *(
                F.to_json(F.parse_json(F.lit(json.dumps(literal))))
                for literal in allowed
            )
        )

    string_value = F.when(has_type("string"), value.try_cast("string"))
    operands_by_type = {
        "number": F.when(has_type("number"), value.try_cast("double")),
        "string": F.length(string_value),
        "array": F.array_size(value.try_cast("array<variant>")),
    }
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield _violation_if(~has_type(*types), "type", path)
    if "enum" in schema:
        yield _violation_if(~is_in(*schema["enum"]), "enum", path)
    if "const" in schema:
        yield _violation_if(~is_in(schema["const"]), "const", path)
    if "pattern" in schema:
        yield _violation_if(~string_value.rlike(schema["pattern"]), "pattern", path)
    for keyword, (json_type, violates) in _BOUNDS.items():
        if keyword in schema:
            yield _violation_if(
                violates(operands_by_type[json_type], schema[keyword]), keyword, path
            )


def _object_checks(
    value: Column, schema: Schema, path: str, definitions: Mapping[str, Schema]
) -> Iterator[Column]:
    fields = value.try_cast("map<string, variant>")
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield _violation_if(
            ~F.map_contains_key(fields, name), "required", f"{path}.{name}"
        )
    if (additional := schema.get("additionalProperties", True)) is not True:
        undeclared = F.map_values(
            F.map_filter(fields, lambda name, _: ~name.isin(*properties))
        )
        if additional is False:
            yield _violation_if(
                F.array_size(undeclared) > 0, "additionalProperties", path
            )
        else:
            yield _collect_element_violations(
                undeclared, additional, f"{path}.*", definitions
            )
    for name, subschema in properties.items():
        yield _collect_violations(
            F.try_element_at(fields, F.lit(name)),
            subschema,
            f"{path}.{name}",
            definitions,
        )


def _array_checks(
    value: Column, schema: Schema, path: str, definitions: Mapping[str, Schema]
) -> Iterator[Column]:
    items = value.try_cast("array<variant>")
    if "items" in schema:
        yield _collect_element_violations(
            items, schema["items"], f"{path}[]", definitions
        )
    if schema.get("uniqueItems"):
        distinct_items = F.array_distinct(
            F.transform(items, lambda item: F.to_json(item))
        )
        yield _violation_if(
            F.array_size(distinct_items) < F.array_size(items), "uniqueItems", path
        )


def _combined_checks(
    value: Column, schema: Schema, path: str, definitions: Mapping[str, Schema]
) -> Iterator[Column]:
    for subschema in schema.get("allOf", ()):
        yield _collect_violations(value, subschema, path, definitions)
    for keyword, violates in (("anyOf", operator.lt), ("oneOf", operator.ne)):
        if keyword in schema:
            results = F.array(
                *(
                    _collect_violations(value, subschema, path, definitions)
                    for subschema in schema[keyword]
                )
            )
            n_matching = F.size(
                F.filter(results, lambda violations: F.size(violations) == 0)
            )
            yield _violation_if(
                value.isNotNull() & violates(n_matching, 1), keyword, path
            )
    if reference := schema.get("$ref"):
        if reference not in definitions:
            raise ValueError(
                f"the reference {reference} at {path} is unknown or recursive"
            )
        remaining_definitions = {
            name: subschema
            for name, subschema in definitions.items()
            if name != reference
        }
        yield _collect_violations(
            value, definitions[reference], path, remaining_definitions
        )


def _collect_element_violations(
    values: Column, schema: Schema, path: str, definitions: Mapping[str, Schema]
) -> Column:
    element_violations = F.transform(
        values, lambda value: _collect_violations(value, schema, path, definitions)
    )
    return F.coalesce(F.flatten(element_violations), F.array())
