"""Validate Spark variant values against the subset of JSON Schema used by tool definitions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    to_json,
    transform,
    try_element_at,
    when,
)

# Maps each JSON type to a regex for the prefix of the matching Spark variant type name.
VARIANT_TYPES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
}
# Maps each limit keyword to the JSON type it applies to and a predicate that detects a violation.
LIMIT_KEYWORDS = {
    "minimum": ("number", lambda actual, limit: actual < limit),
    "maximum": ("number", lambda actual, limit: actual > limit),
    "minLength": ("string", lambda actual, limit: actual < limit),
    "maxLength": ("string", lambda actual, limit: actual > limit),
    "minItems": ("array", lambda actual, limit: actual < limit),
    "maxItems": ("array", lambda actual, limit: actual > limit),
}
VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return an array of a variant's schema violations, each formatted as ``<path>:<keyword>``.

    A missing value has no violations. Unsupported keywords raise ``ValueError`` immediately,
    rather than silently letting every value pass.
    """
    if (
        unsupported := schema.keys()
        - VALIDATION_KEYWORDS
        - LIMIT_KEYWORDS.keys()
        - ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"Cannot check the keywords {sorted(unsupported)} at {path}")
    text = value.try_cast("string")
    elements = value.try_cast("array<variant>")
    actual_by_type = {"number": value.try_cast("double"), "string": length(text)}
    actual_by_type["array"] = array_size(elements)

    checks = {}
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        checks["type"] = ~array_contains(
            array(*(_is_json_type(value, name) for name in allowed_types)), True
        )
    if "enum" in schema:
        choices = [
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        ]
        checks["enum"] = ~to_json(value).isin(choices)
    if "pattern" in schema:
        checks["pattern"] = _is_json_type(value, "string") & ~text.rlike(
            schema["pattern"]
        )
    for keyword, (json_type, violates) in LIMIT_KEYWORDS.items():
        if keyword in schema:
            checks[keyword] = _is_json_type(value, json_type) & violates(
                actual_by_type[json_type], schema[keyword]
            )

    violations = [
        array(when(is_violated, f"{path}:{name}"))
        for name, is_violated in checks.items()
    ]
    if "items" in schema:
        item_violations = transform(
            elements, lambda item: find_violations(item, schema["items"], f"{path}[]")
        )
        violations.append(flatten(item_violations))
    violations += _find_object_violations(
        value.try_cast("map<string, variant>"), schema, path
    )
    violation_arrays = array(*violations).cast("array<array<string>>")
    return array_distinct(array_compact(flatten(array_compact(violation_arrays))))


def _find_object_violations(fields: Column, schema: Mapping, path: str) -> list[Column]:
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    violations = [
        array(when(~map_contains_key(fields, name), f"{path}.{name}:required"))
        for name in schema.get("required", [])
    ]
    for name, subschema in properties.items():
        violations.append(
            find_violations(
                try_element_at(fields, lit(name)), subschema, f"{path}.{name}"
            )
        )
    extras = map_values(
        map_filter(fields, lambda name, _: ~name.isin(list(properties)))
    )
    if additional_schema is False:
        violations.append(
            array(when(array_size(extras) > 0, f"{path}:additionalProperties"))
        )
    elif additional_schema is not True:
        violations.append(
            flatten(
                transform(
                    extras, lambda x: find_violations(x, additional_schema, f"{path}.*")
                )
            )
        )
    return violations


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_json_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return schema_of_variant(value).rlike(f"^(?:{VARIANT_TYPES[json_type]})")
