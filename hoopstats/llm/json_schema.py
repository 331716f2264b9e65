"""JSON Schema validation with built-in Spark functions. The schema is a column, so it can vary per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    regexp_count,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hoopstats.llm.frames import let

_NODES_SCHEMA = "array<struct<path: string, value: variant, schema: variant>>"
# Maps the first character of a serialized value to its JSON type. Any other character indicates a number.
_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_json_strict(text: Column) -> Column:
    """Parse a JSON string into a variant, returning null unless the entire string is a single valid value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash appended as a sentinel, which the text cannot contain. The input is valid only if the second
    parsed element equals the sentinel.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(elements: Column) -> Column:
        is_valid = try_variant_get(elements, "$[1]", "long") == sentinel
        return when(is_valid, try_variant_get(elements, "$[0]", "variant"))

    return let(wrapped, unwrap)


def schema_violations(document: Column, schema: Column) -> Column:
    """Validate a JSON string and return its violations as an array of ``<keyword> at <path>`` messages.

    ``schema`` is a variant, as returned by ``parse_json_strict``.

    The keywords ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``, ``minItems``,
    ``maxItems``, ``required``, ``properties``, ``additionalProperties`` and ``items`` are checked at any depth.
    Others are ignored. A document that is null, is invalid JSON or has duplicate keys yields ``malformed JSON``.
    A null schema yields ``malformed schema``.
    """

    def build_state(nodes: Column, violations: Column) -> Column:
        return struct(
            nodes.cast(_NODES_SCHEMA).alias("nodes"),
            violations.cast("array<string>").alias("found"),
        )

    def validate_level(state: Column, _: Column) -> Column:
        violations = concat(
            state["found"], flatten(transform(state["nodes"], _node_violations))
        )
        return build_state(flatten(transform(state["nodes"], _children)), violations)

    def traverse(root: Column) -> Column:
        # Traverse breadth-first. The number of opening brackets is an upper bound on the nesting depth.
        levels = sequence(lit(0), regexp_count(document, lit(r"[\[{]")))
        result = aggregate(
            levels,
            build_state(array(_node(lit("$"), root, schema)), array()),
            validate_level,
        )
        return when(root.isNull(), lit(["malformed JSON"])).otherwise(result["found"])

    return when(schema.isNull(), lit(["malformed schema"])).otherwise(
        let(parse_json_strict(document), traverse)
    )


def _node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _members(value: Column, path: str = "$") -> Column:
    return try_variant_get(value, path, "map<string, variant>")


def _elements(value: Column, path: str = "$") -> Column:
    return try_variant_get(value, path, "array<variant>")


def _children(node: Column) -> Column:
    """Return a child node for each object member or array element that has a subschema."""
    properties = _members(node["schema"], "$.properties")
    additional_schema = try_variant_get(
        node["schema"], "$.additionalProperties", "variant"
    )
    item_schema = try_variant_get(node["schema"], "$.items", "variant")

    def build_member_node(entry: Column) -> Column:
        schema = coalesce(try_element_at(properties, entry["key"]), additional_schema)
        return _node(concat_ws(".", node["path"], entry["key"]), entry["value"], schema)

    def build_element_node(value: Column, index: Column) -> Column:
        return _node(format_string("%s[%d]", node["path"], index), value, item_schema)

    members = map_entries(_members(node["value"]))
    elements = _elements(node["value"])
    children = coalesce(
        transform(members, build_member_node),
        transform(elements, build_element_node),
        array(),
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _node_violations(node: Column) -> Column:
    """Return the violations of a single node, excluding those of its children."""
    value, schema = node["value"], node["schema"]

    def get_keyword(name: str, data_type: str = "double") -> Column:
        return try_variant_get(schema, f"$.{name}", data_type)

    def check_constraints(json_type: Column) -> Column:
        number = when(json_type == "number", try_variant_get(value, "$", "double"))
        length = when(
            json_type == "string", F.length(try_variant_get(value, "$", "string"))
        )
        n_items = array_size(_elements(value))
        allowed_types = coalesce(
            get_keyword("type", "array<string>"),
            array(coalesce(get_keyword("type", "string"), json_type)),
        )
        is_allowed_integer = array_contains(allowed_types, "integer") & (
            number % 1
        ).eqNullSafe(0)
        checks = {
            "not allowed": to_json(schema) == "false",
            "type": ~(array_contains(allowed_types, json_type) | is_allowed_integer),
            "enum": ~exists(
                _elements(schema, "$.enum"),
                lambda option: to_json(option) == to_json(value),
            ),
            "minimum": number < get_keyword("minimum"),
            "maximum": number > get_keyword("maximum"),
            "minLength": length < get_keyword("minLength"),
            "maxLength": length > get_keyword("maxLength"),
            "minItems": n_items < get_keyword("minItems"),
            "maxItems": n_items > get_keyword("maxItems"),
        }
        errors = array(
            *(
                when(failed, concat(lit(f"{name} at "), node["path"]))
                for name, failed in checks.items()
            )
        )
        missing_keys = array_except(
            get_keyword("required", "array<string>"), map_keys(_members(value))
        )
        required_errors = transform(
            missing_keys,
            lambda key: concat(lit("required at "), node["path"], lit("."), key),
        )
        return array_compact(concat(errors, coalesce(required_errors, array())))

    type_map = map_from_arrays(lit(list(_TYPES)), lit(list(_TYPES.values())))
    return let(
        coalesce(
            try_element_at(type_map, substring(to_json(value), 1, 1)), lit("number")
        ),
        check_constraints,
    )
