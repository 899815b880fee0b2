"""Strict JSON parsing built on ``from_json`` that preserves numeric precision and types.

On its own, ``from_json`` ignores text after the first value, parses ``1.50e+18`` as a double,
and returns the same text for the string ``"true"`` and the boolean ``true``. To avoid this, one
``regexp_replace`` first *marks* every scalar: the string ``"abc"`` becomes ``"|abc"`` and the
number ``1.50`` becomes ``"1.50|"``. A parsed *value* is then a string column that encodes its JSON
type: ``|abc``, ``1.50|``, ``true``, ``{...}`` or ``[...]``, and null if missing or JSON null.
Use ``as_string``, ``as_text``, ``as_object`` and ``as_list`` to decode these values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_BODY = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN_START = r"(?<![^\[{:, \t\r\n])"
_VALUE_END = r"(?=[ \t\r\n]*+(?:[,\]}]|\z))"
_SCALAR = rf'{_TOKEN_START}(?:"({_STRING_BODY})"|({_NUMBER}){_VALUE_END})'
_MARKED_SCALAR = rf'(")\|({_STRING_BODY}")|"([^"|]++)\|"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _parse(text: Column, value_type: str) -> Column:
    """Parse ``text`` into a one-element array; null unless it is one value of ``value_type``.

    The text is wrapped in an envelope ending in a sentinel key, which is unmarked and so cannot
    come from the input. Finding the sentinel and nothing extra proves the input was a single value.
    """
    marked = F.regexp_replace(text, _SCALAR, '"$2|$1"')
    envelope = F.concat(F.lit('{"parts":{"value":['), marked, F.lit('],"end":[]}}'))
    schema = f"parts MAP<STRING, ARRAY<{value_type}>>, damage STRING"

    def unwrap_if_valid(parsed: Column) -> Column:
        parts = parsed["parts"]
        has_expected_keys = F.array_join(F.map_keys(parts), ",") == "value,end"
        values = parts["value"]
        return F.when(
            F.isnull(parsed["damage"]) & has_expected_keys & (F.size(values) == 1),
            values,
        )

    return F.get(
        F.transform(
            F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
            unwrap_if_valid,
        ),
        0,
    )


def _struct_types(keys: Mapping[str, str], member_type: str) -> tuple[str, str]:
    """Return the parse and output schemas. Casting avoids field names that differ only by case."""
    parse_fields = ", ".join(f"`|{key}`: {member_type}" for key in keys.values())
    output_fields = ", ".join(f"`{name}`: {member_type}" for name in keys)
    return f"STRUCT<{parse_fields}>", f"STRUCT<{output_fields}>"


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value of any type."""
    return _parse(text, "STRING").isNotNull()


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object."""
    return parse_object(text, {}).isNotNull()


def parse_object(
    text: Column, keys: Mapping[str, str], member_type: str = "STRING"
) -> Column:
    """Parse a single JSON object into a struct; return null for any other input.

    ``keys`` maps struct field names to JSON keys.
    """
    parse_schema, output_schema = _struct_types(keys, member_type)
    return F.get(_parse(text, parse_schema), 0).cast(output_schema)


def parse_members(text: Column) -> Column:
    """Parse a JSON object into an array of ``(name, value)`` structs; null for any other input."""
    return F.transform(
        F.map_entries(F.get(_parse(text, "MAP<STRING, STRING>"), 0)),
        lambda entry: F.struct(
            as_string(entry["key"]).alias("name"), entry["value"].alias("value")
        ),
    )


def members_as_json(text: Column, without: Sequence[str]) -> Column:
    """Serialize each JSON object member as ``"name":value``, excluding the keys in ``without``."""

    def serialize_member(member: Column) -> Column:
        name = member["key"]
        value = _to_marked_json(member["value"])
        is_included = ~name.isin([f"|{excluded_key}" for excluded_key in without])
        return F.when(
            is_included, as_json(F.concat(_quote_json_string(name), F.lit(":"), value))
        )

    members = F.map_entries(F.get(_parse(text, "MAP<STRING, STRING>"), 0))
    return F.array_compact(F.transform(members, serialize_member))


def parse_member_map(text: Column) -> Column:
    """Parse a JSON object into a map of keys to JSON-encoded values, preserving number literals.

    Duplicate keys keep their last value. Returns null unless ``text`` is a single object.
    """

    def build_map(members: Column) -> Column:
        names = members["name"]

        def is_last_occurrence(member: Column, index: Column) -> Column:
            return (
                F.array_position(F.reverse(names), member["name"])
                == F.size(names) - index
            )

        def to_map_entry(member: Column) -> Column:
            return F.struct(member["name"], as_json(_to_marked_json(member["value"])))

        has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
        deduped = F.when(
            has_duplicates, F.filter(members, is_last_occurrence)
        ).otherwise(members)
        return F.map_from_entries(F.transform(deduped, to_map_entry))

    return F.get(F.transform(F.array(parse_members(text)), build_map), 0)


def member_map_to_json(members: Column) -> Column:
    """Serialize a ``parse_member_map`` result as a JSON object."""

    def serialize_member(member: Column) -> Column:
        return F.concat(_quote_json_string(member["key"]), F.lit(":"), member["value"])

    body = F.array_join(F.transform(F.map_entries(members), serialize_member), ",")
    return F.concat(F.lit("{"), body, F.lit("}"))


def to_json_text(column: Column) -> Column:
    """Serialize a column of any type as a JSON string."""
    return F.regexp_extract(
        F.to_json(F.array(column), {"timeZone": "UTC"}), r"(?s)\[(.*)\]", 1
    )


def _quote_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _to_marked_json(value: Column) -> Column:
    value = F.coalesce(value, F.lit("null"))
    return F.when(
        value.startswith("|") | value.endswith("|"), _quote_json_string(value)
    ).otherwise(value)


def parse_list(text: Column) -> Column:
    """Parse a JSON array into an array of values; return null for any other input."""
    return F.get(_parse(text, "ARRAY<STRING>"), 0)


def is_object(value: Column) -> Column:
    return value.isNotNull() & value.startswith("{")


def is_list(value: Column) -> Column:
    return value.isNotNull() & value.startswith("[")


def as_object(value: Column, keys: Mapping[str, str]) -> Column:
    """Like ``parse_object``, but for a value nested in already parsed JSON."""
    parse_schema, output_schema = _struct_types(keys, "STRING")
    return F.from_json(F.when(value.startswith("{"), value), parse_schema).cast(
        output_schema
    )


def as_list(value: Column) -> Column:
    """Like ``parse_list``, but for a value nested in already parsed JSON."""
    return F.from_json(F.when(value.startswith("["), value), "ARRAY<STRING>")


def list_length(value: Column) -> Column:
    return F.json_array_length(F.when(value.startswith("["), value))


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return F.when(value.startswith("|"), F.substr(value, F.lit(2)))


def as_number_text(value: Column) -> Column:
    """Return the original literal of a JSON number, or null for any other type."""
    return F.when(
        value.endswith("|") & ~value.startswith("|"), F.substring_index(value, "|", 1)
    )


def as_text(value: Column) -> Column:
    """Return a string's content or a number's original literal; null for any other type."""
    return as_string(value).when(value.endswith("|"), F.substring_index(value, "|", 1))


def as_json(value: Column) -> Column:
    """Convert a marked object or array back to standard JSON, preserving number literals."""
    return F.regexp_replace(value, _MARKED_SCALAR, "$1$2$3")


def type_name(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("|"), "string")
        .when(value.endswith("|"), "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )
