"""Strict JSON parsing with ``from_json``, at any nesting depth.

``from_json`` ignores anything after the first value, so the input is wrapped in an array between
two sentinels. Input with multiple values makes the array too long, and input that closes the array
early leaves the second sentinel outside it. The sentinel key is randomly generated for each run,
so the input cannot forge it.
"""

import json
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    least,
    lit,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    when,
)

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^"\[\]{}]++'


def envelope_schema(fields_ddl: str) -> str:
    """Return the DDL schema of the struct produced by :func:`parse_in_envelope`."""
    return f"struct<enclosed:array<struct<{_SENTINEL_KEY}:boolean,{fields_ddl}>>,damage:string>"


def parse_in_envelope(text: Column, fields_ddl: str) -> Column:
    """Wrap a JSON object in sentinels and parse it. Read the result with :func:`unwrap_envelope`."""
    sentinel = json.dumps({_SENTINEL_KEY: True})
    wrapped = concat(lit(f'{{"enclosed":[{sentinel},'), text, lit(f",{sentinel}]}}"))
    return from_json(wrapped, envelope_schema(fields_ddl), _STRICT_JSON_OPTIONS)


def unwrap_envelope(envelope: Column) -> Column:
    """Return the parsed object, or null unless the input was exactly one schema-valid object."""
    sentinels_intact = envelope["enclosed"][_SENTINEL_KEY] == lit([True, None, True])
    return when(
        envelope["damage"].isNull() & sentinels_intact, get(envelope["enclosed"], 1)
    )


def is_well_formed(text: Column) -> Column:
    """Check whether a string is exactly one JSON value of any type. Never returns null.

    Only a single value is valid both as an object member's value and as the contents of an array.
    """
    as_member = concat(lit('{"value":'), text, lit("}"))
    as_element = concat(lit('{"value":['), text, lit("]}"))
    parsed = transform(
        array(as_member, as_element), lambda t: parse_in_envelope(t, "none:int")
    )
    return forall(parsed, lambda envelope: unwrap_envelope(envelope).isNotNull())


def parse_members_permissive(text: Column, fields_ddl: str) -> Column:
    """Parse the given fields from a well-formed object. Fields with a type mismatch become null."""
    return when(
        is_well_formed(text),
        from_json(text, f"struct<{fields_ddl}>", _STRICT_JSON_OPTIONS),
    )


def count_members(text: Column) -> Column:
    """Count a well-formed object's distinct keys or an array's elements; return 0 for a scalar."""

    def count_top_level(value: Column) -> Column:
        n_keys = array_size(array_distinct(json_object_keys(value)))
        return when(text.startswith("{"), n_keys).otherwise(json_array_length(value))

    # Spark's JSON functions return null on deep nesting. Retry without the nested content, which
    # does not affect the count.
    n_members = coalesce(
        count_top_level(text), count_top_level(_empty_nested_containers(text))
    )
    return when(text.startswith("{") | text.startswith("["), n_members).otherwise(0)


def _empty_nested_containers(text: Column) -> Column:
    """Remove the contents of every nested container in a well-formed object or array."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        depth = acc["depth"] + depth_delta
        appended = when(least(depth, acc["depth"]) <= 1, concat(acc["kept"], token))
        return struct(
            depth.alias("depth"), appended.otherwise(acc["kept"]).alias("kept")
        )

    tokens = regexp_extract_all(text, lit(_JSON_TOKEN_PATTERN), 0)
    initial_state = struct(lit(0).alias("depth"), lit("").alias("kept"))
    return aggregate(tokens, initial_state, consume_token)["kept"]


def to_json_with_nulls(value: Column) -> Column:
    """Serialize to JSON, preserving field order and including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
