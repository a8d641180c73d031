"""Validation, extraction and serialisation of JSON event properties."""

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitmart.functions.binding import let

# RFC 8259 tokens. Possessive quantifiers keep matching linear and avoid JVM stack overflows.
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'"{_STRING_BODY}"'
_UNQUOTED_LITERAL = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
)
_SPACE = r"[ \t\n\r]"
_TOKENS = rf"\A(?:{_SPACE}++|{_STRING}|{_UNQUOTED_LITERAL}|[\[\]{{}}:,])*+\z"

# Reduce JSON to a skeleton, where "v" is a scalar or empty container and ";" separates members.
_SKELETON_REPLACEMENTS = (
    (_STRING, "s"),
    (_UNQUOTED_LITERAL, "v"),
    (_SPACE, ""),
    (r"\[\]|\{\}", "v"),
    (",s:", ";"),
    (r"\{s:", "<"),
    ("s", "v"),
)
_VALID_TOKEN_ORDER = r"\A[\[<]*+v[\]}]*+(?:[,;][\[<]*+v[\]}]*+)*+\z"
_UP_TO_NEXT_BRACKET = rf'\G(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]'


def _object_pattern(value: str) -> str:
    member = f"{_SPACE}*+{_STRING}{_SPACE}*+:{_SPACE}*+(?:{value}){_SPACE}*+"
    return rf"\{{{member}(?:,{member})*+\}}"


_SCALAR = f"{_STRING}|{_UNQUOTED_LITERAL}"
_SHALLOW_OBJECT = (
    r"\A" + _object_pattern(f"{_SCALAR}|{_object_pattern(_SCALAR)}") + r"\z"
)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, of any length and depth. Null gives null.

    Spark's JSON functions cannot validate this: they ignore trailing text, and either accept
    single quotes or reject duplicate keys. Shallow objects, the common case, need only one regex
    match. Other input is reduced to a skeleton, which must have a valid token order and balanced
    brackets. A separator is treated as closing and reopening its container.
    """

    def is_well_formed(skeleton: Column) -> Column:
        brackets = F.translate(skeleton, "<v", "{")
        for separator, pair in ((",", "]["), (";", "}{")):
            brackets = F.replace(brackets, F.lit(separator), F.lit(pair))
        return skeleton.rlike(_VALID_TOKEN_ORDER) & let(
            F.split(brackets, ""), _brackets_balanced
        )

    skeleton = text
    for pattern, replacement in _SKELETON_REPLACEMENTS:
        skeleton = F.regexp_replace(skeleton, pattern, replacement)
    return text.rlike(_SHALLOW_OBJECT) | (
        text.rlike(_TOKENS) & let(skeleton, is_well_formed)
    )


def event_property(properties: Column, name: str) -> Column:
    """Extract the top-level member ``name`` as text, or null if it is null, an array or object."""

    def scalar_to_string(value: Column) -> Column:
        return F.when(value.rlike(r"\A[-0-9tf]"), value).otherwise(
            _decode_string(value)
        )

    return let(_extract_member(properties, name), scalar_to_string)


def string_property(properties: Column, name: str) -> Column:
    """Extract the top-level member ``name`` if it is a string."""
    return let(_extract_member(properties, name), _decode_string)


def int_property(properties: Column, name: str) -> Column:
    """Extract the top-level member ``name`` if it is an unquoted integer that fits in an int."""
    return _extract_member(properties, name).try_cast("int")


def pack_properties(*columns: Column | str) -> Column:
    """Serialise the named columns, in order, as a compact JSON object, omitting nulls."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})


def _extract_member(properties: Column, name: str) -> Column:
    """Extract the raw JSON of the last top-level member ``name`` from a valid object.

    Avoids Spark's parser, which fails on objects with a deeply nested or very long member.
    """

    def char_pattern(char: str) -> str:
        code_units = char.encode("utf-16-be").hex(" ", 2).split()
        escaped = "".join(rf"\\u(?i:{unit})" for unit in code_units)
        return f"(?:{re.escape(json.dumps(char, ensure_ascii=False)[1:-1])}|{escaped})"

    colon = f"{_SPACE}*+:{_SPACE}*+"
    value = f"{_SCALAR}|{_object_pattern(_SCALAR)}"
    member = f'"{"".join(map(char_pattern, name))}"{colon}({value})|{_STRING}{colon}(?:{value})'
    shallow_json = F.when(properties.rlike(_SHALLOW_OBJECT), properties).when(
        is_json(properties), _nullify_nested_values(properties)
    )
    members_pattern = rf"\A{_SPACE}*+\{{(?:{_SPACE}*+(?:{member}){_SPACE}*+[,}}])*+"
    return F.regexp_extract(shallow_json, members_pattern, 1)


def _decode_string(value: Column) -> Column:
    """Decode a JSON string literal. Return null for any other value."""
    unescaped = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")
    decoded = F.when(value.contains("\\"), F.get(unescaped, 0)).otherwise(
        F.btrim(value, F.lit('"'))
    )
    return F.when(value.startswith('"'), decoded)


def _nullify_nested_values(text: Column) -> Column:
    """Replace each nested array or object in valid JSON with null."""

    def join_top_level(chunks: Column) -> Column:
        def replace_with_null(opening: Column) -> Column:
            return F.concat(F.btrim(chunks[opening["at"]], F.lit("[{")), F.lit("null"))

        brackets = F.transform(chunks, lambda chunk: F.substring(chunk, -1, 1))
        nested = F.filter(
            _bracket_depths(brackets, "[{"), lambda opening: opening["depth"] == 1
        )
        first = F.get(chunks, 0)
        last = F.get(chunks, F.size(chunks) - 1)
        return F.concat_ws("", first, F.transform(nested, replace_with_null), last)

    return let(
        F.regexp_extract_all(text, F.lit(_UP_TO_NEXT_BRACKET), 0), join_top_level
    )


def _brackets_balanced(brackets: Column) -> Column:
    """Check that opening and closing brackets match pairwise when sorted by depth and position."""

    def is_pair(opening: Column, closing: Column) -> Column:
        matches = (opening["depth"] == closing["depth"]) & (
            opening["square"] == closing["square"]
        )
        return (matches & (opening["at"] < closing["at"])).eqNullSafe(True)

    sorted_brackets = (
        F.sort_array(_bracket_depths(brackets, chars)) for chars in ("[{", "]}")
    )
    return ~F.array_contains(F.zip_with(*sorted_brackets, is_pair), False)


def _bracket_depths(brackets: Column, chars: str) -> Column:
    """Return the opening or closing brackets, each with its enclosing nesting ``depth``.

    A bracket's overall index and its index among the selected brackets give the number of opening
    and closing brackets before it, so no running count is needed.
    """

    def with_position(bracket: Column, index: Column) -> Column:
        entry = F.struct(index.alias("at"), (bracket == chars[0]).alias("square"))
        return F.when(bracket.isin(*chars), entry)

    def with_depth(entry: Column, filtered_index: Column) -> Column:
        balance = filtered_index - (entry["at"] - filtered_index)
        depth = balance if chars == "[{" else -balance - 1
        return F.struct(
            depth.alias("depth"), *(entry[n].alias(n) for n in ("at", "square"))
        )

    return F.transform(
        F.array_compact(F.transform(brackets, with_position)), with_depth
    )
