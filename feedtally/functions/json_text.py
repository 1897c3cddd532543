"""Extract JSON object members as *tokens*: the raw text of each value, exactly as the producer wrote it.

Spark's JSON functions re-serialize values, which turns ``1.10`` into ``1.1`` and reduces long decimals to double
precision. Payloads must pass through unchanged, so these expressions extract substrings instead. The input must
already be validated as JSON.

Extraction uses a single regex where possible. JSON nested too deeply for the regex falls back to a scan that tracks
bracket depth, which is slower but returns the same tokens.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtally.functions.columns import let

WHITESPACE = " \t\r\n"

_MAX_PATTERN_DEPTH = 16

# Groups use possessive quantifiers so that long values cannot overflow the stack. Character classes use greedy
# quantifiers, which the JVM runs as a plain loop.
_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_LITERAL_PATTERN = r"[-+.\w]+"
_NON_DELIMITER_PATTERN = r'[^"\[\]{}]*'


def _build_container_pattern(content: str) -> str:
    return rf"[\[{{]{content}[\]}}]"


def _build_content_pattern(depth: int) -> str:
    """Build a regex matching the contents of an array or object nested at most ``depth`` levels deep."""
    nested_pattern = (
        f"|{_build_container_pattern(_build_content_pattern(depth - 1))}"
        if depth > 1
        else ""
    )
    return f"{_NON_DELIMITER_PATTERN}(?:(?:{_STRING_PATTERN}{nested_pattern}){_NON_DELIMITER_PATTERN})*+"


_CONTENT_PATTERN = _build_content_pattern(_MAX_PATTERN_DEPTH)
_VALUE_PATTERN = f"(?>{_STRING_PATTERN}|{_LITERAL_PATTERN}|{_build_container_pattern(_CONTENT_PATTERN)})"


def extract_object_member(text: Column, key: str) -> Column:
    """Return the raw JSON object at the top-level ``key``, or ``{}`` if the value is missing or not an object."""
    regex_content = _extract_member_by_regex(
        text, key, rf"(?:null|\{{({_CONTENT_PATTERN})\}})"
    )
    scanned_content = F.regexp_extract(
        _extract_member_by_scan(text, key), r"(?s)\A\{(.*)\}\z", 1
    )
    return F.concat(
        F.lit("{"), F.coalesce(regex_content, scanned_content, F.lit("")), F.lit("}")
    )


def extract_member(text: Column, key: str) -> Column:
    """Return the token at the top-level ``key``, or null if the key is missing."""
    token = F.coalesce(
        _extract_member_by_regex(text, key, f"({_VALUE_PATTERN})"),
        _extract_member_by_scan(text, key),
    )
    return let(token, lambda value: F.when(value != "", value))


def _extract_member_by_regex(text: Column, key: str, value_pattern: str) -> Column:
    """Return the group captured by ``value_pattern``: empty if ``key`` is missing, null if the regex doesn't match."""
    key_pattern = _build_key_pattern(key)
    prefix = rf"(?:\s*(?!{key_pattern}){_STRING_PATTERN}\s*:\s*{_VALUE_PATTERN}\s*,?)*+"
    return F.get(
        F.regexp_extract_all(
            text,
            F.lit(rf"\A\s*\{{{prefix}\s*(?:\}}|{key_pattern}\s*:\s*{value_pattern})"),
            1,
        ),
        0,
    )


def _extract_member_by_scan(text: Column, key: str) -> Column:
    def find_value(tokens: Column) -> Column:
        def is_value_for_key(_: Column, index: Column) -> Column:
            return (index % 2 == 1) & F.get(tokens, index - 1).rlike(
                rf"\A{_build_key_pattern(key)}\z"
            )

        return F.get(F.filter(tokens, is_value_for_key), 0)

    return let(items(text), find_value)


def _build_key_pattern(key: str) -> str:
    return (
        '"'
        + "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key)
        + '"'
    )


def members(text: Column) -> Column:
    """Return a map from an object's top-level keys to their value tokens. Supports any nesting depth."""

    def build_map(tokens: Column) -> Column:
        keys = F.filter(tokens, lambda _, index: index % 2 == 0)
        return F.map_from_arrays(
            F.transform(keys, unquote),
            F.filter(tokens, lambda _, index: index % 2 == 1),
        )

    return let(items(text), build_map)


def items(text: Column) -> Column:
    """Return an array's elements, or an object's alternating keys and values, as tokens. Supports any nesting depth."""

    def scan_lexeme(state: Column, lexeme: Column) -> Column:
        depth = state["depth"]
        position = state["place"] + 1
        depth_delta = (
            F.when(lexeme.isin("{", "["), 1)
            .when(lexeme.isin("}", "]"), -1)
            .otherwise(0)
        )
        is_boundary = (2 * depth + depth_delta == 1) | (
            (depth == 1) & lexeme.isin(",", ":")
        )
        bounds = F.when(is_boundary, F.array_append(state["cuts"], position)).otherwise(
            state["cuts"]
        )
        return F.struct(
            (depth + depth_delta).alias("depth"),
            position.alias("place"),
            bounds.alias("cuts"),
        )

    def split_top_level(lexemes: Column) -> Column:
        def slice_tokens(bounds: Column) -> Column:
            def build_token(end: Column, i: Column) -> Column:
                return F.btrim(
                    F.array_join(
                        F.slice(lexemes, bounds[i] + 1, end - bounds[i] - 1), ""
                    ),
                    F.lit(WHITESPACE),
                )

            return F.transform(F.slice(bounds, 2, F.size(bounds)), build_token)

        initial_state = F.expr(
            "struct(0 depth, 0 place, cast(array() AS array<int>) cuts)"
        )
        return F.aggregate(
            lexemes,
            initial_state,
            scan_lexeme,
            lambda state: slice_tokens(state["cuts"]),
        )

    return F.array_remove(let(tokenize(text), split_top_level), "")


def tokenize(text: Column) -> Column:
    """Split JSON text into lexemes: strings, unquoted literals, punctuation and runs of whitespace."""
    return F.regexp_extract_all(
        text, F.lit(rf"{_STRING_PATTERN}|{_LITERAL_PATTERN}|\s+|."), 0
    )


def extract_member_tokens(text: Column) -> Column:
    """Return an object's top-level value tokens in order, stopping before the first that is nested too deeply."""
    return F.regexp_extract_all(
        text, F.lit(rf"\G[\s{{,]*{_STRING_PATTERN}\s*:\s*({_VALUE_PATTERN})"), 1
    )


def kind(token: Column) -> Column:
    """Return the JSON type: ``string``, ``object``, ``array``, ``null``, ``boolean`` or ``number``; null if missing."""
    return (
        F.when(token.startswith('"'), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token == "null", "null")
        .when(token.isin("true", "false"), "boolean")
        .when(token.isNotNull(), "number")
    )


def unquote(token: Column) -> Column:
    """Strip the quotes from a string token and unescape its contents."""
    unescaped = F.get(
        F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>"), 0
    )
    return F.when(token.contains("\\"), unescaped).otherwise(F.btrim(token, F.lit('"')))


def plain_text(token: Column) -> Column:
    """Convert a token to searchable text: unquote strings, minify arrays and objects, and map ``null`` to SQL null."""
    return (
        F.when(token.startswith('"'), unquote(token))
        .when(
            is_nested(token), F.regexp_replace(token, rf"({_STRING_PATTERN})|\s+", "$1")
        )
        .when(token != "null", token)
    )


def is_nested(token: Column) -> Column:
    return token.startswith("{") | token.startswith("[")
