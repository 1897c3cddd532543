"""Compare JSON tokens by value, ignoring differences in escaping, number formatting, whitespace and key order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtally.functions.columns import let
from feedtally.functions.json_text import WHITESPACE, is_nested, kind, tokenize, unquote


def json_equals(left: Column, right: Column) -> Column:
    """Return whether two tokens represent the same JSON value, or null if either is missing."""
    return (
        F.when(left == right, True)
        .when(kind(left) != kind(right), False)
        .when(left.startswith('"'), unquote(left) == unquote(right))
        .when(is_nested(left), canonicalize(left) == canonicalize(right))
        .when(left.try_cast("double") != right.try_cast("double"), False)
        .otherwise(_normalize_number(left) == _normalize_number(right))
    )


def canonicalize(token: Column) -> Column:
    """Return a canonical string that two tokens share if and only if they represent the same JSON value.

    A round trip through VARIANT sorts keys and normalizes string escapes. It would also round numbers, so they are
    converted to tagged strings first.
    """

    def tag_lexeme(lexeme: Column) -> Column:
        return (
            F.when(lexeme.startswith('"'), F.overlay(lexeme, F.lit('"s'), 1, 1))
            .when(
                lexeme.rlike(r"\A[-\d]"),
                F.concat(F.lit('"n'), _normalize_number(lexeme), F.lit('"')),
            )
            .otherwise(F.btrim(lexeme, F.lit(WHITESPACE)))
        )

    tagged_json = F.array_join(F.transform(tokenize(token), tag_lexeme), "")
    return let(
        tagged_json, lambda text: F.coalesce(F.to_json(F.try_parse_json(text)), text)
    )


def _normalize_number(token: Column) -> Column:
    """Normalize a number to its sign, significant digits and base-10 exponent. Leave other tokens unchanged."""
    digits = F.regexp_replace(token, r"[-.]|[eE].*", "")
    scale = F.length(F.regexp_extract(token, r"\.(\d+)", 1))
    exponent = F.coalesce(
        F.regexp_extract(token, r"[eE](.*)", 1).try_cast("decimal(37,0)"), F.lit(0)
    )
    power = exponent - scale + F.length(F.ltrim(digits, F.lit("0")))
    number = F.concat_ws(
        "~",
        token.startswith("-").cast("string"),
        F.btrim(digits, F.lit("0")),
        power.cast("string"),
    )
    return (
        F.when(digits.rlike("[1-9]"), number)
        .when(digits.startswith("0"), "0")
        .otherwise(token)
    )
