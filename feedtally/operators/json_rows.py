"""Transformations that parse a JSON string column once, for reuse by all downstream expressions."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions import json_text
from feedtally.functions.columns import with_pushdown_barrier

# Options that lift the JSON parser's limits on nesting depth and value length.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Randomly generated per process so that it cannot collide with message content.
_END_SENTINEL = f"_{secrets.token_hex(8)}"
_FRAME_HEAD = '{"items":['
_FRAME_TAIL = f',{{"{_END_SENTINEL}":true}}]}}'


def parse_object(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Add ``parsed``, a struct with ``schema``, and ``is_object``: whether ``column`` is exactly one valid JSON object.

    Both are null for null input.

    ``from_json`` ignores anything after the first value, so the input is wrapped in an array whose second element
    must be an end sentinel. A field of the wrong type becomes null, but marks the record as corrupt just like a syntax
    error. Only corrupt records are reparsed, without the typed fields, to distinguish the two cases.
    """
    wrapped_json = F.concat(F.lit(_FRAME_HEAD), F.col(column), F.lit(_FRAME_TAIL))

    def parse(text: Column, item_schema: str) -> Column:
        return F.from_json(
            text,
            f"items array<struct<{item_schema}>>, flawed string",
            _STRICT_JSON_OPTIONS | UNLIMITED_JSON_OPTIONS,
        )

    items = F.col("_frame.items")
    value, sentinel = F.get(items, 0), F.get(items, 1)
    is_valid = (
        F.col("_frame.flawed").isNull()
        & (F.size(items) == 2)
        & value.isNotNull()
        & sentinel[_END_SENTINEL]
    )
    # The corrupt record column holds a copy of the input, so other rows need not retain theirs after parsing.
    untyped = F.to_json(
        parse(F.col("_frame.flawed"), f"{_END_SENTINEL} boolean"),
        {"ignoreNullFields": "true"},
    )
    is_well_formed = untyped.eqNullSafe(_FRAME_HEAD + "{}" + _FRAME_TAIL)
    is_object = F.when(is_valid, True).when(F.col("_frame").isNotNull(), is_well_formed)
    parsed = df.withColumn(
        "_frame",
        with_pushdown_barrier(
            parse(wrapped_json, f"{schema}, {_END_SENTINEL} boolean")
        ),
    )
    return parsed.select(
        *df.columns, value.alias("parsed"), is_object.alias("is_object")
    )


def with_member_map(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add ``output_col``, a map from the top-level keys of the valid JSON object ``text`` to their value tokens."""
    raw_members = F.map_from_arrays("_names", "_tokens")
    members = F.when(F.size("_names") == F.size("_tokens"), raw_members).otherwise(
        json_text.members(F.col("_text"))
    )
    return (
        df.withColumn("_text", text)
        .withColumns(
            {
                "_names": F.json_object_keys("_text"),
                "_tokens": json_text.extract_member_tokens(F.col("_text")),
            }
        )
        .withColumn(output_col, members)
        .drop("_text", "_names", "_tokens")
    )
