"""Encoding and decoding of typed values in JSON payloads."""

from __future__ import annotations

import re
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    TimestampNTZType,
    TimestampType,
)

from feedtally.functions import json_text, times
from feedtally.functions.columns import let

# The JSON type used to serialize each column catalog type.
JSON_KINDS = {
    "bigint": "number",
    "integer": "number",
    "double": "number",
    "date": "number",
    "timestamp": "number",
    "text": "string",
    "numeric": "string",
    "boolean": "boolean",
    "array": "array",
    "point": "object",
}

_PADDED_BASE64 = (
    r"\A(?=.)(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
)
_NUMERIC_TYPE_PATTERN = re.compile(r"numeric(?:\((\d+), *(\d+)\))?")
_HEX_DIGITS = "0123456789ABCDEF"

# The catalog type ``numeric`` is encoded with scale 2, while ``numeric(p,s)`` uses its declared scale.
DEFAULT_DECIMAL_TYPE = DecimalType(38, 2)


def parse_decimal_type(catalog_type: str) -> DecimalType | None:
    """Return the Spark type for a ``numeric`` catalog type, or ``None`` for any other type."""
    match = _NUMERIC_TYPE_PATTERN.fullmatch(catalog_type)
    return match and (
        DecimalType(int(match[1]), int(match[2])) if match[1] else DEFAULT_DECIMAL_TYPE
    )


def decode(token: Column, catalog_type: str) -> Column:
    """Decode a token as ``catalog_type``, returning null if it is malformed, out of range or of the wrong JSON type.

    Unknown types are decoded as strings.
    """
    if decimal_type := parse_decimal_type(catalog_type):
        return decode_decimal_string(token, F.lit(decimal_type.scale)).try_cast(
            decimal_type
        )
    return _DECODERS.get(catalog_type, json_text.plain_text)(token)


def encode(value: Column, data_type: DataType, catalog_type: str = "numeric") -> Column:
    """Encode a typed value so that ``to_json`` serializes it as a payload token.

    Decimals are rescaled to the scale used to decode ``catalog_type``. The job fails if the conversion is lossy.
    """
    if isinstance(data_type, DateType):
        return F.unix_date(value)
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value)
    if isinstance(data_type, TimestampNTZType):
        return times.epoch_micros(value)
    if isinstance(data_type, DecimalType):
        return _encode_decimal(
            value, data_type, parse_decimal_type(catalog_type) or DEFAULT_DECIMAL_TYPE
        )
    return value


def _null_unless_kind(token: Column, kind: str) -> Column:
    return F.when(json_text.kind(token) == kind, token)


def _decode_bigint(token: Column) -> Column:
    return token.try_cast("bigint")


def _decode_text(token: Column) -> Column:
    return F.when(token.startswith('"'), json_text.unquote(token))


def _decode_date(token: Column) -> Column:
    """Decode a date from days since the Unix epoch."""
    days = token.try_cast("int")
    return F.date_from_unix_date(
        F.when(days.between(times.FIRST_DAY, times.LAST_DAY), days)
    )


def _decode_timestamp(token: Column) -> Column:
    """Decode a timestamp from microseconds since the Unix epoch."""
    micros = _decode_bigint(token)
    return times.from_epoch_micros(
        F.when(micros.between(times.FIRST_MICROS, times.LAST_MICROS), micros)
    )


def decode_decimal_string(token: Column, scale: Column) -> Column:
    """Decode a base64-encoded unscaled integer (big-endian two's complement) into a decimal string.

    The result has arbitrary precision and exactly ``scale`` decimal places. Returns null if the token is malformed.
    """

    def base64_to_hex(text: Column) -> Column:
        return F.hex(F.unbase64(F.when(text.rlike(_PADDED_BASE64), text)))

    def insert_decimal_point(digits: Column) -> Column:
        padded = F.lpad(digits, F.greatest(F.length(digits), scale + 1), "0")
        return F.when(
            scale > 0, F.overlay(padded, F.lit("."), F.length(padded) - scale + 1, 0)
        ).otherwise(padded)

    def decode_twos_complement(hex_str: Column) -> Column:
        is_negative = hex_str >= "8"
        magnitude = F.ltrim(
            F.when(is_negative, _ones_complement(hex_str)).otherwise(hex_str),
            F.lit("0"),
        )
        unscaled = let(
            magnitude,
            lambda hex_digits: _hex_to_decimal_string(
                hex_digits, is_negative.cast("bigint")
            ),
        )
        return F.concat(
            F.when(is_negative, "-").otherwise(""), let(unscaled, insert_decimal_point)
        )

    return let(let(_decode_text(token), base64_to_hex), decode_twos_complement)


def _hex_to_decimal_string(hex_str: Column, addend: Column) -> Column:
    """Return the value of ``hex_str`` plus ``addend`` as a decimal string.

    Values too large for ``conv`` use long multiplication, seven hex digits at a time, with base-10^9 limbs.
    """

    def accumulate_chunk(limbs: Column, chunk: Column) -> Column:
        def multiply_with_carry(acc: Column, limb: Column) -> Column:
            value = limb * 16**7 + F.element_at(acc, -1)
            lower_limbs = F.slice(acc, 1, F.size(acc) - 1)
            return F.concat(
                lower_limbs,
                F.array(value % 10**9, F.call_function("div", value, F.lit(10**9))),
            )

        return F.aggregate(limbs, F.array(chunk), multiply_with_carry)

    def parse_hex(digits: Column) -> Column:
        return F.conv(F.concat(F.lit("0"), digits), 16, 10).cast("bigint")

    num_chunks = F.ceil(F.length(hex_str) / 7).cast("int")
    chunks = F.regexp_extract_all(
        F.lpad(hex_str, 7 * num_chunks, "0"), F.lit(".{7}"), 0
    )
    values = F.transform(
        chunks,
        lambda chunk, i: parse_hex(chunk)
        + F.when(i == num_chunks - 1, addend).otherwise(0),
    )
    limbs = F.reverse(
        F.aggregate(values, F.array().cast("array<bigint>"), accumulate_chunk)
    )
    padded = F.transform(limbs, lambda limb: F.lpad(limb.cast("string"), 9, "0"))
    decimal_str = F.ltrim(F.array_join(padded, ""), F.lit("0"))
    return F.when(
        F.length(hex_str) < 16, (parse_hex(hex_str) + addend).cast("string")
    ).otherwise(decimal_str)


def _ones_complement(hex_str: Column) -> Column:
    return F.translate(hex_str, _HEX_DIGITS, _HEX_DIGITS[::-1])


def _encode_decimal(
    value: Column, source_type: DecimalType, target_type: DecimalType
) -> Column:
    """Base64-encode the unscaled value as a two's-complement integer, using the fewest bytes that preserve its sign."""
    rescaled = value.try_cast(target_type)
    is_negative = value < 0
    word_base = F.lit(Decimal(2**64))
    error_msg = F.concat(
        F.lit(f"cannot encode as {target_type.simpleString()} without loss: "),
        value.cast("string"),
    )
    validated = F.when(
        rescaled.try_cast(source_type).eqNullSafe(value), rescaled
    ).otherwise(F.raise_error(error_msg))
    number_format = (
        "S"
        + "0" * (target_type.precision - target_type.scale)
        + "."
        + "0" * target_type.scale
    )
    digits = F.regexp_replace(
        F.to_char(validated, F.lit(number_format.rstrip("."))), r"\D", ""
    ).cast("decimal(38,0)")

    def to_signed_hex(magnitude: Column) -> Column:
        words = F.hex(F.call_function("div", magnitude, word_base)), F.conv(
            (magnitude % word_base).cast("string"), 10, 16
        )
        hex_str = F.concat(*(F.lpad(word, 16, "0") for word in words))
        return F.when(is_negative, _ones_complement(hex_str)).otherwise(hex_str)

    sign_bytes = r"\A(?:(?:00)+(?=[0-7])|(?:FF)+(?=[89A-F]))"
    return F.base64(
        F.unhex(
            F.regexp_replace(
                let(digits - is_negative.cast("int"), to_signed_hex), sign_bytes, ""
            )
        )
    )


# Decoders by column catalog type. Arrays and points remain JSON strings.
_DECODERS: dict[str, Callable[[Column], Column]] = {
    "bigint": _decode_bigint,
    "integer": lambda token: token.try_cast("int"),
    "double": lambda token: token.try_cast("double"),
    "date": _decode_date,
    "timestamp": _decode_timestamp,
    "text": _decode_text,
    "boolean": lambda token: _null_unless_kind(token, "boolean").cast("boolean"),
    "array": lambda token: _null_unless_kind(token, "array"),
    "point": lambda token: _null_unless_kind(token, "object"),
}
