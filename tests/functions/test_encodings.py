import base64
import datetime as dt
import json
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from feedtally.functions.encodings import decode_decimal_string, decode, encode
from tests.compare import evaluate_expression

MAX_VALUE = 10**12 - 1


def in_base64(hundredths, padding=0):
    num_bytes = (hundredths if hundredths >= 0 else ~hundredths).bit_length() // 8 + 1
    return base64.b64encode(
        hundredths.to_bytes(num_bytes + padding, signed=True)
    ).decode()


def make_decoder(data_type):
    return lambda token: decode(token, data_type)


def make_encoder(data_type, declared_type="numeric"):
    return lambda text: encode(text.cast(data_type), data_type, declared_type)


@given(
    st.lists(st.integers(-MAX_VALUE, MAX_VALUE), min_size=50, max_size=50),
    st.integers(0, 12),
)
@example(
    [0, 1, -1, 127, 128, -128, -129, 240, 255, 256, -256, 4_095, MAX_VALUE, -MAX_VALUE],
    0,
)
def test_decimals_round_trip(spark, unscaled_values, padding):
    amounts = [Decimal(unscaled) / 100 for unscaled in unscaled_values]
    assert (
        evaluate_expression(
            spark,
            make_decoder("numeric"),
            [json.dumps(in_base64(n, padding)) for n in unscaled_values],
        )
        == amounts
    )
    assert evaluate_expression(
        spark, make_encoder(DecimalType(12, 2)), list(map(str, amounts))
    ) == list(map(in_base64, unscaled_values))


@pytest.mark.parametrize("scale", [0, 2, 4, 18, 38])
def test_max_precision_decimals_round_trip_at_any_scale(spark, scale):
    unscaled_values = [
        sign * n
        for n in (0, 7, 12_345, 2**59, 2**63, 2**64, 2**64 - 1, 3**70, 10**38 - 1)
        for sign in (1, -1)
    ]
    amounts = [Decimal(f"{unscaled}e-{scale}") for unscaled in unscaled_values]
    declared_type = f"numeric(38,{scale})"
    encoded = evaluate_expression(
        spark,
        make_encoder(DecimalType(38, scale), declared_type),
        [*(f"{amount:f}" for amount in amounts), None],
    )
    assert encoded == [*map(in_base64, unscaled_values), None]
    assert evaluate_expression(
        spark, make_decoder(declared_type), list(map(json.dumps, encoded))
    ) == [*amounts, None]


def test_encode_defaults_to_scale_two_and_fails_on_precision_loss(spark):
    assert evaluate_expression(spark, make_encoder(DecimalType(10, 0)), ["7"]) == [
        in_base64(700)
    ]
    assert evaluate_expression(spark, make_encoder(DecimalType(10, 4)), ["1.2300"]) == [
        in_base64(123)
    ]
    with pytest.raises(PySparkException, match="without loss: 1.2345"):
        evaluate_expression(spark, make_encoder(DecimalType(10, 4)), ["1.2345"])


def test_decode_decimal_string_supports_arbitrary_precision(spark):
    unscaled_values = [
        sign * n for n in (1, 10**9, 16**15, 16**21, 10**36, 7**150) for sign in (1, -1)
    ]
    tokens = [json.dumps(in_base64(unscaled, 2)) for unscaled in unscaled_values]
    decoded = evaluate_expression(
        spark, lambda token: decode_decimal_string(token, F.lit(3)), tokens
    )
    assert decoded == [f"{Decimal(f'{unscaled}e-3'):f}" for unscaled in unscaled_values]


@pytest.mark.parametrize(
    ("data_type", "token", "value", "unusable"),
    [
        ("bigint", "-7", -7, ['"7"', "7.0", "7e0", str(2**63), "true"]),
        ("integer", "7", 7, [str(2**31)]),
        ("double", "1e-2", 0.01, ['"NaN"', "[1]"]),
        ("text", '" a\\n"', " a\n", ["1", "[]"]),
        ("boolean", "false", False, ["0", '"true"']),
        ("date", "-1", dt.date(1969, 12, 31), ['"2024-01-01"', "3000000", str(2**40)]),
        ("timestamp", "1", dt.datetime(1970, 1, 1, microsecond=1), ["1.5", str(2**62)]),
        (
            "numeric(12,2)",
            '"BNI="',
            Decimal("12.34"),
            [json.dumps(in_base64(MAX_VALUE + 1))],
        ),
        (
            "numeric",
            json.dumps(in_base64(MAX_VALUE + 1)),
            Decimal(10**10),
            ['""', '"BNI"', '"B NI="', "12"],
        ),
        ("array", "[1]", "[1]", ["{}"]),
        ("point", '{"x":1}', '{"x":1}', ["[]"]),
    ],
)
def test_invalid_tokens_decode_to_null(spark, data_type, token, value, unusable):
    tokens = [token, "null", None, *unusable]
    assert evaluate_expression(spark, make_decoder(data_type), tokens) == [value] + [
        None
    ] * (len(tokens) - 1)
