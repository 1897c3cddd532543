import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtally.functions import json_text
from feedtally.functions.json_equality import json_equals
from feedtally.operators.json_rows import with_member_map
from tests.builders import make_df
from tests.compare import evaluate_expression

TEXTS = st.text(st.sampled_from('a{}[]",:\\ \n é🙂'), max_size=6)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(TEXTS, children),
    max_leaves=5,
)
OBJECTS = st.lists(
    st.dictionaries(TEXTS | st.just("after"), VALUES, max_size=4),
    min_size=15,
    max_size=15,
)


def after(text):
    return json_text.extract_object_member(text, "after")


def collect_members(spark, texts):
    df = make_df(spark, [(text,) for text in texts], "text")
    return [
        row.members for row in with_member_map(df, "members", F.col("text")).collect()
    ]


def rebuild_objects(member_maps):
    return [
        {name: json.loads(token) for name, token in members.items()}
        for members in member_maps
    ]


@given(objects=OBJECTS, indent=st.sampled_from([None, 1]), ensure_ascii=st.booleans())
def test_arbitrary_objects_round_trip(spark, objects, indent, ensure_ascii):
    texts = [
        json.dumps(value, indent=indent, ensure_ascii=ensure_ascii) for value in objects
    ]
    assert (
        evaluate_expression(
            spark,
            after,
            [f'{{"before": {text}, "after" :\n{text},"op":"u"}}' for text in texts],
        )
        == texts
    )
    assert rebuild_objects(collect_members(spark, texts)) == objects
    assert evaluate_expression(spark, json_text.members, texts) == collect_members(
        spark, texts
    )


def test_missing_or_null_member_returns_empty_object(spark):
    texts = [
        "{}",
        '{"after":null}',
        '{"before":{"after":{"id":1}}}',
        '{"After":{"id":1}}',
        '{"x":"\\"after\\":{1}"}',
    ]
    assert evaluate_expression(spark, after, texts) == ["{}"] * len(texts)


def test_preserves_numeric_literals(spark):
    tokens = {
        "a": "1.10",
        "b": "1E+3",
        "c": "-0",
        "d": "0.1234567890123456789012345678901234567890123",
    }
    text = "{" + ",".join(f'"{name}":{token}' for name, token in tokens.items()) + "}"
    assert collect_members(spark, [text]) == [tokens]


def test_long_and_deeply_nested_values_are_not_truncated(spark):
    nested_array = json.loads("[" * 48 + "]" * 48)
    rows = [
        {"long": 'x"\n' * 100_000, "many": list(range(50_000))},
        {"first": 1, "deep": nested_array, "last": "z"},
    ]
    texts = evaluate_expression(
        spark, after, [json.dumps({"before": row, "after": row}) for row in rows]
    )
    assert rebuild_objects(collect_members(spark, texts)) == rows


@pytest.mark.parametrize("depth", [1, 17, 200, 3_000])
def test_preserves_numeric_literals_with_deep_nesting_and_escaped_keys(spark, depth):
    tokens = {
        "p": "1.10",
        "deep": '{"a": [' * depth + '2.50, "]}\\""' + "]}" * depth,
        "q": "0.12345678901234567890123",
    }
    row = (
        "{ " + " , ".join(f'"{name}" : {token}' for name, token in tokens.items()) + "}"
    )
    texts = [
        f'{{"before":{row},"{name}":{row}}}'
        for name in ("after", "aft\\u0065r", "\\u0061fte\\u0072")
    ]
    texts += [f'{{"before":{row}}}', f'{{"x":{row},"after":null}}']
    assert evaluate_expression(spark, after, texts) == [row] * 3 + ["{}"] * 2
    assert collect_members(spark, [row]) == [tokens]


def test_extracts_members_and_array_items_as_raw_tokens(spark):
    texts = ['{"x":1,"p": 1.50 }', '{"p":null}', '{"x":{"p":1}}', "{}"]
    assert evaluate_expression(
        spark, lambda text: json_text.extract_member(text, "p"), texts
    ) == ["1.50", "null", None, None]
    arrays = ['[1.0, "a,b" ,[2, {"c":3}]]', "[ ]"]
    assert evaluate_expression(spark, json_text.items, arrays) == [
        ["1.0", '"a,b"', '[2, {"c":3}]'],
        [],
    ]


def test_kind_and_plain_text(spark):
    cases = {
        '" a\\"b\\u00e9 "': ("string", ' a"bé '),
        '""': ("string", ""),
        '"null"': ("string", "null"),
        "null": ("null", None),
        "false": ("boolean", "false"),
        "1.50": ("number", "1.50"),
        '[ 1 , "a b" ]': ("array", '[1,"a b"]'),
        '{"b" : 1,\n"a": {}}': ("object", '{"b":1,"a":{}}'),
    }
    actual = evaluate_expression(
        spark,
        lambda token: F.array(json_text.kind(token), json_text.plain_text(token)),
        list(cases),
    )
    assert list(map(tuple, actual)) == list(cases.values())


def test_json_equals_compares_values_semantically(spark):
    equal_pairs = [
        ["1", "1.0"],
        ["100", "1e2"],
        ["0", "-0.0"],
        ["0.012e+3", "12"],
        ['["\\u00e9", 1e400]', '["é",10E399]'],
        ['"é"', '"\\u00e9"'],
        ['{"a":1,"b":[2.50]}', '{ "b":[2.5], "a":1e0 }'],
    ]
    unequal_pairs = [
        ["1", '"1"'],
        ["1", "10"],
        ["1", "-1"],
        ["null", '"null"'],
        ["true", "false"],
        ["[1,2]", "[2,1]"],
        ['["1.0"]', '["1"]'],
        ['{"a":null}', "{}"],
        ["1e400", "1e401"],
        ["[1]", '["1"]'],
        [f"[0.{'1' * 50}]", f"[0.{'1' * 49}2]"],
        ["9007199254740993", "9007199254740992"],
    ]
    actual = evaluate_expression(
        spark, lambda pair: json_equals(pair[0], pair[1]), equal_pairs + unequal_pairs
    )
    assert actual == [True] * len(equal_pairs) + [False] * len(unequal_pairs)
