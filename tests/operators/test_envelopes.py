import json
from random import Random

import pytest

from feedtally.operators import envelopes
from feedtally.operators.records import (
    LOG_DETAIL_COLUMNS,
    validate_records,
    record_json,
)
from feedtally.sources.tables import read_table
from tests.builders import (
    START,
    envelope,
    message,
    raw,
    message_with_payload,
    wrap_with_schema,
)
from tests.compare import collect_column, collect_rows

VALID_ENVELOPE = json.dumps(envelope("c", after={"id": 1}, lsn=5))

# The corrupted envelopes are synthetic test data.
REJECTED = {
    "tombstone": [None],
    "malformed": [
        *(
            "",
            " ",
            "null",
            "17",
            "[]",
            '"c"',
            "link reset",
            "{'op':'c'}",
            '{"a":NaN}',
            '{"a":1,}',
            '{"a":01}',
        ),
        *(VALID_ENVELOPE[:length] for length in range(1, len(VALID_ENVELOPE), 7)),
        *(
            VALID_ENVELOPE + suffix
            for suffix in (
                "}",
                "]",
                ",",
                " x",
                VALID_ENVELOPE,
                "," + VALID_ENVELOPE,
                ',"op":"c"',
            )
        ),
        f"[{VALID_ENVELOPE}]",
        VALID_ENVELOPE + ',{"_end_of_text":true}]} garbage',
        VALID_ENVELOPE + ",{}]}",
        VALID_ENVELOPE.replace("5", "5x"),
        VALID_ENVELOPE.replace('"id"', '"i\nd"'),
        VALID_ENVELOPE.replace('"id"', '"\\x"'),
        VALID_ENVELOPE.replace('"public",', '"public"'),
    ],
    "no_source": [
        "{}",
        '{"op":"c","source":null}',
        json.dumps(envelope(db=None)),
        json.dumps(envelope("m", table=None)),
        json.dumps({"after": envelope()}),
        VALID_ENVELOPE.replace("source", "Source"),
        wrap_with_schema(VALID_ENVELOPE),
    ],
    "bad_op": [
        json.dumps(envelope(op, after={"op": "c"}))
        for op in (None, "", "C", "c ", "create", "cu")
    ],
}


@pytest.mark.parametrize("details", [(), LOG_DETAIL_COLUMNS])
def test_invalid_messages_get_first_applicable_rejection_reason(feed_of, details):
    expected = {text: reason for reason, texts in REJECTED.items() for text in texts}
    expected |= dict.fromkeys(
        [f" {VALID_ENVELOPE}\r\n", VALID_ENVELOPE[:-1] + ',"_end_of_text":1}']
    )
    parsed_df = envelopes.parse_envelopes(feed_of(*map(raw, expected)), details)
    assert dict(collect_rows(parsed_df, "envelope", "reason")) == expected


def test_malformed_detection_matches_strict_parser_on_fuzzed_envelopes(feed_of):
    rng = Random(5)
    tokens = [*"{}[]\",:\\ \n0-.e'", "", "null", '"x"', "{}", "\\u0041", "\ufeff"]

    def mutate(text):
        index = rng.randrange(len(text) + 1)
        return text[:index] + rng.choice(tokens) + text[index + rng.randrange(3) :]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    texts = {
        mutate(mutate(VALID_ENVELOPE) if i % 2 else VALID_ENVELOPE)
        for i in range(5_000)
    }
    parsed_df = envelopes.parse_envelopes(feed_of(*map(raw, texts)), LOG_DETAIL_COLUMNS)
    malformed = {
        text
        for text, reason in collect_rows(parsed_df, "envelope", "reason")
        if reason == "malformed"
    }
    assert malformed == {text for text in texts if not is_json_object(text)}


def test_log_details_with_wrong_type_become_null_without_affecting_other_fields(
    feed_of,
):
    invalid_values = [None, "12", "", 1.5, True, [1], {"a": 1}, 2**63]
    feed_df = feed_of(
        *(message(ts_ms=value, lsn=value, txId=-4) for value in invalid_values)
    )
    events_df = envelopes.get_change_events(feed_df, optional=LOG_DETAIL_COLUMNS)
    assert collect_rows(events_df, "op", "db_name", *LOG_DETAIL_COLUMNS) == [
        ("c", "shop", None, -4, None)
    ] * len(invalid_values)
    assert envelopes.get_change_events(feed_df, having=["lsn"]).isEmpty()


def test_commit_times_must_be_positive_and_within_timestamp_range(feed_of):
    feed_df = feed_of(*(message(ts_ms=value) for value in (-1, 0, 1, 10**15, 2**62)))
    events_df = envelopes.get_change_events(
        feed_df, optional=["commit_ms", "commit_us"]
    )
    expected = [(None, None), (None, None), (1, 1_000), (10**15, 10**18), (2**62, None)]
    assert collect_rows(events_df, "commit_ms", "commit_us") == expected


def test_unwrap_extracts_top_level_payload_from_valid_json_only(feed_of):
    with_payload_column = json.dumps(envelope(after={"payload": {"op": "d"}}))
    unchanged = [
        VALID_ENVELOPE,
        with_payload_column,
        wrap_with_schema(VALID_ENVELOPE)[:-1],
        wrap_with_schema(VALID_ENVELOPE) + "x",
        None,
    ]
    expected = {
        wrap_with_schema(with_payload_column): with_payload_column,
        wrap_with_schema("null"): None,
        f'{{"p\\u0061yload": {VALID_ENVELOPE}}}': VALID_ENVELOPE,
    }
    expected |= dict(zip(unchanged, unchanged))
    feed_df = feed_of(
        *(raw(text, key=wrap_with_schema('{"id":1}')) for text in expected)
    )
    unwrapped_df = envelopes.unwrap_payloads(feed_df).orderBy("message_id")
    assert [row.envelope for row in unwrapped_df.collect()] == list(expected.values())
    assert unwrapped_df.first().row_key == '{"id":1}'


def test_op_substring_filter_keeps_escaped_codes_and_excludes_false_positives(feed_of):
    escaped_message = raw(VALID_ENVELOPE.replace('"op": "c"', '"op": "\\u0063"'))
    feed_df = feed_of(escaped_message, message("u", after={"op": "c"}), message("d"))
    assert collect_column(envelopes.get_change_events(feed_df, "c"), "message_id") == [
        escaped_message["message_id"]
    ]


def test_only_table_events_require_schema_name(feed_of):
    feed_df = feed_of(message(schema=None), message(schema="audit"), message())
    assert collect_column(envelopes.get_change_events(feed_df), "schema_name") == [
        None,
        "audit",
        "public",
    ]
    assert collect_column(envelopes.get_table_events(feed_df), "schema_name") == [
        "audit",
        "public",
    ]
    assert collect_column(envelopes.get_captured_inserts(feed_df), "schema_name") == [
        "public"
    ]


def test_change_records_contain_database_table_operation_name_and_data(feed_of):
    row = {"id": 1, "note": None}
    feed_df = feed_of(
        *(
            message(
                op, before={"id": 0}, after=row if op in "rcu" else None, table='a"}'
            )
            for op in "rcudt"
        )
    )
    records = (
        envelopes.get_change_events(feed_df)
        .orderBy("message_id")
        .select(record_json())
        .collect()
    )
    assert [json.loads(text) for (text,) in records] == [
        {"database": "shop", "table": 'a"}', "type": op_name, "data": data}
        for op_name, data in [
            ("read", row),
            ("insert", row),
            ("update", row),
            ("delete", {}),
            ("truncate", {}),
        ]
    ]


def test_payloads_pass_through_unchanged(feed_of):
    oversized_fields = f'"deep":{"[" * 2_000}{"]" * 2_000},"long":{"7" * 2_000}'
    payload = (
        '{"price": 12345678901234567890.10, "source":{"db":"other"},"op":"d",'
        + oversized_fields
        + "}"
    )
    events_df = envelopes.get_change_events(feed_of(message_with_payload(payload)))
    assert collect_rows(events_df.select("op", "db_name", envelopes.image())) == [
        ("c", "shop", payload)
    ]


def test_record_validation_requires_only_top_level_type(spark, tables):
    expected = {
        '{"type":"insert"}': None,
        '{"type":"INSERT","database":{"a":1}}': None,
        '{"data":{"type":"insert"}}': "no_type",
        '{"type":"insert"': "malformed",
        None: "malformed",
    }
    data_dir = tables(
        change_records=[
            {"record_id": 1, "arrived_at": START, "record_json": text}
            for text in expected
        ]
    )
    validated_df = validate_records(read_table(spark, data_dir, "change_records"))
    assert dict(collect_rows(validated_df, "record_json", "reason")) == expected
