"""Payload checks that DuckDB cannot express: exact JSON formatting and catalog-dependent columns."""

import base64
import datetime as dt
import json
from decimal import Decimal

import pytest

from feedtally.plans.decoding.own_schemas import schema_envelope_decode
from feedtally.plans.decoding.payloads import count_column_changes, explode_after_images
from feedtally.plans.decoding.records import change_record_export, envelope_decode
from feedtally.plans.decoding.typed_tables import typed_table_rows
from feedtally.plans.replication.mirror import current_rows_merge
from feedtally.sources.tables import read_feed
from tests.builders import (
    catalog,
    dump_row,
    envelope,
    message,
    raw,
    topic_record,
    message_with_payload,
    wrap_with_schema,
)
from tests.compare import collect_column, query, collect_rows


def test_exploded_values_preserve_literals_and_are_not_truncated(feed_of):
    long_text = "é" * 200_000
    row = f'{{"a.\\u0062": 1.50, "Tags": [ 1E2, "x y", {{"z" : "\\u00e9"}} ], "note": "{long_text}"}}'
    assert collect_rows(
        explode_after_images(feed_of(message_with_payload(row))),
        "column_name",
        "value_kind",
        "value_text",
    ) == [
        ("Tags", "array", '[1E2,"x y",{"z":"\\u00e9"}]'),
        ("a.b", "number", "1.50"),
        ("note", "string", long_text),
    ]


def test_column_changes_ignore_formatting_but_detect_high_precision_differences(
    feed_of,
):
    before = '{"price": 1.0, "bin": {"x": 1, "y": 2}, "serial": 0.10000000000000000001, "note": "a", "gone": 1}'
    after = '{"price": 10e-1, "bin": {"y":2.0,"x":1}, "serial": 0.10000000000000000002, "note": null, "new": 1}'
    counts_df = count_column_changes(
        feed_of(message_with_payload(after, before, op="u"))
    )
    changes = collect_rows(counts_df, "column_name", "changed_count", "nulled_count")
    assert changes == [("bin", 0, 0), ("note", 1, 1), ("price", 0, 0), ("serial", 1, 0)]


def test_typed_table_has_catalog_columns_and_only_current_rows(spark, tables):
    feed = [
        message(
            "u",
            key="1",
            lsn=2,
            after={"unit.price": "BNI=", "due_on": 1, "unlisted": 0},
        ),
        message("c", key="1", lsn=1, after={"unit.price": "AA=="}),
        message("d", key="2", lsn=3),
        message("c", key="4", lsn=4, table="other", after={"about": "items"}),
    ]
    data_dir = tables(
        change_feed=feed,
        table_dump=[
            dump_row("2"),
            dump_row("3", '{"due_on": "soon", "token": "ab-12"}'),
        ],
        source_columns=catalog(
            "items", {"unit.price": "numeric", "due_on": "date", "token": "uuid"}
        ),
    )
    typed_df = typed_table_rows(spark, data_dir, table_name="items")
    assert typed_df.columns == ["db_name", "row_key", "unit.price", "due_on", "token"]
    assert collect_rows(typed_df) == [
        ("shop", "1", Decimal("12.34"), dt.date(1970, 1, 2), None),
        ("shop", "3", None, None, "ab-12"),
    ]


def test_typed_accounts_match_mirror(spark, sample_dir):
    mirrored = query(
        sample_dir,
        "FROM current_rows_merge WHERE schema_name = 'public' AND table_name = 'accounts'",
    )
    expected = [
        (
            row["db_name"],
            row["row_key"],
            *map(json.loads(row["data"]).get, ("id", "city")),
        )
        for row in mirrored
    ]
    assert (
        collect_rows(
            typed_table_rows(spark, sample_dir), "db_name", "row_key", "id", "city"
        )
        == sorted(expected)
        != []
    )


@pytest.mark.parametrize(("depth", "name"), [(17, "after"), (200, "aft\\u0065r")])
def test_jobs_preserve_numeric_precision_in_deeply_nested_rows(
    spark, tables, depth, name
):
    nested_array = (
        "[" * depth + "0.12345678901234567890123456789012345678901" + "]" * depth
    )
    row = f'{{"deep":{nested_array},"p":1.10,"q":0.12345678901234567890123}}'
    before = row.replace("1]", "2]").replace("3}", "4}").replace("1.10", "1.1")
    source = json.dumps(envelope(lsn=1)["source"])
    data_dir = tables(
        change_feed=[
            raw(
                f'{{"before":{before},"{name}":{row},"source":{source},"op":"u"}}',
                key="1",
            )
        ]
    )

    for job in (envelope_decode, current_rows_merge):
        assert collect_column(job(spark, data_dir), "data") == [row]
    (record,) = change_record_export(spark, data_dir).collect()
    assert row in record.record_json and record.data_members == 3
    feed_df = read_feed(spark, data_dir)
    assert collect_column(explode_after_images(feed_df), "value_text") == [
        "0.12345678901234567890123",
        "1.10",
        nested_array,
    ]
    assert collect_rows(
        count_column_changes(feed_df), "column_name", "changed_count"
    ) == [("deep", 1), ("p", 0), ("q", 1)]


def test_keyless_typed_table_contains_each_dumped_and_inserted_row_once(
    spark, sample_dir
):
    count_sql = """
        SELECT (SELECT count(DISTINCT dump_id) FROM table_dump WHERE table_name = 'page_hits')
            + (SELECT count(DISTINCT (db_name, lsn)) FROM feed_events
               WHERE schema_name = 'public' AND table_name = 'page_hits' AND op = 'c' AND lsn IS NOT NULL) AS n
    """
    assert [
        {"n": typed_table_rows(spark, sample_dir, table_name="page_hits").count()}
    ] == query(sample_dir, count_sql)


def test_decodes_message_using_embedded_schema(spark, tables, tmp_path):
    def decimal_field(name, scale, **kwargs):
        return {
            "field": name,
            "type": "bytes",
            "parameters": {"scale": str(scale)},
            **kwargs,
        }

    columns = [decimal_field("rate", 4), decimal_field("units", 0)]
    columns += [
        decimal_field("fee", 2, default="/w=="),
        decimal_field("bad", 2, default="AA=="),
    ]
    columns += [
        {"field": "seal", "type": "bytes"},
        {"field": 'a"b', "type": "array", "default": [1.5, "x y"]},
    ]
    row = {
        "units": "MDk=",
        "rate": "MDk=",
        "fee": None,
        "bad": "",
        "seal": "MDk=",
        "undeclared": 1,
    }
    insert = json.dumps(envelope(after=row))
    delete = json.dumps(envelope("d"))
    values = [
        wrap_with_schema(insert, columns),
        wrap_with_schema(delete, columns),
        insert,
        f'{{"schema":null,"payload":{insert}}}',
        "{",
    ]
    decoded_df = schema_envelope_decode(
        spark, tables(topic_records=list(map(topic_record, values))), str(tmp_path)
    )

    expected = {
        "rate": "1.2345",
        "units": "12345",
        "fee": "-0.01",
        "bad": None,
        "seal": "MDk=",
        'a"b': '[1.5,"x y"]',
    }
    assert dict(collect_rows(decoded_df, "column_name", "value_text")) == expected
    stored = (
        spark.read.parquet(str(tmp_path / "declared_records.parquet"))
        .orderBy("record_id")
        .collect()
    )
    assert (
        '"data":{"rate":1.2345,"units":12345,"fee":-0.01,"bad":null,"seal":"MDk=",'
        in stored[0].record_json
    )
    assert json.loads(stored[1].record_json) == {
        "database": "shop",
        "table": "items",
        "type": "delete",
        "data": {},
    }
    assert [row.reason for row in stored[2:]] == ["no_schema", "no_schema", "malformed"]
    assert [row.value for row in stored[2:]] == values[2:]


def declared_values(message_json):
    """Yield (name, type, value) for each column in the embedded schema of a read, insert or update event."""
    try:
        message = json.loads(message_json)
        (after_schema,) = (
            field for field in message["schema"]["fields"] if field["field"] == "after"
        )
        payload = message["payload"]
        source = message["payload"]["source"]
        is_valid = payload["op"] in ("r", "c", "u") and None not in (
            source["db"],
            source["table"],
            payload["after"],
        )
    except (ValueError, TypeError, KeyError):
        return
    for column in after_schema.get("fields", []) if is_valid else []:
        value = payload["after"].get(column["field"])
        value = column.get("default") if value is None else value
        if column["type"] == "bytes" and "scale" in column.get("parameters", {}):
            try:
                unscaled = base64.b64decode(value, validate=True)
                value = f"{Decimal(f'{int.from_bytes(unscaled, signed=True)}e-' + column['parameters']['scale']):f}"
            except (ValueError, TypeError):
                unscaled = None
            value = value if unscaled else None
        yield column["field"], column["type"], value


def test_sample_topic_decoding_matches_python_reference(spark, sample_dir):
    expected = {
        (record["record_id"], name, data_type): value
        for record in query(sample_dir, "FROM topic_records")
        for name, data_type, value in declared_values(record["value"])
    }
    decoded = collect_rows(
        schema_envelope_decode(spark, sample_dir).drop("db_name", "table_name")
    )
    assert [row[:3] for row in decoded] == sorted(expected) != []
    for *key, text in decoded:
        value = expected[tuple(key)]
        assert value == (
            text if value is None or isinstance(value, str) else json.loads(text)
        )
