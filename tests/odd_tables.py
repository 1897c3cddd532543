"""Generate small edge-case tables with ties, duplicates, nulls, malformed text and key skew.

One hot key receives a third of all messages. All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from random import Random
from typing import Any

from tests.builders import (
    DAY,
    HOUR,
    capture_job,
    catalog,
    dump_row,
    envelope,
    millis,
    timestamp_at,
    raw,
    count_row,
    topic_record,
    wrap_with_schema,
)

# The feed spans New York's daylight saving time transition on 2024-03-10 and continues for several weeks.
FEED_START = 8 * DAY + 20 * HOUR

DATABASES = ["shop", "shop", "Shop", "büro/nord"]
SCHEMAS = ["public"] * 6 + ["audit", "", None]
TABLES = ["items", "items", "invoices", "Items", "公告", "a.b"]
KEYS = [f'{{"id":{row_id}}}' for row_id in range(7)]

# Inter-arrival times in seconds, chosen at and around the session gaps, window lengths and alert thresholds.
STEPS = [0, 0, 0, 0.000001, 0.001, 0.25, 1, 1, 2, 4.999999, 5, 5.000001, 10, 60, 600]
PAUSES = [HOUR, 2 * HOUR, 6 * HOUR, 6 * HOUR + 0.000001, DAY, 2 * DAY]

VALUES = [
    None,
    True,
    False,
    0,
    -7,
    1.5,
    2**40,
    "",
    " x ",
    'q"\\',
    "标",
    [],
    [1, None],
    {"x": 1, "y": [{}]},
    "c",
]
AMOUNTS = [
    "BNI=",
    "/w==",
    "AA==",
    "",
    "BNI",
    "not base64",
    "f/////////8=",
    "AAAAAAAAAAAAAAAE0g==",
    12,
    None,
]
INVALID_ENVELOPES = [
    None,
    None,
    "",
    " ",
    "null",
    "[]",
    "17",
    '"c"',
    "{}",
    '{"ts_ms":1}',
    "link reset",
    '{"source":null}',
]


def generate_edge_case_tables(
    seed: int, message_count: int = 900
) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        "change_feed": _generate_feed(rng, message_count),
        "change_records": _generate_records(rng),
        "parcel_changes": _generate_parcel_changes(rng),
        "table_dump": _generate_dump(rng),
        "count_history": _generate_history(rng),
        "capture_jobs": _generate_jobs(),
        "source_columns": _generate_catalog(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {
        "topic_records": _generate_topic_records(rng, tables["change_feed"])
    }


def _sample_with_edge_cases(rng: Random, typical_value: Any, *edge_cases: Any) -> Any:
    return typical_value if rng.random() < 0.88 else rng.choice(edge_cases)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_feed(rng: Random, message_count: int) -> list[dict]:
    rows: list[dict] = []
    arrival_seconds = FEED_START
    while len(rows) < message_count:
        arrival_seconds += rng.choice(PAUSES if rng.random() < 0.04 else STEPS)
        lsn, job_id, draw = len(rows) // 3, rng.randint(1, 6), rng.random()
        source = {
            "db": rng.choice(DATABASES),
            "schema": rng.choice(SCHEMAS),
            "table": rng.choice(TABLES),
        }
        hot_source = {"db": "shop", "schema": "public", "table": "items"}

        def append_message(
            op: str, key: str | None, source: dict, delay: float = 0
        ) -> None:
            rows.append(
                raw(
                    _generate_envelope_text(rng, op, arrival_seconds, lsn, source),
                    arrival_seconds + delay,
                    key,
                    job_id,
                )
            )

        if draw < 0.42:
            append_message(rng.choice("rccuud"), KEYS[0], hot_source)
        elif draw < 0.48:
            rows.append(
                raw(rng.choice(INVALID_ENVELOPES), arrival_seconds, job_id=job_id)
            )
        elif draw < 0.56 and rows:
            original = rng.choice(rows)
            rows.append(
                raw(original["envelope"], arrival_seconds, original["row_key"], job_id)
            )
        elif draw < 0.62:
            append_message("d", rng.choice(KEYS[1:4]), hot_source)
            append_message("c", rng.choice(KEYS[1:4]), hot_source)
        elif draw < 0.64:
            op = rng.choice("rcc")
            for i in range(13):
                append_message(op, rng.choice(KEYS), source, i * rng.choice([0.5, 1]))
        else:
            append_message(rng.choice("rrcccuudt"), rng.choice([*KEYS, None]), source)
    for row, i in zip(rows, rng.sample(range(-100, 10 * message_count), len(rows))):
        row["message_id"] = i
    return rows


def _generate_envelope_text(
    rng: Random, op: str, arrival_seconds: float, lsn: int, source: dict
) -> str:
    commit_ms = millis(
        arrival_seconds - rng.choice([0, 0, 1, -3, 10, 600, 660, HOUR, 2 * DAY])
    )
    content = envelope(
        _sample_with_edge_cases(rng, op, op, op, op, "C", "c ", "m", "", None),
        before=_generate_row(rng) if op in "ud" else None,
        after=(
            _sample_with_edge_cases(rng, _generate_row(rng), None, {})
            if op in "rcu"
            else None
        ),
        ts_ms=_sample_with_edge_cases(
            rng,
            commit_ms,
            None,
            0,
            -5,
            str(commit_ms),
            commit_ms + 0.5,
            {"ms": 1},
            True,
        ),
        txId=_sample_with_edge_cases(rng, lsn // 2, None, "7", 1.5, -3),
        lsn=_sample_with_edge_cases(rng, lsn, lsn - 9, None, "12", [1], 2**70),
        snapshot=(
            _sample_with_edge_cases(rng, "true", "last", None) if op == "r" else "false"
        ),
        **{
            name: _sample_with_edge_cases(rng, value, *[value] * 5, None)
            for name, value in source.items()
        },
    )
    shuffled_fields = dict(rng.sample(list(content.items()), len(content)))
    text = json.dumps(
        shuffled_fields,
        ensure_ascii=rng.random() < 0.3,
        indent=_sample_with_edge_cases(rng, None, 1),
    )
    escaped = text.replace('"op": "c"', '"\\u006fp": "\\u0063"').replace(
        '"after"', '"aft\\u0065r"'
    )
    malformed = [
        text[:-1],
        text[: len(text) // 2],
        text + "}",
        text + text,
        f"[{text}]",
    ]
    return _sample_with_edge_cases(
        rng, text, *malformed, f" {text}\n", escaped, escaped, text.replace("/", "\\/")
    )


def _generate_row(rng: Random) -> dict:
    row = {
        "id": _sample_with_edge_cases(rng, rng.randint(0, 2), "1", 1.5, 2**63, None),
        "status": _sample_with_edge_cases(rng, rng.choice(["open", "paid"]), *VALUES),
        "amount": rng.choice(AMOUNTS),
        "due_on": _sample_with_edge_cases(rng, 19_800, -1, "19800", 2**40, 3_000_000),
        "created_at": _sample_with_edge_cases(
            rng, millis(rng.randint(0, 9 * DAY)) * 1_000, 0, -1, "1", 1.5, None
        ),
        rng.choice(
            ["note", "op", "source", "after", "Created_At", "sort.order", "标题"]
        ): rng.choice(VALUES),
    }
    return dict(rng.sample(list(row.items()), rng.choice([6, 6, 6, 5, 1])))


def _generate_topic_records(rng: Random, messages: list[dict]) -> list[dict]:
    topics = [
        "shop.public.items",
        "shop.public.公告",
        "shop.audit.items",
        "copy.shop.public.items",
        "shop_public.items",
    ]

    def generate_schema_fields() -> list[dict]:
        amount_field = {
            "field": "amount",
            "type": "bytes",
            "parameters": {"scale": _sample_with_edge_cases(rng, "2", "0", "38")},
        }
        return [
            {"field": "id", "type": _sample_with_edge_cases(rng, "int64", "string")},
            amount_field,
        ]

    return [
        topic_record(
            rng.choice(
                [
                    message["envelope"],
                    wrap_with_schema(
                        message["envelope"] or "null", generate_schema_fields()
                    ),
                ]
            ),
            timestamp=message["arrived_at"],
            topic=rng.choice(topics),
            partition=_sample_with_edge_cases(rng, 0, 1, 2, 7),
            delivery_no=2 * (message["arrived_at"] - timestamp_at(0)).days
            + rng.choice([0, 0, 2, 10]),
        )
        for message in messages
    ]


def _generate_records(rng: Random) -> list[dict]:
    rows = []
    for record_id in range(150):
        record_type = _sample_with_edge_cases(
            rng,
            rng.choice(["insert", "insert", "read"]),
            "INSERT",
            " insert",
            "create",
            None,
            1,
        )
        text = json.dumps(
            {
                "database": _sample_with_edge_cases(rng, "north", None, 3),
                "type": record_type,
                "data": {"type": "insert"},
            }
        )
        record = _sample_with_edge_cases(
            rng, text, None, text[:-1], "[]", '{"data":{"type":"insert"}}'
        )
        arrived_at = timestamp_at(
            FEED_START + rng.randint(0, 60) * rng.choice([5, 10, HOUR])
        )
        rows.append(
            {"record_id": record_id, "arrived_at": arrived_at, "record_json": record}
        )
    return _with_duplicates(rng, rows)


def _generate_parcel_changes(rng: Random) -> list[dict]:
    def generate_parcel() -> dict | None:
        fields = {
            "parcel_no": rng.choice(["P1", "P1", "p1", "P2", "P3", "P4", ""]),
            "status": rng.choice(["sent", 'a"b']),
            "weight_kg": rng.choice([1.5, 0.0, 1e-7, float("nan"), float("-inf")]),
            "fee": Decimal(rng.randint(-500, 500)) / 100,
            "due_on": dt.date(2024, 3, 10),
            "marks": rng.choice([[], ["x", None], ["标"]]),
            "note": rng.choice(["", "line\nbreak", "x" * 5_000]),
        }
        return _sample_with_edge_cases(
            rng,
            {
                name: _sample_with_edge_cases(rng, value, None)
                for name, value in fields.items()
            },
            None,
        )

    def generate_origin() -> dict | None:
        fields = {
            "db_name": rng.choice(DATABASES),
            "table_name": "parcels",
            "lsn": rng.randint(0, 12),
        }
        return _sample_with_edge_cases(
            rng,
            {
                name: _sample_with_edge_cases(rng, value, None)
                for name, value in fields.items()
            },
            None,
        )

    rows = [
        {
            "change_id": change_id,
            "arrived_at": timestamp_at(rng.randint(0, 30 * DAY)),
            "op": _sample_with_edge_cases(rng, rng.choice("rccuud"), "t", "C", None),
            "origin": generate_origin(),
            "before_image": generate_parcel(),
            "after_image": generate_parcel(),
        }
        for change_id in range(200)
    ]
    return _with_duplicates(rng, rows)


def _generate_dump(rng: Random) -> list[dict]:
    keys = [*KEYS, '{"id":99}', None]
    rows = [
        {
            **dump_row(
                rng.choice(keys),
                json.dumps(_generate_row(rng)),
                rng.choice([*TABLES, "idle"]),
            ),
            "dump_id": dump_id,
        }
        | {"db_name": rng.choice(DATABASES)}
        for dump_id in range(120)
    ]
    return _with_duplicates(rng, rows)


def _generate_history(rng: Random) -> list[dict]:
    windows = [
        (hour * HOUR, HOUR) for hour in range(-12 * 24, 10 * 24) if hour % 24 < 4
    ]
    windows += [(i * 10, 10) for i in range(-30, 10)] + [
        (day * DAY, DAY) for day in range(-4, 0)
    ]
    invalid_timestamps = [
        None,
        "",
        "2024-02-30 00:00:00.000",
        "2024-02-01 24:00:00.000",
        "2024-02-01 00:00:60.000",
    ]
    rows = []
    for start, length in rng.choices(windows, k=700):
        row = count_row(start, length, rng.randint(1, 3) * (10 if start > 0 else 1))
        window_start = row["window_start"]
        window_end = row["window_end"]
        emitted_at = row["emitted_at"]
        edge_cases = {
            "window_start": [
                *invalid_timestamps,
                window_start[:-4],
                window_start + "\n",
                " " + window_start,
                window_start[:-1] + "1",
            ],
            "window_end": [
                *invalid_timestamps,
                window_start,
                window_end.replace(" ", "T"),
                window_end[:-3] + "500",
            ],
            "insert_count": [None, 0, -5, 900, 2**31 - 1],
            "emitted_at": [
                None,
                emitted_at + ".000",
                emitted_at[:-2] + "07",
                "2020-01-01 00:00:00",
            ],
            "sink_type": [None, "Hour", "hour ", "minute", "day"],
        }
        sampled_fields = {
            name: _sample_with_edge_cases(rng, row[name], row[name], *values)
            for name, values in edge_cases.items()
        }
        rows.append({**sampled_fields, "db_name": rng.choice([*DATABASES, "gone"])})
    return _with_duplicates(rng, rows)


def _generate_jobs() -> list[dict]:
    return [
        capture_job(1, "shop", ["public"], ["public.*"], "America/New_York"),
        capture_job(
            2,
            "renamed",
            None,
            [r"public\.(items|公告)", "public.item", None],
            "Asia/Kathmandu",
        ),
        capture_job(3, "two_schemas", ["public", None, "audit"], None, "Local/Default"),
        capture_job(4, "no_schemas", [], None, None),
        capture_job(5, "no_tables", ["public"], [], "Europe/Berlin"),
        capture_job(7, "idle", None, None, "UTC"),
    ]


def _generate_catalog() -> list[dict]:
    column_types = {
        "id": "bigint",
        "status": "text",
        "amount": "numeric",
        "due_on": "date",
        "sort.order": "uuid",
    }
    return catalog("items", column_types, nullable=["amount"]) + catalog(
        "invoices", column_types
    )
