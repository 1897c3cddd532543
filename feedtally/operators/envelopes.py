"""Parse raw messages into change events. Everything here supports both batch and streaming DataFrames.

Parsing dominates the cost of most jobs, so only the operation and the table identifier are always parsed.
Jobs request whichever of these *detail columns* they need:

``tx_id``, ``lsn``
    The transaction ID and the log sequence number. Null unless they are integers.
``commit_ms``, ``commit_us``
    The commit time in epoch milliseconds and microseconds. Null unless it is a positive integer and, for
    ``commit_us``, within the timestamp range. ``commit_time_audit`` counts the events missing either, by reason.
``snapshot_mark``
    "true" for snapshot rows, "last" for the final snapshot row, and "false" for changes.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions import json_text, times
from feedtally.functions.columns import with_pushdown_barrier, map_lookup
from feedtally.operators.json_rows import parse_object

# Maps envelope operation codes to change types.
CHANGE_TYPES = {
    "r": "read",
    "c": "insert",
    "u": "update",
    "d": "delete",
    "t": "truncate",
}
ALL_OPS = "".join(CHANGE_TYPES)

# Reasons a message is not a change event: the envelope is null, is not a JSON object, has no source table (as in
# heartbeats), or has an unknown operation.
REASONS = TOMBSTONE, MALFORMED, NO_SOURCE, BAD_OP = (
    "tombstone",
    "malformed",
    "no_source",
    "bad_op",
)

# The database schema that jobs capture by default.
DEFAULT_SCHEMA = "public"

# The columns that identify a source table and a source row.
TABLE_KEY = ("db_name", "schema_name", "table_name")
ROW_KEY = (*TABLE_KEY, "row_key")

# Maps parsed columns to their fields in ``source``.
_STRING_FIELDS = {
    "db_name": "db",
    "schema_name": "schema",
    "table_name": "table",
    "snapshot_mark": "snapshot",
}
_NUMERIC_FIELDS = {
    "tx_id": "txId",
    "lsn": "lsn",
    "commit_ms": "ts_ms",
    "commit_us": "ts_ms",
}
_SOURCE_FIELDS = {**_STRING_FIELDS, **_NUMERIC_FIELDS}

DETAIL_COLUMNS = tuple(name for name in _SOURCE_FIELDS if name not in TABLE_KEY)

# The full header schema. Archives store these columns to avoid reparsing.
HEADER_TYPES = {
    **dict.fromkeys(["reason", "op", *_STRING_FIELDS], "string"),
    **dict.fromkeys(_NUMERIC_FIELDS, "bigint"),
}


def parse_envelopes(
    feed: DataFrame, details: Sequence[str] = (), after_type: str | None = None
) -> DataFrame:
    """Return every message with its parsed header and a rejection ``reason`` (null for valid change events).

    If ``after_type`` is given, the after image is parsed in the same pass into an ``after`` column of that type.
    """
    source_cols = [*TABLE_KEY, *details]
    message_cols = [name for name in feed.columns if name not in HEADER_TYPES]
    if _has_header(feed) and not after_type:
        return feed.select(*message_cols, "reason", "op", *source_cols)

    source_fields = sorted(
        {f"{_SOURCE_FIELDS[name]} {HEADER_TYPES[name]}" for name in source_cols}
    )
    schema = f"op string, source struct<{', '.join(source_fields)}>" + (
        f", after {after_type}" if after_type else ""
    )
    op = F.col("parsed.op")
    source = F.col("parsed.source")
    reason = (
        F.when(F.col("is_object").isNull(), TOMBSTONE)
        .when(~F.col("is_object"), MALFORMED)
        .when(source["db"].isNull() | source["table"].isNull(), NO_SOURCE)
        .when(op.isNull() | ~op.isin(*ALL_OPS), BAD_OP)
    )
    return parse_object(feed, "envelope", schema).select(
        *message_cols,
        reason.alias("reason"),
        op.alias("op"),
        *(
            _null_if_invalid(name, source[_SOURCE_FIELDS[name]]).alias(name)
            for name in source_cols
        ),
        *(["parsed.after"] if after_type else []),
    )


def get_change_events(
    feed: DataFrame,
    ops: str = ALL_OPS,
    having: Sequence[str] = (),
    optional: Sequence[str] = (),
    after_type: str | None = None,
) -> DataFrame:
    """Return the change events whose operation code is in ``ops``. Redelivered events are not deduplicated.

    Parses the detail columns in ``having`` and ``optional``, and drops events with a null in any ``having`` column.
    """
    # Inserts and updates together make up nearly the whole feed, so the substring prefilter would save no work.
    candidates = (
        feed
        if {"c", "u"} <= set(ops) or _has_header(feed)
        else feed.filter(may_contain_any(ops))
    )
    predicate = reduce(
        and_, (F.col(name).isNotNull() for name in having), is_change_event(ops)
    )
    return (
        parse_envelopes(candidates, [*having, *optional], after_type)
        .filter(predicate)
        .drop("reason")
    )


def get_table_events(
    feed: DataFrame,
    ops: str = ALL_OPS,
    having: Sequence[str] = (),
    optional: Sequence[str] = (),
    after_type: str | None = None,
) -> DataFrame:
    """Like :func:`get_change_events`, but require a schema name, so that each event identifies exactly one table."""
    return get_change_events(feed, ops, having, optional, after_type).filter(
        F.col("schema_name").isNotNull()
    )


def get_captured_inserts(feed: DataFrame) -> DataFrame:
    """Return the inserts in the default schema, which are the ones reported in the count table."""
    return get_change_events(feed, "c").filter(F.col("schema_name") == DEFAULT_SCHEMA)


def may_contain_any(values: Iterable[str]) -> Column:
    """Build a substring prefilter that passes every envelope containing one of ``values`` as a JSON string.

    It is much cheaper than parsing and rules out most other messages. Envelopes with escape sequences that could
    encode a value differently always pass.
    """
    literals = [json.dumps(value, ensure_ascii=False) for value in values]
    escape = "\\" if any("/" in literal for literal in literals) else "\\u"
    return reduce(
        or_, (F.col("envelope").contains(text) for text in (*literals, escape))
    )


def is_change_event(ops: str) -> Column:
    """Check whether a parsed message is a change event with an operation code in ``ops``."""
    return F.col("reason").isNull() & F.col("op").isin(*ops)


def change_type() -> Column:
    """Map the operation code in ``op`` to its change type, or null if the code is unknown."""
    return map_lookup("op", CHANGE_TYPES)


@cache
def image(name: str = "after") -> Column:
    """Return an event's ``after`` or ``before`` row image as a JSON string, or ``{}`` if it is missing."""
    return json_text.extract_object_member(F.col("envelope"), name)


def unwrap_payloads(feed: DataFrame) -> DataFrame:
    """Replace each message wrapped as ``{"schema": ..., "payload": ...}`` with its payload, and unwrap its key too.

    Messages that have no wrapper or aren't entirely valid JSON are unchanged. A null payload becomes a tombstone.
    """
    with_wrapper = feed.withColumn(
        "_wrapper", F.when(may_contain_any(["payload"]), F.col("envelope"))
    )
    payload, key = F.col("_payload"), F.col("row_key")
    envelope_payload = json_text.extract_member(F.col("envelope"), "payload")
    key_payload = F.when(
        key.contains('"schema"'), json_text.extract_member(key, "payload")
    )
    return (
        parse_object(with_wrapper, "_wrapper", "op string")
        .withColumn(
            "_payload",
            with_pushdown_barrier(F.when(F.col("is_object"), envelope_payload)),
        )
        .withColumns(
            {
                "envelope": F.when(payload.isNull(), F.col("envelope")).when(
                    payload != "null", payload
                ),
                "row_key": F.when(
                    payload.isNotNull() & key_payload.startswith("{"), key_payload
                ).otherwise(key),
            }
        )
        .select(*(name for name in feed.columns if name not in HEADER_TYPES))
    )


def max_arrival_time(feed: DataFrame) -> Column:
    """Return an archived feed's latest arrival time as a scalar subquery that reads only ``arrived_at``."""
    return feed.agg(F.max("arrived_at")).scalar()


def _has_header(feed: DataFrame) -> bool:
    return HEADER_TYPES.keys() <= set(feed.columns)


def _null_if_invalid(name: str, value: Column) -> Column:
    if name == "commit_us":
        return (
            F.when(value.between(1, times.MAX_EPOCH_MICROS // times.MILLISECOND), value)
            * times.MILLISECOND
        )
    return F.when(value > 0, value) if name == "commit_ms" else value
