"""Source row history in LSN order: versions, invalid transitions and key changes.

Only keys and LSNs are sorted. Payloads are staged in a table and joined back where needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.columns import map_lookup
from feedtally.functions.json_equality import json_equals
from feedtally.operators import envelopes
from feedtally.operators.envelopes import ROW_KEY, TABLE_KEY
from feedtally.operators.graphs import resolve_chains
from feedtally.operators.json_rows import with_member_map
from feedtally.operators.skew import (
    join_lookup,
    asof_join_forward,
    asof_join_backward,
    next_value,
    previous_value,
    with_scans,
    sum_before,
)
from feedtally.sinks.folders import write_table
from feedtally.sources.tables import read_feed, read_table
from feedtally.workspace import (
    MaterializedFrame,
    materialize,
    stage,
    materialize_with_stats,
)

_PROBLEMS_IF_LIVE = {"c": "insert_on_live_row"}
_PROBLEMS_IF_MISSING = {"u": "update_on_missing_row", "d": "delete_on_missing_row"}


def _after_image() -> Column:
    return envelopes.image().alias("data")


def _filter_keyed_events_and_truncates(feed: DataFrame) -> DataFrame:
    """Return keyed row events and truncates. Only truncates have a null ``row_key``."""
    is_truncate = F.col("op") == "t"
    events = envelopes.get_table_events(feed, having=["lsn"]).filter(
        is_truncate | F.col("row_key").isNotNull()
    )
    return events.withColumn("row_key", F.when(~is_truncate, F.col("row_key")))


def _split_off_truncates(events: DataFrame) -> tuple[MaterializedFrame, DataFrame]:
    materialized = materialize_with_stats(events)
    has_key = F.col("row_key").isNotNull()
    return materialized.narrowed(
        lambda df: df.filter(has_key)
    ), materialized.frame.filter(~has_key)


def _deduplicate_by_lsn(events: DataFrame, *columns: str) -> DataFrame:
    latest_values = (F.max_by(name, "message_id").alias(name) for name in columns)
    return events.groupBy("lsn", *ROW_KEY).agg(
        F.max("message_id").alias("message_id"), *latest_values
    )


def build_row_versions(feed: DataFrame) -> DataFrame:
    """Return one row per source row version, with its ``data`` and the LSN range in which it was valid."""
    events = stage(
        _filter_keyed_events_and_truncates(feed).select(
            *ROW_KEY, "lsn", "message_id", "op", _after_image()
        )
    )
    # Encode the operation as an integer so Spark can use a hash aggregate instead of a sort aggregate.
    deduplicated = _deduplicate_by_lsn(
        events.withColumn("op", F.ascii("op")), "op"
    ).withColumn("op", F.char("op"))
    changes, truncates = _split_off_truncates(deduplicated)
    is_upsert = F.col("op") != "d"
    ordered = with_scans(
        changes,
        ROW_KEY,
        ["lsn"],
        following=next_value(F.struct("lsn", "op")),
        earlier=sum_before(is_upsert.cast("bigint")),
    )
    end_lsn = F.least("following.lsn", "truncated_at")
    ended_by = (
        F.when(end_lsn == F.col("truncated_at"), "truncate")
        .when(F.col("following.op") == "d", "delete")
        .when(end_lsn.isNotNull(), "new_version")
    )
    versions = asof_join_forward(
        ordered.filter(is_upsert), truncates, TABLE_KEY, "lsn", "truncated_at"
    ).select(
        "message_id",
        *ROW_KEY,
        (F.coalesce("earlier", F.lit(0)) + 1).alias("version"),
        F.col("lsn").alias("valid_from_lsn"),
        end_lsn.alias("valid_to_lsn"),
        ended_by.alias("ended_by"),
    )
    return versions.join(
        events.select("message_id", "data").hint("merge"), "message_id"
    )


def row_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table for looking up the version of each source row at any LSN."""
    return write_table(
        build_row_versions(read_feed(spark, data_dir)), out_dir, "row_versions"
    ).drop("data")


def find_invalid_transitions(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Find inserts of existing rows, and updates or deletes of missing rows.

    Each snapshot row is treated as a read with a null LSN, so it sorts before its own events and any truncate.
    """
    events = _filter_keyed_events_and_truncates(feed).select(
        *ROW_KEY, "lsn", "op", "message_id"
    )
    snapshot_reads = snapshot.filter(F.col("row_key").isNotNull()).select(
        *ROW_KEY, F.lit("r").alias("op")
    )
    changes, truncates = _split_off_truncates(
        events.unionByName(snapshot_reads, allowMissingColumns=True)
        .groupBy(*ROW_KEY, "lsn", "op")
        .agg(F.min("message_id").alias("message_id"))
    )
    ordered = with_scans(
        changes,
        ROW_KEY,
        ["lsn", "message_id"],
        previous=previous_value(F.struct("lsn", "op")),
    )
    not_truncated = F.col("truncated_at").isNull() | (
        F.col("truncated_at") <= F.col("previous.lsn")
    )
    is_live = (F.col("previous.op") != "d") & not_truncated
    problem = F.when(is_live, map_lookup("op", _PROBLEMS_IF_LIVE)).otherwise(
        map_lookup("op", _PROBLEMS_IF_MISSING)
    )
    return (
        asof_join_backward(
            ordered.filter(F.col("op") != "r"),
            truncates,
            TABLE_KEY,
            "lsn",
            "truncated_at",
        )
        .select("message_id", *ROW_KEY, "lsn", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages by finding invalid transitions in each row's change sequence."""
    return find_invalid_transitions(
        read_feed(spark, data_dir), read_table(spark, data_dir, "table_dump")
    )


def find_lost_updates(feed: DataFrame) -> DataFrame:
    """Find updates whose before image differs from the previous event's after image, and list the mismatched columns."""
    before_image = F.when(F.col("op") == "u", envelopes.image("before")).alias("old")
    hashes = {
        "old_hash": F.when(F.col("old") != "{}", F.xxhash64("old")),
        "new_hash": F.xxhash64("data"),
    }
    keyed_events = envelopes.get_table_events(
        feed.filter(F.col("row_key").isNotNull()), "rcud", having=["lsn"]
    )
    events = stage(
        keyed_events.select(
            *ROW_KEY, "lsn", "message_id", before_image, _after_image()
        ).withColumns(hashes)
    )
    changes = _deduplicate_by_lsn(events, *hashes)
    ordered = with_scans(
        changes,
        ROW_KEY,
        ["lsn"],
        previous=previous_value(F.struct("lsn", "message_id", "new_hash")),
    )
    hash_mismatches = ordered.filter(F.col("old_hash") != F.col("previous.new_hash"))

    updates = join_lookup(
        events.select("message_id", "old").dropna(), hash_mismatches, ["message_id"]
    )
    after_images = events.select(F.col("message_id").alias("previous_id"), "data")
    pairs = join_lookup(
        after_images,
        updates.withColumn("previous_id", F.col("previous.message_id")),
        ["previous_id"],
    )
    parsed_pairs = with_member_map(
        with_member_map(pairs, "stated", F.col("old")), "known", F.col("data")
    )

    def is_mismatch(name: Column, token: Column) -> Column:
        return ~json_equals(token, F.try_element_at("known", name))

    return parsed_pairs.select(
        "message_id",
        *ROW_KEY,
        F.col("previous.lsn").alias("previous_lsn"),
        "lsn",
        F.sort_array(F.map_keys(F.map_filter("stated", is_mismatch))).alias(
            "column_names"
        ),
    ).filter(F.size("column_names") > 0)


def lost_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost updates, which leave a valid operation sequence but inconsistent values."""
    return find_lost_updates(read_feed(spark, data_dir))


def trace_key_changes(feed: DataFrame) -> DataFrame:
    """Find key changes (a delete and an insert at the same LSN) and resolve each to the row's final key."""

    def get_first_key(op: str) -> Column:
        return F.min_by("row_key", F.when(F.col("op") == op, F.col("message_id")))

    key_changes = materialize(
        envelopes.get_table_events(
            feed.filter(F.col("row_key").isNotNull()), "cd", having=["lsn"]
        )
        .groupBy("lsn", *TABLE_KEY)
        .agg(get_first_key("d").alias("old_key"), get_first_key("c").alias("new_key"))
        .filter(F.col("old_key") != F.col("new_key"))
        .withColumnRenamed("lsn", "node")
    )
    incoming = key_changes.withColumn("last", F.col("new_key"))
    outgoing = key_changes.withColumnRenamed("old_key", "last")
    edges = asof_join_forward(incoming, outgoing, [*TABLE_KEY, "last"], "node", "next")
    return resolve_chains(edges, TABLE_KEY).select(
        *TABLE_KEY,
        F.col("node").alias("lsn"),
        "old_key",
        "new_key",
        F.col("last").alias("final_key"),
        F.col("hops").alias("later_changes"),
    )


def key_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts caused by key changes to existing rows, and trace each to the row's final key."""
    return trace_key_changes(read_feed(spark, data_dir))
