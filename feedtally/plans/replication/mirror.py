"""A mirror of all source tables with idempotent, order-independent merges.

The mirror stores the latest entry per row key, including delete tombstones, and each table's latest truncate with a null
row key. This prevents late changes from restoring deleted rows. Use :func:`get_live_rows` to read the current state.

Keyless tables can't be merged this way. :func:`restore_rows` also rebuilds those, using their full change history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.functions.json_equality import canonicalize
from feedtally.operators import envelopes
from feedtally.operators.envelopes import ROW_KEY, TABLE_KEY
from feedtally.operators.skew import join_lookup, with_scans, sum_before
from feedtally.sinks.folders import write_table
from feedtally.sources.tables import read_feed, read_table
from feedtally.workspace import stage

# Entries for a row are ordered by these columns, with the latest sorting last. Dump rows only have dump_id.
ORDERING_COLUMNS = ("lsn", "message_id", "dump_id")

RESTORE_BEFORE = dt.date(2024, 3, 18)

_VALUE_COLUMNS = ("message_id", "lsn", "dump_id", "data")


def dump_to_entries(dump: DataFrame) -> DataFrame:
    """Convert the keyed rows of a dump to mirror entries."""
    return dump.filter(F.col("row_key").isNotNull()).select(
        *ROW_KEY,
        *(F.lit(None).cast("bigint").alias(name) for name in ("message_id", "lsn")),
        "dump_id",
        F.col("row_json").alias("data"),
        F.lit("row").alias("entry"),
    )


def extract_logged_changes(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Extract the after image (``data``) and, for keyless rows, the before image (``old``) from events with an LSN."""
    before_image = F.when(
        F.col("row_key").isNull() & F.col("op").isin("u", "d"),
        envelopes.image("before"),
    )
    return events.select(
        *ROW_KEY,
        "op",
        "message_id",
        "lsn",
        envelopes.image().alias("data"),
        before_image.alias("old"),
        *extra_columns,
    )


def changes_to_entries(changes: DataFrame) -> DataFrame:
    """Convert truncates and keyed row changes to mirror entries."""
    is_truncate = F.col("op") == "t"
    return changes.filter(is_truncate | F.col("row_key").isNotNull()).select(
        *TABLE_KEY,
        F.when(~is_truncate, F.col("row_key")).alias("row_key"),
        "message_id",
        "lsn",
        F.lit(None).cast("bigint").alias("dump_id"),
        "data",
        F.when(is_truncate, "truncate")
        .when(F.col("op") == "d", "delete")
        .otherwise("row")
        .alias("entry"),
    )


def feed_to_entries(feed: DataFrame) -> DataFrame:
    return changes_to_entries(
        extract_logged_changes(envelopes.get_table_events(feed, having=["lsn"]))
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per row key. Partial aggregation reduces a hot key to one entry per task before the shuffle."""
    latest = F.max_by(F.struct(*_VALUE_COLUMNS, "entry"), F.struct(*ORDERING_COLUMNS))
    return (
        entries.groupBy(*ROW_KEY)
        .agg(latest.alias("newest"))
        .select(*ROW_KEY, "newest.*")
    )


def merge_changes(mirror: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the events in ``feed`` into the mirror."""
    return get_latest_entries(mirror.unionByName(feed_to_entries(feed)))


def get_live_rows(mirror: DataFrame) -> DataFrame:
    """Return the rows of a merged mirror that were neither deleted nor truncated."""
    truncate_lsn = F.col("truncated_at")
    is_truncate = F.col("row_key").isNull() & (F.col("entry") == "truncate")
    truncates = mirror.filter(is_truncate).select(
        *TABLE_KEY, F.col("lsn").alias("truncated_at")
    )
    return (
        join_lookup(
            mirror.filter(F.col("entry") == "row"), truncates, TABLE_KEY, "left"
        )
        .filter(truncate_lsn.isNull() | (F.col("lsn") >= truncate_lsn))
        .select(*ROW_KEY, *_VALUE_COLUMNS)
    )


def current_rows_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize a mirror from the dump, merge the feed into it, write it and return its current rows."""
    mirror = merge_changes(
        dump_to_entries(read_table(spark, data_dir, "table_dump")),
        read_feed(spark, data_dir),
    )
    return get_live_rows(write_table(mirror, out_dir, "mirror", ["entry"]))


def restore_rows(changes: DataFrame, dump: DataFrame) -> DataFrame:
    """Rebuild keyed and keyless rows from a dump and the staged output of :func:`extract_logged_changes`."""
    mirror = stage(
        get_latest_entries(
            dump_to_entries(dump).unionByName(changes_to_entries(changes))
        )
    )
    return get_live_rows(mirror).unionByName(
        _restore_keyless_rows(changes, dump), allowMissingColumns=True
    )


def _restore_keyless_rows(changes: DataFrame, dump: DataFrame) -> DataFrame:
    """Rebuild keyless rows, identifying each by its dump ID or LSN so that identical rows are preserved.

    An update or delete removes the oldest row matching its before image. Snapshots only re-emit existing rows, so
    their reads add one row per content hash that appears in neither the dump nor an insert or update.
    """

    def hash_content(json_column: str) -> Column:
        return F.sha2(canonicalize(F.col(json_column)), 256).alias("content")

    is_keyless = F.col("row_key").isNull()
    is_read = F.col("op") == "r"
    truncates = (
        changes.filter(F.col("op") == "t")
        .groupBy(*TABLE_KEY)
        .agg(F.max("lsn").alias("truncated_at"))
    )
    dump_inserts = dump.filter(is_keyless).select(
        *TABLE_KEY, F.lit("c").alias("op"), "dump_id", F.col("row_json").alias("data")
    )
    keyless_changes = changes.filter(is_keyless & (F.col("op") != "t")).unionByName(
        dump_inserts, allowMissingColumns=True
    )
    deduped_changes = stage(
        join_lookup(keyless_changes, truncates, TABLE_KEY, "left")
        .filter(
            F.col("truncated_at").isNull() | (F.col("lsn") >= F.col("truncated_at"))
        )
        .groupBy(*TABLE_KEY, "op", "lsn", "dump_id", hash_content("data"))
        .agg(F.max(F.struct("message_id", "data", "old")).alias("delivery"))
        .select(*TABLE_KEY, "op", "lsn", "dump_id", "content", "delivery.*")
    )
    content_key = [*TABLE_KEY, "content"]
    removal_counts = (
        deduped_changes.filter(F.col("old").isNotNull())
        .groupBy(*TABLE_KEY, hash_content("old"))
        .count()
    )
    rows = (
        deduped_changes.filter(F.col("op") != "d")
        .drop("old")
        .withColumn("is_read", is_read)
    )
    ranked_rows = with_scans(
        rows,
        content_key,
        ["is_read", "lsn", "dump_id", "op"],
        older=sum_before(F.lit(1)),
    )
    rows_with_counts = join_lookup(
        ranked_rows, removal_counts, content_key, "left"
    ).fillna(0, ["older", "count"])
    is_removed = F.col("older") < F.col("count")
    is_duplicate_read = is_read & (F.col("older") > 0)
    return rows_with_counts.filter(~is_removed & ~is_duplicate_read).select(
        *TABLE_KEY, *_VALUE_COLUMNS
    )


def source_rows_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: dt.date = RESTORE_BEFORE,
) -> DataFrame:
    """Restore the source tables as of the start of the UTC day ``before``.

    An event is included if it was committed or arrived before the cutoff. An event without a commit time is also
    included if its LSN is at or below that of such an event in the same database.
    """
    events = envelopes.get_table_events(
        read_feed(spark, data_dir), having=["lsn"], optional=["commit_us"]
    )
    is_early = times.to_date(
        F.least(times.from_epoch_micros("commit_us"), F.col("arrived_at"))
    ) < F.lit(before)
    changes = stage(
        extract_logged_changes(
            events,
            is_early.alias("is_early"),
            F.col("commit_us").isNull().alias("is_undated"),
        )
    )
    before_cutoff = changes.filter("is_early")
    undated = changes.filter(F.col("is_undated") & ~F.col("is_early"))
    cutoff_lsns = before_cutoff.groupBy("db_name").agg(F.max("lsn").alias("reached"))
    included_undated = (
        join_lookup(undated, cutoff_lsns, ["db_name"])
        .filter(F.col("lsn") <= F.col("reached"))
        .drop("reached")
    )
    rows = restore_rows(
        before_cutoff.unionByName(included_undated),
        read_table(spark, data_dir, "table_dump"),
    )
    return write_table(rows, out_dir, "restored_rows")
