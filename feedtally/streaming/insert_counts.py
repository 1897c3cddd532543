"""Streaming insert counts per 10 seconds, hour and day. Each window is appended to the count table once it closes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import (
    Config,
    ConfigError,
    CountDatabase,
    JobSettings,
    SourceSettings,
)
from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.lanes import route_to_lanes
from feedtally.operators.records import validate_records
from feedtally.operators.selection import Fleet, TableSelection
from feedtally.operators.windows import (
    COUNT_KEY,
    STANDARD_WINDOWS,
    to_count_table_rows,
    label_of,
)
from feedtally.sinks.database import DatabaseCountTable
from feedtally.sources.streams import open_feed, open_table
from feedtally.sources.tables import stream_feed
from feedtally.streaming.clock import with_clock_watermark
from feedtally.streaming.corrections import read_intake_and_watermark
from feedtally.streaming.intake import Intake
from feedtally.streaming.runner import Step, run_job
from feedtally.streaming.tables import StreamedTable

# Audit and trend jobs read the counts by this name, using the job directory as their data directory.
_COUNT_TABLE = "count_history.parquet"


@dataclass(frozen=True)
class CountingJob:
    """Writes insert counts to ``count_database`` or, if unset, to the job's ``count_history`` Parquet table.

    ``lengths`` are the window lengths in seconds. ``tags`` are extra columns added to the rows that this run writes.
    Each ``count_*`` method runs the job and returns the count table.
    """

    settings: JobSettings
    count_database: CountDatabase | None = None
    lengths: Sequence[int] = STANDARD_WINDOWS
    tags: Sequence[Column] = ()

    def __post_init__(self) -> None:
        # The count table identifies windows by label and start time, so labels must be unique.
        if len({label_of(length) for length in self.lengths}) != len(self.lengths):
            raise ConfigError(
                f"two of the window lengths {self.lengths} have the same label; use one job for each"
            )

    @classmethod
    def configured(
        cls, config: Config, lengths: Sequence[int] = STANDARD_WINDOWS
    ) -> CountingJob:
        return cls(config.require("job"), config.count_database, lengths)

    def count_feed(
        self,
        feed: DataFrame,
        selection: TableSelection = TableSelection(),
        label: str | None = None,
    ) -> DataFrame:
        """Count inserts into the selected tables, per database or combined under ``label``."""
        return self._run(Intake.of_selected(feed, "c", selection, self.settings, label))

    def count_fleet(self, feed: DataFrame, fleet: Fleet) -> DataFrame:
        """Count inserts for all capture jobs at once, using each job's name, table selection and time zone."""
        return self._run(Intake.of_fleet(feed, fleet, self.settings))

    def count_records(self, records: DataFrame, label: str) -> DataFrame:
        """Count the inserts in already decoded change records, combined under ``label``."""
        is_valid_insert = F.col("reason").isNull() & (
            F.col("change_type") == envelopes.CHANGE_TYPES["c"]
        )
        columns = ["arrived_at", F.when(is_valid_insert, label).alias("db_name")]
        routed = route_to_lanes(
            validate_records(records), columns, ["record_id", "record_json"]
        )
        return self._run(Intake(routed, self.settings))

    def corrections(self, spark: SparkSession) -> DataFrame:
        """Return the windows that received inserts after closing, with their recomputed and written counts."""
        inserts, watermark_us = read_intake_and_watermark(spark, self.settings)
        recomputed = self._as_table_rows(
            self._counts(inserts).filter(F.col("end_us") <= watermark_us)
        ).drop("emitted_at")

        join_keys = (
            ["db_name", "sink_type", "starts_at"]
            if "starts_at" in recomputed.columns
            else list(COUNT_KEY)
        )
        typed_keys = (
            F.col(name).cast(recomputed.schema[name].dataType) for name in join_keys
        )
        written = self._read_counts(like=recomputed).select(
            *typed_keys, F.col("insert_count").alias("written_count")
        )
        joined = recomputed.join(written, join_keys, "left").fillna(
            0, ["written_count"]
        )
        return joined.filter(F.col("insert_count") > F.col("written_count")).select(
            *recomputed.columns, "written_count"
        )

    def _run(self, intake: Intake) -> DataFrame:
        closed_windows = self._as_table_rows(self._counts(intake.stream()), *self.tags)
        if self.count_database is None:
            step = StreamedTable(
                closed_windows, self.settings, _COUNT_TABLE, on_job_clock=True
            ).step
        else:
            table = DatabaseCountTable(
                intake.spark, self.count_database, self.settings.count_type
            )
            writer = closed_windows.writeStream.foreachBatch(
                lambda batch, _: table.append(batch)
            )
            step = Step("count_database", writer, on_job_clock=True)
        run_job(intake.spark, self.settings, intake.step, step)
        return self._read_counts(like=closed_windows)

    def _counts(self, messages: DataFrame) -> DataFrame:
        """Count all window lengths in one scan and aggregation. State is one counter per database and open window."""
        inserts = with_clock_watermark(messages, self.settings)
        window_columns = [f"window_{length}" for length in self.lengths]
        for name, length in zip(window_columns, self.lengths, strict=True):
            inserts = inserts.withColumn(name, F.window("clock", f"{length} seconds"))
        # Wrapping the windows in an array drops their watermark metadata, so it is restored below.
        windows = inserts.withColumn("window", F.explode(F.array(*window_columns)))
        return (
            windows.select(*_grouping_keys(messages), "window", "message_count")
            .withMetadata("window", inserts.schema["clock"].metadata)
            .groupBy(*_grouping_keys(messages), "window")
            .agg(F.sum("message_count").alias("insert_count"))
            .withColumns(
                {
                    "start_us": F.unix_micros("window.start"),
                    "end_us": F.unix_micros("window.end"),
                }
            )
        )

    def _as_table_rows(self, counts: DataFrame, *extra_columns: Column) -> DataFrame:
        """Format counts as table rows. With a named time zone, times are local and ``starts_at`` is the UTC start."""
        zone = F.lit(self.settings.utc_offset) if self.settings.utc_offset else None
        if "zone_name" in counts.columns or self.settings.host_zone:
            zone = (
                F.col("zone_name")
                if "zone_name" in counts.columns
                else F.lit(self.settings.host_zone)
            )
            extra_columns = (
                times.from_epoch_micros("start_us").alias("starts_at"),
                *extra_columns,
            )
        return to_count_table_rows(
            counts, *extra_columns, zone=zone, count_type=self.settings.count_type
        )

    def _read_counts(self, like: DataFrame) -> DataFrame:
        if self.count_database is None:
            return like.sparkSession.read.schema(like.schema).parquet(
                self.settings.output_path(_COUNT_TABLE)
            )
        return DatabaseCountTable(like.sparkSession, self.count_database).read()


def _grouping_keys(messages: DataFrame) -> list[str]:
    return [name for name in ("db_name", "zone_name") if name in messages.columns]


def count_inserts(
    spark: SparkSession,
    config: Config,
    database: str,
    lengths: Sequence[int] = STANDARD_WINDOWS,
) -> DataFrame:
    """Count one database's inserts per 10 seconds, hour and day, from the configured source into the count table."""
    feed = open_feed(spark, config.require("source"))
    return CountingJob.configured(config, lengths).count_feed(
        feed, replace(config.selection, database=database)
    )


def count_fleet_inserts(
    spark: SparkSession, config: Config, lengths: Sequence[int] = STANDARD_WINDOWS
) -> DataFrame:
    """Count inserts for every job in ``capture_jobs``, using that job's table selection, label and time zone."""
    source = config.require("source")
    fleet = Fleet(open_table(spark, source, "capture_jobs", streaming=False))
    return CountingJob.configured(config, lengths).count_fleet(
        open_feed(spark, source), fleet
    )


def count_record_inserts(
    spark: SparkSession,
    config: Config,
    database: str,
    lengths: Sequence[int] = STANDARD_WINDOWS,
) -> DataFrame:
    """Count the inserts in the relayed ``change_records``, using ``database`` as the label."""
    records = open_table(spark, config.require("source"), "change_records")
    return CountingJob.configured(config, lengths).count_records(records, database)


def list_corrections(
    spark: SparkSession, config: Config, lengths: Sequence[int] = STANDARD_WINDOWS
) -> DataFrame:
    """Recompute the windows of a counting job that received inserts after closing."""
    return CountingJob.configured(config, lengths).corrections(spark)


def insert_count_job(
    spark: SparkSession, data_dir: str, database: str = "shop"
) -> DataFrame:
    """Stream one database's archived changes and count its inserts per 10 seconds, hour and day."""
    return count_inserts(
        spark, Config.replay(spark, data_dir, "insert-counts"), database
    ).drop("emitted_at")


def topic_insert_count_job(
    spark: SparkSession,
    data_dir: str,
    database: str = "shop",
    host_zone: str = "Europe/Berlin",
) -> DataFrame:
    """Stream one database's stored topics (wrapped or bare envelopes) and count inserts with times in ``host_zone``."""
    prefix = f"{database}.{envelopes.DEFAULT_SCHEMA}"
    subscription = {"subscribePattern": rf"(?s){re.escape(prefix)}\..*"}
    source = SourceSettings(
        "topics",
        data_dir,
        topic_prefix=prefix,
        options=subscription,
        envelope_form="either",
    )
    job = CountingJob(JobSettings.fresh(spark, "topic-counts", host_zone=host_zone))
    return job.count_feed(
        open_feed(spark, source), TableSelection(schemas=None), label=database
    ).drop("emitted_at")


def insert_count_fleet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived changes through the counting job for every configured database at once."""
    return count_fleet_inserts(
        spark, Config.replay(spark, data_dir, "fleet-counts")
    ).drop("emitted_at")


def record_insert_count_job(
    spark: SparkSession, data_dir: str, database: str = "branches"
) -> DataFrame:
    """Count inserts in archived change records, tolerating records that are malformed or have no change type."""
    return count_record_inserts(
        spark, Config.replay(spark, data_dir, "record-counts"), database
    ).drop("emitted_at")


def wall_clock_insert_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts in 10-second processing-time windows, and return the total for each database."""
    # Use bigint because an entire archive may be ingested within one window.
    settings = JobSettings.fresh(
        spark, "wall-clock-counts", clock="wall", count_type="bigint"
    )
    counts = CountingJob(settings, lengths=[min(STANDARD_WINDOWS)]).count_feed(
        stream_feed(spark, data_dir)
    )
    return counts.groupBy("db_name", "sink_type").agg(
        F.sum("insert_count").alias("insert_count")
    )
