"""The first step of a job: read and decode every message once, and store what downstream steps need.

The intake holds counts of selected events per key and second, invalid messages (quarantined so they never fail the
job), and one row with the latest arrival time of all other messages. Neither the source nor the JSON is read again.

Each micro-batch is written to a staging directory and then moved into the intake, named with its batch ID and the
current wall-clock time. Readers therefore see each batch once, in full, and shortly after the timestamp in its name.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtally import jvm
from feedtally.config import JobSettings
from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.lanes import ACCEPTED, QUARANTINE, filter_lane, route_to_lanes
from feedtally.operators.selection import Fleet, TableSelection
from feedtally.sources.tables import file_stream_reader
from feedtally.streaming.runner import Step

# Columns retained for quarantined messages, in addition to the arrival time and rejection reason.
RAW_MESSAGE_COLUMNS = ("message_id", "job_id", "row_key", "envelope")

INTAKE = "intake"
_COMMON_SCHEMA = "db_name string, reason string, first_at timestamp_ntz, arrived_at timestamp_ntz, message_count bigint, lane string"


class Intake:
    """A job's pre-aggregated input. Each row represents ``message_count`` messages from ``first_at`` to ``arrived_at``.

    ``routed`` is the decoded stream, in which selected events have a non-null ``key``. The optional ``transform`` is
    applied to each batch after aggregation, and must set ``db_name`` only on rows that remain selected.
    """

    def __init__(
        self,
        routed: DataFrame,
        settings: JobSettings,
        key: str = "db_name",
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        def aggregate_batch(messages: DataFrame) -> DataFrame:
            return (
                _aggregate_by_second(
                    transform(_aggregate_by_second(messages, key)), "db_name"
                )
                if transform
                else _aggregate_by_second(messages, key)
            )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            path_prefix = f"{self.path}/batch={batch_id:010d}_"
            if not jvm.glob_paths(self.spark, f"{path_prefix}*"):
                staging_path = f"{self.path}/_writing/{uuid.uuid4().hex}"
                aggregate_batch(batch).write.partitionBy("lane").parquet(staging_path)
                jvm.move(
                    self.spark, staging_path, f"{path_prefix}{time.time_ns() // 1_000}"
                )

        initial_counts = routed.withColumns(
            {"first_at": F.col("arrived_at"), "message_count": F.lit(1)}
        )
        self.spark = routed.sparkSession
        self.path = settings.output_path(INTAKE)
        self.step = Step(INTAKE, initial_counts.writeStream.foreachBatch(write_batch))
        data_fields = (
            field
            for field in aggregate_batch(initial_counts).schema
            if field.name != "lane"
        )
        self._schema = (
            StructType(list(data_fields)).add("batch", "string").add("lane", "string")
        )

    @classmethod
    def of_selected(
        cls,
        feed: DataFrame,
        ops: str,
        selection: TableSelection,
        settings: JobSettings,
        label: str | None = None,
    ) -> Intake:
        """Build an intake of events matching ``ops`` in the selected tables, keyed by ``label`` or their database."""
        is_selected = envelopes.is_change_event(ops) & selection.allows(
            feed.sparkSession
        )
        db_name = F.col("db_name") if label is None else F.lit(label)
        return cls(
            _decode_into_lanes(feed, [F.when(is_selected, db_name).alias("db_name")]),
            settings,
        )

    @classmethod
    def of_fleet(cls, feed: DataFrame, fleet: Fleet, settings: JobSettings) -> Intake:
        """Build an intake of each capture job's inserts, labeled with that job's name and time zone.

        Selection patterns are evaluated on per-table counts rather than on individual events.
        """

        def apply_selection(counts: DataFrame) -> DataFrame:
            origins = counts.select(
                F.struct("*").dropFields("origin").alias("row"), "origin.*"
            )
            label = F.when(
                fleet.verdict() == "selected", F.struct("job_db_name", "zone_name")
            )
            label_columns = label["job_db_name"].alias("db_name"), label[
                "zone_name"
            ].alias("zone_name")
            return fleet.with_settings(origins).select(*label_columns, "row.*")

        is_insert = envelopes.is_change_event("c") & F.col("schema_name").isNotNull()
        origin = F.when(
            is_insert, F.struct("job_id", "schema_name", "table_name")
        ).alias("origin")
        return cls(
            _decode_into_lanes(feed, [origin]), settings, "origin", apply_selection
        )

    @classmethod
    def of_inserts(cls, feed: DataFrame, settings: JobSettings) -> Intake:
        """Like :meth:`of_selected` for all inserts, but without a quarantine, so most other messages aren't parsed."""
        candidates = feed.withColumn(
            "envelope", F.when(envelopes.may_contain_any("c"), F.col("envelope"))
        )
        db_name = F.when(envelopes.is_change_event("c"), F.col("db_name")).alias(
            "db_name"
        )
        messages = envelopes.parse_envelopes(candidates).select("arrived_at", db_name)
        return cls(
            route_to_lanes(
                messages.withColumn("reason", F.lit(None).cast("string")),
                messages.columns,
            ),
            settings,
        )

    def stream(self) -> DataFrame:
        """Stream the intake, adding ``taken_us``: each batch's wall-clock ingestion time in epoch microseconds."""
        jvm.make_dirs(self.spark, self.path)
        df = (
            file_stream_reader(self.spark, None).schema(self._schema).parquet(self.path)
        )
        return df.withColumn(
            "taken_us", F.substring_index("batch", "_", -1).cast("bigint")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.path)


def _decode_into_lanes(feed: DataFrame, columns: Sequence[Column]) -> DataFrame:
    return route_to_lanes(
        envelopes.parse_envelopes(feed), ["arrived_at", *columns], RAW_MESSAGE_COLUMNS
    )


def _aggregate_by_second(df: DataFrame, key: str) -> DataFrame:
    """Pre-aggregate selected events per key and second. This is safe because windows and gaps are whole seconds."""
    aggregations = {"first_at": F.min, "arrived_at": F.max, "message_count": F.sum}
    arrival_second = times.truncate("arrived_at", times.SECOND)
    time_bucket = F.when(F.col("lane") != ACCEPTED, F.col("arrived_at")).when(
        F.col(key).isNotNull(), arrival_second
    )
    grouped = df.groupBy(
        *(name for name in df.columns if name not in aggregations),
        time_bucket.alias("stretch"),
    )
    return grouped.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    ).drop("stretch")


def read_intake(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """Read everything a job has ingested so far. An empty intake has only the columns common to all jobs."""
    path = settings.output_path(INTAKE)
    has_rows = jvm.glob_paths(spark, f"{path}/{{lane=*,batch=*/lane=*}}")
    return (spark.read if has_rows else spark.read.schema(_COMMON_SCHEMA)).parquet(path)


def count_missing_batches(spark: SparkSession, settings: JobSettings) -> int:
    """Count the batches missing from the intake, up to its latest batch ID."""
    batch_dirs = jvm.glob_paths(spark, f"{settings.output_path(INTAKE)}/batch=*")
    batch_ids = [
        int(batch_dir.rpartition("=")[2].partition("_")[0]) for batch_dir in batch_dirs
    ]
    return max(batch_ids, default=-1) + 1 - len(batch_ids)


def list_quarantine(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """List a streaming job's quarantined messages with their rejection reasons."""
    return filter_lane(read_intake(spark, settings), QUARANTINE)
