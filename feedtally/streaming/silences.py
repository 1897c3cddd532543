"""Alerts on capture jobs that stop sending messages.

All state is stored in two tables. ``job_activity`` has one row per capture job, with its first and last message times
and its open alert, if any. ``closed_silences`` holds silences that have ended; each batch writes only those it closes,
shortens or retracts. Neither table depends on the order in which messages are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.config import JobSettings
from feedtally.functions import times
from feedtally.sinks.versioned import KeyedTable, OverwriteTable
from feedtally.sources.tables import read_table, stream_feed
from feedtally.streaming.clock import get_clock_timestamps
from feedtally.streaming.runner import Step, make_batch_handler, run_job
from feedtally.workspace import computed_once

_SILENCE_SCHEMA = "job_id bigint, from_us bigint, until_us bigint"
_ACTIVITY_SCHEMA = f"{_SILENCE_SCHEMA}, state string, first_us bigint, last_us bigint"


def watch_for_silence(
    feed: DataFrame,
    capture_jobs: DataFrame,
    settings: JobSettings,
    limit_seconds: int = 6 * 3_600,
) -> DataFrame:
    """Record one alert for each gap of more than ``limit_seconds`` in a job's messages, and return all alerts.

    An alert is "ongoing" as soon as the limit is exceeded, as measured by other jobs' messages or the wall clock, and
    "resumed" once the job sends again. A listed job with no messages is "never_seen". Late data can still shorten or
    retract an alert. A wall-clock tick causes a write only if it raises an alert.
    """
    spark = feed.sparkSession
    limit_us = limit_seconds * times.SECOND
    activity_table = OverwriteTable(
        spark, settings.output_path("job_activity"), _ACTIVITY_SCHEMA
    )
    silence_table = KeyedTable(
        spark,
        settings.output_path("closed_silences"),
        _SILENCE_SCHEMA,
        ["job_id", "from_us"],
    )
    messages, timestamp_us = get_clock_timestamps(feed, settings)

    def aggregate_spans(batch_df: DataFrame) -> DataFrame:
        """Keep each job's first and last timestamp per limit-sized bucket, as no gap within one can exceed the limit."""
        buckets = batch_df.groupBy(
            "job_id", times.floor_to_multiple("at_us", limit_us).alias("stretch")
        )
        return buckets.agg(
            F.min("at_us").alias("first_us"), F.max("at_us").alias("last_us")
        ).drop("stretch")

    def update_tables(spans: DataFrame, batch_id: int) -> None:
        (earliest_us,) = (
            spans.filter(F.col("job_id").isNotNull()).agg(F.min("first_us")).first()
        )
        if earliest_us is not None:
            # Upsert silences first: until they are committed, a replay must see the pre-batch activity table.
            affected_silences = silence_table.read().filter(
                F.col("until_us") > earliest_us
            )
            make_batch_handler(silence_table.upsert)(
                _compute_silence_updates(
                    spans, activity_table.read(), affected_silences, limit_us
                ),
                batch_id,
            )
        with computed_once(
            _merge_activity(spans, activity_table.read(), capture_jobs)
        ) as (jobs, _):
            updated_activity = _with_open_alerts(jobs, limit_us)
            state_changed = ~F.col("state").eqNullSafe(F.col("earlier_state"))
            if (
                earliest_us is not None
                or not activity_table.versions
                or not updated_activity.filter(state_changed).isEmpty()
            ):
                activity_table.replace(updated_activity.coalesce(1), batch_id)

    writer = messages.select(
        "job_id", timestamp_us.alias("at_us")
    ).writeStream.foreachBatch(make_batch_handler(update_tables, aggregate_spans))
    run_job(spark, settings, Step("silence_alerts", writer))
    open_alerts = activity_table.read().drop("first_us", "last_us")
    alerts = (
        silence_table.read()
        .withColumn("state", F.lit("resumed"))
        .unionByName(open_alerts)
    )
    bounds = (
        times.from_epoch_micros(f"{bound}_us").alias(f"silent_{bound}")
        for bound in ("from", "until")
    )
    return alerts.dropna().select("job_id", *bounds, "state")


def _compute_silence_updates(
    spans: DataFrame, activity: DataFrame, affected_silences: DataFrame, limit_us: int
) -> DataFrame:
    """Return the closed silences that new ``spans`` create, shorten or retract. Retractions have a null ``until_us``.

    A job's previous activity is treated as a single span, split by ``affected_silences``.
    """
    job_bounds = activity.select("job_id", "first_us", "last_us").dropna()
    starts = job_bounds.select(
        "job_id", F.lit(None).alias("from_us"), F.col("first_us").alias("until_us")
    )
    ends = job_bounds.select("job_id", "last_us", F.lit(None))
    next_gap_start = F.lead("from_us").over(
        Window.partitionBy("job_id").orderBy("from_us")
    )
    existing_spans = (
        affected_silences.union(starts)
        .union(ends)
        .select("job_id", "until_us", next_gap_start)
    )

    preceding_window = (
        Window.partitionBy("job_id")
        .orderBy("first_us")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = F.max("last_us").over(preceding_window).alias("from_us")
    gaps = (
        spans.union(existing_spans)
        .dropna()
        .select("job_id", gap_start, F.col("first_us").alias("until_us"))
    )
    silences = gaps.filter(F.col("until_us") - F.col("from_us") > limit_us)
    joined = silences.join(
        affected_silences.withColumnRenamed("until_us", "stored_us"),
        ["job_id", "from_us"],
        "full",
    )
    return joined.filter(~F.col("until_us").eqNullSafe(F.col("stored_us"))).drop(
        "stored_us"
    )


def _merge_activity(
    spans: DataFrame, activity: DataFrame, capture_jobs: DataFrame
) -> DataFrame:
    """Merge new spans into each job's stored activity. Wall-clock ticks are grouped under a null ``job_id``."""
    combined = spans.unionByName(activity, allowMissingColumns=True)
    return (
        combined.unionByName(capture_jobs.select("job_id"), allowMissingColumns=True)
        .groupBy("job_id")
        .agg(F.min("first_us"), F.max("last_us"), F.max("state"))
        .toDF("job_id", "first_us", "last_us", "earlier_state")
    )


def _with_open_alerts(jobs: DataFrame, limit_us: int) -> DataFrame:
    feed_start, now = (
        F.lit(bound).cast("bigint")
        for bound in jobs.agg(F.min("first_us"), F.max("last_us")).first()
    )
    silent_since = F.coalesce("last_us", feed_start)
    state = F.when(
        now - silent_since > limit_us,
        F.when(F.col("last_us").isNull(), "never_seen").otherwise("ongoing"),
    )
    return jobs.withColumns({"from_us": silent_since, "until_us": now, "state": state})


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a capture job sends nothing for over six hours, since a dead job writes no counts at all."""
    jobs = read_table(spark, data_dir, "capture_jobs")
    return watch_for_silence(
        stream_feed(spark, data_dir), jobs, JobSettings.fresh(spark, "silence-alerts")
    )
