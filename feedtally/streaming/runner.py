"""Start, monitor and restart the streaming queries of a job."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedtally import jvm
from feedtally.config import ConfigError, JobSettings
from feedtally.session import session_conf
from feedtally.workspace import computed_once, is_local

log = logging.getLogger(__name__)

# Merge sessions within each partition first, so a hot key shuffles partial sessions instead of all its rows.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# A watermark takes effect in the next micro-batch, which must run even if there is no new input.
_NO_DATA_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}

# Windows aggregate the intake's per-second counts, so a few state stores are enough in local mode.
_LOCAL_WINDOW_STATE_STORES = 2

_POLLS_PER_TRIGGER = 10
_ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class Step:
    """One streaming query of a job and the Spark configuration it needs.

    A step is stateful if it sets ``on_job_clock`` (the job clock closes its windows) or ``remembers`` (any other state).
    """

    name: str
    writer: DataStreamWriter
    conf: Mapping[str, str] = field(default_factory=dict)
    on_job_clock: bool = False
    remembers: bool = False


def run_job(spark: SparkSession, settings: JobSettings, *steps: Step) -> None:
    """Run the steps, restarting from their checkpoints on failure up to ``settings.restarts`` times.

    Each step drains its backlog before the next starts. The final step, which closes windows, therefore receives the
    whole backlog at once, regardless of how it was ordered and batched upstream. With ``settings.follow``, all steps
    then run concurrently until one is stopped.
    """
    for step in steps:
        _ensure_checkpoint_consistency(spark, settings, step.name)
    *upstream_steps, final_step = steps
    for attempt in range(settings.restarts + 1):
        try:
            for step in upstream_steps:
                _run_steps(spark, settings, [step], follow=False)
            _run_steps(
                spark,
                settings,
                steps if settings.follow else [final_step],
                settings.follow,
            )
            return
        except StreamingQueryException:
            if attempt == settings.restarts:
                raise
            log.warning(
                "job failed; restart %d of %d",
                attempt + 1,
                settings.restarts,
                exc_info=True,
            )
            time.sleep(settings.restart_delay_seconds)


def make_batch_handler(
    write: Callable[[DataFrame, int], None],
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that applies ``transform`` and calls ``write`` if the result is non-empty.

    Spark commits a stateful query's state only if the batch is fully computed, even when a replay writes nothing.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(transform(batch_df)) as (cached_df, row_count):
            if row_count:
                write(cached_df.coalesce(1 + row_count // _ROWS_PER_FILE), batch_id)

    return handle_batch


def _ensure_checkpoint_consistency(
    spark: SparkSession, settings: JobSettings, step_name: str
) -> None:
    """Fail if the checkpoint and output folder don't match, as batches would be skipped as already written or read."""
    checkpoint = settings.checkpoint_path(step_name)
    marker_path = settings.output_path(f"_started/{step_name}")
    if jvm.glob_paths(spark, marker_path):
        if not jvm.glob_paths(spark, checkpoint):
            raise ConfigError(
                f"{settings.folder} was not written from the checkpoint {checkpoint}; use a new folder"
            )
    elif jvm.glob_paths(spark, f"{checkpoint}/commits"):
        raise ConfigError(
            f"the checkpoint {checkpoint} belongs to another folder than {settings.folder}"
        )
    else:
        jvm.make_dirs(spark, checkpoint)
        jvm.make_dirs(spark, marker_path)


def _run_steps(
    spark: SparkSession, settings: JobSettings, steps: Sequence[Step], follow: bool
) -> None:
    monitors: list[_QueryMonitor] = []
    try:
        for step in steps:
            waits_for_clock = (
                step.on_job_clock and settings.clock == "wall" and not follow
            )
            query = _start_query(spark, settings, step, paced=follow or waits_for_clock)
            monitors.append(_QueryMonitor(step.name, query, waits_for_clock))
        while not any(
            monitor.is_done(settings.trigger_seconds / _POLLS_PER_TRIGGER)
            for monitor in monitors
        ):
            pass
    finally:
        for monitor in monitors:
            monitor.query.stop()


def _start_query(
    spark: SparkSession, settings: JobSettings, step: Step, paced: bool
) -> StreamingQuery:
    conf = {**_NO_DATA_BATCHES_CONF, **step.conf}
    if partitions := _shuffle_partitions(spark, settings, step):
        conf["spark.sql.shuffle.partitions"] = str(partitions)
    interval = f"{int(settings.trigger_seconds * 1_000)} milliseconds"
    writer = step.writer.option(
        "checkpointLocation", settings.checkpoint_path(step.name)
    )
    # A query copies the session configuration at startup, so the overrides are only needed while it starts.
    with session_conf(spark, conf):
        return (
            writer.trigger(processingTime=interval)
            if paced
            else writer.trigger(availableNow=True)
        ).start()


def _shuffle_partitions(
    spark: SparkSession, settings: JobSettings, step: Step
) -> int | None:
    """Return the step's shuffle partition count, or None to use the session's.

    Stateful shuffles are not coalesced, and every partition writes files in every batch.
    """
    if settings.state_partitions and (step.on_job_clock or step.remembers):
        return settings.state_partitions
    if not is_local(spark):
        return None
    return (
        _LOCAL_WINDOW_STATE_STORES
        if step.on_job_clock
        else spark.sparkContext.defaultParallelism
    )


@dataclass
class _QueryMonitor:
    """Tracks a query's progress. A query waiting on the wall clock is done once it has no open windows."""

    name: str
    query: StreamingQuery
    until_state_is_empty: bool
    batches_seen: int = 0
    last_batch: int = -1
    open_windows: int = 0

    def is_done(self, timeout_seconds: float) -> bool:
        terminated = self.query.awaitTermination(timeout_seconds)
        last_progress = self.query.lastProgress
        if last_progress is not None and last_progress.batchId > self.last_batch:
            self._read_progress()
        # The first batch may only be a replay after a failure; by the second, all input has been read.
        return terminated or (
            self.until_state_is_empty
            and self.batches_seen > 1
            and not self.open_windows
        )

    def _read_progress(self) -> None:
        for progress in self.query.recentProgress:
            if (
                progress.batchId <= self.last_batch
                or "addBatch" not in progress.durationMs
            ):
                continue
            self.last_batch = progress.batchId
            self.batches_seen += 1
            self.open_windows = sum(
                operator.numRowsTotal for operator in progress.stateOperators
            )
            if dropped_count := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                log.warning(
                    "%s: batch %d had messages for %d windows that were already closed;"
                    " the intake keeps them for a recount, and a greater lateness_seconds would wait for them",
                    self.name,
                    progress.batchId,
                    dropped_count,
                )
