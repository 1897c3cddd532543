"""Test helpers for simulating crashes and stopping streaming jobs."""

from __future__ import annotations

import shutil
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from feedtally.config import JobSettings


def simulate_crash_before_commit(settings: JobSettings) -> JobSettings:
    """Return settings pointing to a checkpoint copy in which each query's last batch is written but uncommitted."""
    source = Path(settings.checkpoint_path(""))
    target = source.with_name(source.name + "-crashed")

    def get_last_commit_files(directory: str, names: list[str]) -> list[str]:
        if Path(directory).name != "commits":
            return []
        last_batch_id = max(filter(str.isdigit, names), key=int)
        return [
            name for name in names if name.lstrip(".").split(".")[0] == last_batch_id
        ]

    shutil.copytree(source, target, ignore=get_last_commit_files)
    return replace(settings, checkpoint=str(target))


@contextmanager
def following(
    spark: SparkSession, job: Callable[[], object]
) -> Iterator[Callable[[Callable[[], object]], None]]:
    """Run a streaming job in the background until the block exits, yielding a function that polls for a condition."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)

        def wait_until(condition: Callable[[], object]) -> None:
            deadline = time.monotonic() + 120
            while not condition():
                assert not future.done(), f"the job ended with {future.exception()!r}"
                assert time.monotonic() < deadline, "the condition never came true"
                time.sleep(0.2)

        try:
            yield wait_until
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.1)
        future.result()
