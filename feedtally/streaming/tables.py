"""Parquet tables that streaming queries append to."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from feedtally import jvm
from feedtally.config import JobSettings
from feedtally.streaming.runner import Step


class StreamedTable:
    """A Parquet table in a job's output folder, with the ``step`` that appends ``rows`` to it exactly once.

    Spark lists committed files in a manifest, so Spark readers never see output from failed tasks.
    The ``partition_by`` columns must come last in ``rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        settings: JobSettings,
        name: str,
        partition_by: Sequence[str] = (),
        **step_options: Any,
    ) -> None:
        self.spark = rows.sparkSession
        self._schema = rows.schema
        self.path = settings.output_path(name)
        writer = (
            rows.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", self.path)
        )
        self.step = Step(name.removesuffix(".parquet"), writer, **step_options)

    def stream(self) -> DataFrame:
        jvm.make_dirs(self.spark, self.path)
        return self.spark.readStream.schema(self._schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.path)
