"""Writers for plain Parquet tables compatible with any reader. Stored data is never deleted."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedtally import jvm
from feedtally.workspace import new_folder


def write_table(
    df: DataFrame, out_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new table ``name`` in ``out_dir`` (default: the shared directory) and read it back."""
    path = table_path(df.sparkSession, out_dir, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_date_partitions(
    df: DataFrame, path: str, date_column: str, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Overwrite an inclusive range of ``date_column`` partitions at ``path`` with ``df`` and return the table.

    Partitions in the range with no new rows become empty. New partitions are staged first, so a failed write leaves
    the table unchanged, and an interrupted swap can be recovered by rerunning. Replaced partitions are retained
    under ``_reruns``, which readers ignore.
    """
    spark = df.sparkSession
    run_dir = f"{path}/_reruns/{uuid.uuid4().hex}"
    writer = df.hint("rebalance", date_column).write.partitionBy(date_column)

    def list_partition_dates(directory: str) -> list[str]:
        return [
            partition_path.rpartition("=")[2]
            for partition_path in jvm.glob_paths(spark, f"{directory}/{date_column}=*")
        ]

    if jvm.glob_paths(spark, path):
        writer.parquet(f"{run_dir}/new")
        for day in list_partition_dates(path):
            if first_day <= dt.date.fromisoformat(day) <= last_day:
                jvm.move(
                    spark,
                    f"{path}/{date_column}={day}",
                    f"{run_dir}/replaced/{date_column}={day}",
                )
        for day in list_partition_dates(f"{run_dir}/new"):
            jvm.move(
                spark,
                f"{run_dir}/new/{date_column}={day}",
                f"{path}/{date_column}={day}",
            )
    else:
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def table_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir}/{name}.parquet" if out_dir else new_folder(spark, name)
