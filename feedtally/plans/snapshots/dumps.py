"""Direct dumps of source tables, used as a fallback for missing or incomplete snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally import jvm
from feedtally.config import Config
from feedtally.plans.decoding.typed_tables import get_column_types
from feedtally.sinks.folders import table_path
from feedtally.sources.database import as_dump_rows, read_source_table
from feedtally.sources.tables import read_table


def dump_source_table(
    spark: SparkSession,
    config: Config,
    database: str,
    schema_name: str,
    table_name: str,
    out_dir: str,
    key: Sequence[str] = (),
) -> DataFrame:
    """Read a source database table and append its rows to ``table_dump``, with IDs above the current maximum.

    Decimals use the scale declared in ``source_columns`` under ``out_dir``, defaulting to a scale of 2.
    """
    path = table_path(spark, out_dir, "table_dump")
    first_id = 0
    if jvm.glob_paths(spark, path):
        (first_id,) = (
            read_table(spark, out_dir, "table_dump")
            .agg(F.coalesce(F.max("dump_id") + 1, F.lit(0)))
            .first()
        )
    column_types = {}
    if jvm.glob_paths(spark, table_path(spark, out_dir, "source_columns")):
        column_types = get_column_types(
            read_table(spark, out_dir, "source_columns"), schema_name, table_name
        )
    source_df = read_source_table(
        spark, config.require("source_database"), schema_name, table_name, key
    )
    as_dump_rows(
        source_df, database, schema_name, table_name, column_types, key, first_id
    ).write.mode("append").parquet(path)
    return read_table(spark, out_dir, "table_dump").filter(F.col("dump_id") >= first_id)
