"""Readers for archived input tables, each a Parquet file or directory ``<name>.parquet`` in a common data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedtally import jvm
from feedtally.operators.envelopes import HEADER_TYPES
from feedtally.operators.windows import COUNT_COLUMNS

# Marker in a table's directory indicating that its messages are stored with decoded header columns.
DECODED_MARKER = "_decoded"

_PARCEL_SCHEMA = (
    "struct<parcel_no string, status string, weight_kg double, fee decimal(10,2), due_on date,"
    " marks array<string>, note string>"
)

SCHEMAS = {
    "change_feed": "message_id bigint, job_id bigint, arrived_at timestamp_ntz, row_key string, envelope string",
    "change_records": "record_id bigint, arrived_at timestamp_ntz, record_json string",
    "parcel_changes": (
        "change_id bigint, arrived_at timestamp_ntz, op string,"
        " origin struct<db_name string, table_name string, committed_at timestamp_ntz, lsn bigint>,"
        f" before_image {_PARCEL_SCHEMA}, after_image {_PARCEL_SCHEMA}"
    ),
    "table_dump": (
        "dump_id bigint, db_name string, schema_name string, table_name string, row_key string, row_json string,"
        " dumped_at timestamp_ntz"
    ),
    "count_history": (
        "db_name string, window_start string, window_end string, insert_count int, emitted_at string, sink_type string"
    ),
    "capture_jobs": (
        "job_id bigint, db_name string, slot_name string, schema_list array<string>, table_list array<string>,"
        " host_zone string"
    ),
    "source_columns": (
        "column_id bigint, schema_name string, table_name string, column_name string, data_type string,"
        " is_nullable boolean, is_key boolean"
    ),
    "topic_records": (
        "record_id bigint, topic string, partition int, offset bigint, timestamp timestamp_ntz, key string,"
        " value string, delivery_no int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_schema(spark, data_dir, name)).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_feed")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``count_history`` with its stored schema, since a repair may widen the count type to avoid overflow."""
    return spark.read.parquet(f"{data_dir}/count_history.parquet").select(
        *COUNT_COLUMNS
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream. For a directory, files added later are also processed, once each."""
    path = f"{data_dir}/{name}.parquet"
    if jvm.is_file(spark, path):
        # The file stream source rejects a single file path, but accepts a glob that matches only that file.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(_schema(spark, data_dir, name))
        .parquet(path)
    )


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "change_feed")


def _schema(spark: SparkSession, data_dir: str, name: str) -> str:
    header_types = (
        HEADER_TYPES
        if jvm.glob_paths(spark, f"{data_dir}/{name}.parquet/{DECODED_MARKER}")
        else {}
    )
    return ", ".join(
        [
            SCHEMAS[name],
            *(f"{column} {data_type}" for column, data_type in header_types.items()),
        ]
    )
