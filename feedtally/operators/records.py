"""Change records: the JSON interchange format for consumers, and the typed change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.json_rows import UNLIMITED_JSON_OPTIONS, parse_object

# The detail columns that must be parsed for the change log.
LOG_DETAIL_COLUMNS = ("commit_us", "tx_id", "lsn")


def record_json(data: Column | None = None) -> Column:
    """Serialize an event as a JSON change record with ``database``, ``table``, ``type`` and nested ``data``.

    ``data`` defaults to the event's raw after image.
    """
    data = envelopes.image() if data is None else data
    header = F.struct(
        F.col("db_name").alias("database"),
        F.col("table_name").alias("table"),
        envelopes.change_type().alias("type"),
    )
    return F.concat(
        F.rtrim(F.to_json(header), F.lit("}")), F.lit(',"data":'), data, F.lit("}")
    )


def deserialize_records(records: DataFrame) -> DataFrame:
    """Parse serialized change records, adding their three header fields and the number of fields in ``data``."""
    schema = "database string, table string, type string, data map<string,string>"
    parsed = F.from_json("record_json", schema, UNLIMITED_JSON_OPTIONS)
    return records.withColumn("record", parsed).select(
        *records.drop("record_json").columns,
        F.col("record.database").alias("db_name"),
        F.col("record.table").alias("table_name"),
        F.col("record.type").alias("change_type"),
        F.size("record.data").alias("data_members"),
        "record_json",
    )


def change_log_columns() -> list[Column | str]:
    """Return the columns of the typed change log. Events must include ``LOG_DETAIL_COLUMNS``."""
    return [
        "message_id",
        "arrived_at",
        *envelopes.TABLE_KEY,
        envelopes.change_type().alias("change_type"),
        times.from_epoch_micros("commit_us").alias("committed_at"),
        "tx_id",
        "lsn",
        envelopes.image().alias("data"),
    ]


def validate_records(records: DataFrame) -> DataFrame:
    """Return every relayed change record with its parsed header and a rejection ``reason`` (null if valid)."""
    reason = F.when(~F.col("is_object").eqNullSafe(True), "malformed").when(
        F.col("parsed.type").isNull(), "no_type"
    )
    return parse_object(
        records, "record_json", "database string, table string, type string"
    ).select(
        *records.columns,
        reason.alias("reason"),
        F.col("parsed.database").alias("db_name"),
        F.col("parsed.table").alias("table_name"),
        F.col("parsed.type").alias("change_type"),
    )
