"""Extract individual source tables from the multi-table feed, with typed columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.columns import with_pushdown_barrier
from feedtally.functions.encodings import decode
from feedtally.operators import envelopes
from feedtally.operators.json_rows import with_member_map
from feedtally.plans.replication.mirror import extract_logged_changes, restore_rows
from feedtally.sources.tables import read_feed, read_table
from feedtally.workspace import stage

# The columns of the invoice table and their catalog types.
INVOICE_COLUMNS = {
    "id": "bigint",
    "account_id": "bigint",
    "status": "text",
    "amount": "numeric(12,2)",
    "due_on": "date",
    "created_at": "timestamp",
    "note": "text",
}


def with_typed_row(
    df: DataFrame, payload: Column, column_types: Mapping[str, str]
) -> DataFrame:
    """Decode the JSON object ``payload`` into a ``row`` struct using ``column_types`` (name to catalog type)."""
    tokens = F.array(
        *(F.try_element_at("_members", F.lit(name)) for name in column_types)
    )
    fields = (
        decode(F.col("_values")[i], dtype).alias(name)
        for i, (name, dtype) in enumerate(column_types.items())
    )
    return (
        with_member_map(df, "_members", payload)
        .withColumn("_values", with_pushdown_barrier(tokens))
        .select(*df.columns, F.struct(*fields).alias("row"))
    )


def get_column_types(
    catalog: DataFrame, schema_name: str, table_name: str
) -> dict[str, str]:
    """Return a table's column types in catalog order. Only that table's entries are collected to the driver."""
    table_columns = catalog.filter(_is_table(schema_name, table_name)).select(
        "column_id", "column_name", "data_type"
    )
    return {name: data_type for _, name, data_type in sorted(table_columns.collect())}


def decode_table(
    feed: DataFrame, schema_name: str, table_name: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Return a table's read, insert and update events, each with a typed ``row`` struct."""
    events = envelopes.get_change_events(
        feed.filter(envelopes.may_contain_any([table_name])), "rcu"
    )
    return with_typed_row(
        events.filter(_is_table(schema_name, table_name)),
        envelopes.image(),
        column_types,
    )


def invoice_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract invoices from the feed, with typed decimal, date and timestamp columns."""
    invoices = decode_table(
        read_feed(spark, data_dir),
        envelopes.DEFAULT_SCHEMA,
        "invoices",
        INVOICE_COLUMNS,
    )
    return invoices.select("message_id", "db_name", "row.*").withColumnRenamed(
        "id", "invoice_id"
    )


def typed_table_rows(
    spark: SparkSession,
    data_dir: str,
    schema_name: str = envelopes.DEFAULT_SCHEMA,
    table_name: str = "accounts",
) -> DataFrame:
    """Return the current rows of a source table across all databases, using the catalog schema."""
    feed = read_feed(spark, data_dir)
    is_table = _is_table(schema_name, table_name)
    events = envelopes.get_table_events(
        feed.filter(envelopes.may_contain_any([table_name])), having=["lsn"]
    ).filter(is_table)
    current = restore_rows(
        stage(extract_logged_changes(events)),
        read_table(spark, data_dir, "table_dump").filter(is_table),
    )
    column_types = get_column_types(
        read_table(spark, data_dir, "source_columns"), schema_name, table_name
    )
    return with_typed_row(current, F.col("data"), column_types).select(
        "db_name", "row_key", "row.*"
    )


def _is_table(schema_name: str, table_name: str) -> Column:
    return (F.col("schema_name") == schema_name) & (F.col("table_name") == table_name)
