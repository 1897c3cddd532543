"""Decode envelopes with an embedded schema, ``{"schema": ..., "payload": ...}``, without a catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions import json_text
from feedtally.functions.columns import with_pushdown_barrier, let
from feedtally.functions.encodings import decode_decimal_string
from feedtally.operators import envelopes
from feedtally.operators.json_rows import with_member_map
from feedtally.operators.lanes import ACCEPTED, filter_lane, route_to_lanes
from feedtally.operators.records import record_json
from feedtally.operators.skew import join_lookup
from feedtally.sinks.folders import write_table
from feedtally.sources.tables import read_table
from feedtally.workspace import stage

# Quarantine reason for an otherwise valid event that has no embedded schema.
NO_SCHEMA = "no_schema"


def decode_with_embedded_schema(records: DataFrame) -> DataFrame:
    """Decode topic records into change records in the accepted lane, with their ``declared`` column names and types.

    For reads, inserts and updates, ``data`` contains exactly the declared columns. Missing or null values use the
    column default. Decimals become full-precision numbers, or null if they cannot be decoded. Messages that are
    invalid or have no schema are quarantined unchanged.

    Messages share a small number of schemas, so each distinct schema is parsed once and joined back on its hash.
    """
    has_after_image = envelopes.is_change_event("rcu") & F.col("after").isNotNull()
    is_event = F.col("reason").isNull()
    events = stage(
        _with_embedded_schema(records)
        .withColumns(
            {
                "after": F.when(has_after_image, envelopes.image()),
                "layout": F.sha2("schema", 256),
            }
        )
        .withColumn("value", F.when(~is_event, F.col("value")))
        .drop("envelope", "row_key")
    )
    schemas = events.select("layout", "schema").distinct()
    parsed_schemas = schemas.select(
        "layout", _parse_declared_columns(F.col("schema")).alias("columns")
    )
    events_with_columns = join_lookup(events.drop("schema"), parsed_schemas, ["layout"])

    rows = with_member_map(events_with_columns, "members", F.col("after"))
    columns = F.when(F.col("after").isNotNull(), F.col("columns"))
    data = F.concat(
        F.lit("{"),
        F.concat_ws(",", F.transform(columns, _format_json_member)),
        F.lit("}"),
    )
    types = F.transform(
        columns,
        lambda column: F.struct(
            column["name"].alias("name"), column["type"].alias("type")
        ),
    )
    record = F.when(is_event, record_json(data)).alias("record_json")
    output_columns = [
        "record_id",
        "arrived_at",
        "db_name",
        "table_name",
        record,
        types.alias("declared"),
    ]
    return route_to_lanes(rows, output_columns, ["value"])


def _with_embedded_schema(records: DataFrame) -> DataFrame:
    """Parse each record's envelope and add its embedded ``schema`` as JSON text, or ``{}`` if there is none."""
    messages = records.withColumnsRenamed({"timestamp": "arrived_at", "key": "row_key"})
    raw_envelope = F.col("value").alias("envelope")
    unwrapped = envelopes.unwrap_payloads(
        messages.select("record_id", "arrived_at", "row_key", "value", raw_envelope)
    )
    is_wrapped_event = F.col("reason").isNull() & (F.col("envelope") != F.col("value"))
    schema = F.when(
        is_wrapped_event, json_text.extract_object_member(F.col("value"), "schema")
    ).otherwise("{}")
    reason = F.coalesce("reason", F.when(F.col("schema") == "{}", NO_SCHEMA))
    parsed = envelopes.parse_envelopes(unwrapped, after_type="struct<>")
    return parsed.withColumn("schema", with_pushdown_barrier(schema)).withColumn(
        "reason", reason
    )


def _parse_declared_columns(schema: Column) -> Column:
    """Parse a schema's after-image columns. Defaults remain raw JSON tokens, to be decoded like any other value."""

    def parse_fields(entry: Column) -> Column:
        return F.transform(json_text.items(entry["fields"]), json_text.members)

    def parse_column(column: Column) -> Column:
        declared_type = json_text.unquote(column["type"])
        scale = json_text.unquote(
            json_text.members(column["parameters"])["scale"]
        ).try_cast("int")
        return F.struct(
            column["field"].alias("name_token"),
            json_text.unquote(column["field"]).alias("name"),
            declared_type.alias("type"),
            F.when(declared_type == "bytes", scale).alias("scale"),
            column["default"].alias("default"),
        )

    after = F.filter(
        parse_fields(json_text.members(schema)),
        lambda entry: json_text.unquote(entry["field"]) == "after",
    )
    return F.transform(parse_fields(F.get(after, 0)), parse_column)


def _format_json_member(column: Column) -> Column:
    def decode_token(raw_token: Column) -> Column:
        token = F.when(raw_token != "null", raw_token).otherwise(column["default"])
        return F.when(column["scale"].isNull(), token).otherwise(
            decode_decimal_string(token, column["scale"])
        )

    value = let(F.try_element_at("members", column["name"]), decode_token)
    return F.concat(column["name_token"], F.lit(":"), F.coalesce(value, F.lit("null")))


def schema_envelope_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write change records decoded with their embedded schemas, and return one row per record and column."""
    decoded = decode_with_embedded_schema(read_table(spark, data_dir, "topic_records"))
    records = filter_lane(
        write_table(decoded, out_dir, "declared_records", ["lane"]), ACCEPTED
    )
    rows = with_member_map(
        records, "data", json_text.extract_object_member(F.col("record_json"), "data")
    )
    values = rows.select(
        "record_id",
        "db_name",
        "table_name",
        F.inline(F.arrays_zip("declared", F.map_values("data"))),
    )
    return values.select(
        "record_id",
        "db_name",
        "table_name",
        F.col("declared.name").alias("column_name"),
        F.col("declared.type").alias("declared_type"),
        json_text.plain_text(values[-1]).alias("value_text"),
    )


def find_column_type_changes(records: DataFrame) -> DataFrame:
    """Find columns declared with more than one type or scale, with the event count and time range of each variant.

    Events are pre-aggregated by table and schema, so only distinct schemas are parsed.
    """
    column_key = [*envelopes.TABLE_KEY, "column_name"]
    time_range_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    return (
        _with_embedded_schema(records)
        .filter(F.col("reason").isNull())
        .withColumns(
            {"first_seen": F.col("arrived_at"), "last_seen": F.col("arrived_at")}
        )
        .groupBy(*envelopes.TABLE_KEY, "schema")
        .agg(F.count("*").alias("event_count"), *time_range_aggs)
        .select("*", F.inline(_parse_declared_columns(F.col("schema"))))
        .withColumnsRenamed({"name": "column_name", "type": "declared_type"})
        .groupBy(*column_key, "declared_type", "scale")
        .agg(F.sum("event_count").alias("event_count"), *time_range_aggs)
        .withColumn("declarations", F.count("*").over(Window.partitionBy(*column_key)))
        .filter(F.col("declarations") > 1)
        .drop("declarations")
    )


def declared_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose declared type or decimal scale changed, which consumers with a fixed schema would misread."""
    return find_column_type_changes(read_table(spark, data_dir, "topic_records"))
