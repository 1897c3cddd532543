"""Payload profiling: values, types, schema drift and column-level changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions import json_text
from feedtally.functions.columns import map_lookup
from feedtally.functions.encodings import JSON_KINDS
from feedtally.functions.json_equality import json_equals
from feedtally.operators import envelopes
from feedtally.operators.envelopes import TABLE_KEY
from feedtally.operators.json_rows import with_member_map
from feedtally.operators.skew import with_scans, sum_before
from feedtally.sources.tables import read_feed, read_table


def _with_image(events: DataFrame, name: str) -> DataFrame:
    """Add the ``before`` or ``after`` image as a map from column name to JSON token."""
    return with_member_map(events, name, envelopes.image(name))


def explode_after_images(feed: DataFrame) -> DataFrame:
    """Return one row per event and after-image column."""
    fields = _with_image(envelopes.get_change_events(feed), "after").select(
        "message_id", "table_name", F.explode("after").alias("column_name", "token")
    )
    token = F.col("token")
    parsed_fields = fields.withColumns(
        {"value_kind": json_text.kind(token), "value_text": json_text.plain_text(token)}
    )
    return parsed_fields.drop("token")


def after_image_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode payloads into column-value pairs so they can be queried without knowing their schemas."""
    return explode_after_images(read_feed(spark, data_dir))


def validate_against_catalog(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count events that violate the catalog schema, per table, column and violation type.

    Events are pre-aggregated by shape (field names and JSON types). Each table has few distinct shapes, so the
    catalog is joined to those instead of to every event.
    """
    shape = F.map_entries(
        F.transform_values("after", lambda _, token: json_text.kind(token))
    )
    events = envelopes.get_table_events(feed, after_type="struct<>").filter(
        F.col("after").isNotNull()
    )
    shape_counts = (
        _with_image(events, "after")
        .groupBy(*TABLE_KEY, shape.alias("shape"))
        .agg(F.count("*").alias("event_count"), F.min("arrived_at").alias("first_seen"))
    )
    rule = F.struct(
        map_lookup(F.substring_index("data_type", "(", 1), JSON_KINDS).alias("kind"),
        "is_nullable",
    )
    table_rules = catalog.groupBy("schema_name", "table_name").agg(
        F.map_from_entries(F.collect_set(F.struct("column_name", rule))).alias("rules")
    )

    def classify_violation(_: Column, json_type: Column, expected: Column) -> Column:
        return (
            F.when(expected.isNull(), "unknown_column")
            .when(json_type.isNull(), "missing_column")
            .when(json_type == "null", F.when(~expected["is_nullable"], "null_value"))
            .when(json_type != expected["kind"], "wrong_type")
        )

    violations = F.map_zip_with(
        F.map_from_entries("shape"), "rules", classify_violation
    )
    return (
        shape_counts.join(table_rules, ["schema_name", "table_name"])
        .select(
            *TABLE_KEY,
            "event_count",
            "first_seen",
            F.explode(violations).alias("column_name", "problem"),
        )
        .filter(F.col("problem").isNotNull())
        .groupBy(*TABLE_KEY, "column_name", "problem")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def payload_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift from the catalog: added or dropped columns, type mismatches and unexpected nulls."""
    return validate_against_catalog(
        read_feed(spark, data_dir), read_table(spark, data_dir, "source_columns")
    )


def discover_schema_versions(feed: DataFrame) -> DataFrame:
    """Return each table's distinct column sets, versioned in order of first arrival."""
    column_sets = (
        envelopes.get_table_events(feed, after_type="map<string,string>")
        .filter(F.size("after") > 0)
        .groupBy(*TABLE_KEY, F.sort_array(F.map_keys("after")).alias("column_names"))
        .agg(
            F.count("*").alias("event_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            F.min("message_id").alias("first_message"),
        )
    )
    # A table with optional fields can have nearly as many column sets as events.
    numbered = with_scans(
        column_sets,
        TABLE_KEY,
        ["first_seen", "first_message"],
        earlier=sum_before(F.lit(1)),
    )
    version = (F.coalesce("earlier", F.lit(0)) + 1).cast("int")
    return numbered.select(
        *TABLE_KEY,
        version.alias("version"),
        "column_names",
        "event_count",
        "first_seen",
        "last_seen",
    )


def payload_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's schema versions from its events, and report when each was in use."""
    return discover_schema_versions(read_feed(spark, data_dir))


def count_column_changes(feed: DataFrame) -> DataFrame:
    """Count value changes between the before and after images of updates, for columns present in both."""
    pairs = F.map_zip_with(
        "before",
        "after",
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    updates = envelopes.get_table_events(feed, "u").filter(
        envelopes.image("before") != "{}"
    )
    old, new = F.col("pair.old"), F.col("pair.new")
    return (
        _with_image(_with_image(updates, "before"), "after")
        .select(*TABLE_KEY, F.explode(pairs).alias("column_name", "pair"))
        .filter(old.isNotNull() & new.isNotNull())
        .groupBy(*TABLE_KEY, "column_name")
        .agg(
            F.count("*").alias("compared_count"),
            F.count_if(~json_equals(old, new)).alias("changed_count"),
            F.count_if((old != "null") & (new == "null")).alias("nulled_count"),
        )
    )


def updated_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often updates change each column, to find noisy columns worth excluding from capture."""
    return count_column_changes(read_feed(spark, data_dir))
