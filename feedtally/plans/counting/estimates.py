"""Approximate row-level metrics, computed with mergeable sketches to avoid shuffling row keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.envelopes import ROW_KEY
from feedtally.sources.tables import read_feed

# 2**14 registers give a standard error of 0.8 percent.
REGISTER_BITS = 14

# Number of input partitions whose sketches are merged in one task before the final merge.
MERGE_FAN_IN = 512


def _filter_row_changes(feed: DataFrame) -> DataFrame:
    return envelopes.get_table_events(feed.filter(F.col("row_key").isNotNull()), "cud")


def estimate_changed_rows(feed: DataFrame) -> DataFrame:
    """Estimate distinct changed rows per database for each UTC day and trailing week from daily HyperLogLog sketches."""
    trailing_week = (
        Window.partitionBy("db_name")
        .orderBy(F.unix_date("arrival_day"))
        .rangeBetween(-6, 0)
    )
    return (
        _filter_row_changes(feed)
        .groupBy("db_name", times.to_date("arrived_at").alias("arrival_day"))
        .agg(
            F.count("*").alias("change_count"),
            F.hll_sketch_agg(F.xxhash64(*ROW_KEY), REGISTER_BITS).alias("sketch"),
        )
        .withColumns(
            {
                "rows_1d": F.least(F.hll_sketch_estimate("sketch"), "change_count"),
                "rows_7d": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(trailing_week)
                ),
            }
        )
        .drop("sketch")
    )


def approx_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rows changed per day and trailing week, which event counts overstate."""
    return estimate_changed_rows(read_feed(spark, data_dir))


def estimate_hot_rows(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find frequently changed rows using frequent-items sketches.

    The result includes every row with at least ``min_share`` of all changes and none with less than half of that.
    A sketch that tracks n items has an error of at most 3.5 / n of the total. It is sized for an error of a quarter of
    ``min_share``, and the reporting threshold is three quarters of ``min_share``.
    """
    max_items = F.lit(math.ceil(3.5 / (min_share / 4)))
    threshold = 0.75 * min_share
    merged = (
        _filter_row_changes(feed)
        .select(
            F.floor(F.spark_partition_id() / MERGE_FAN_IN).alias("branch"),
            F.to_json(F.array(*ROW_KEY)).alias("row"),
        )
        .groupBy("branch")
        .agg(
            F.count("*").alias("total"),
            F.call_function("approx_top_k_accumulate", "row", max_items).alias(
                "sketch"
            ),
        )
        # Group by a constant: a global aggregate emits a row even on empty input, and Spark fails to build its sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("total").alias("total"),
            F.call_function("approx_top_k_combine", "sketch", max_items).alias(
                "sketch"
            ),
        )
    )
    frequent_items = F.call_function("approx_top_k_estimate", "sketch", max_items)
    key_parts = F.from_json("item", "array<string>")
    return (
        merged.select("total", F.inline(frequent_items))
        .filter(F.col("count") >= threshold * F.col("total"))
        .select(
            *(key_parts[i].alias(name) for i, name in enumerate(ROW_KEY)),
            F.col("count").alias("change_estimate"),
        )
    )


def approx_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source rows that account for a significant share of all changes."""
    return estimate_hot_rows(read_feed(spark, data_dir))
