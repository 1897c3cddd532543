"""Consumer offsets and backlog on change topics after each fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators.skew import (
    join_lookup,
    asof_join_forward,
    max_before,
    with_scans,
    sum_before,
)
from feedtally.sources.tables import read_table
from feedtally.workspace import MaterializedFrame, materialize_with_stats

PARTITION_KEY = ("topic", "partition_no")


def audit_backlog(records: DataFrame) -> DataFrame:
    """Compute the fetched count, next offset, missing offsets and backlog per delivery and topic partition.

    A delivery's ``clock`` is its high-water mark: the latest timestamp fetched so far. A record is in the backlog from
    the first delivery whose clock reaches its timestamp until it is fetched. A partition is reported once the clock
    reaches any of its records. Records are pre-aggregated by their first visible and fetching deliveries, so only the
    counts are exploded across the deliveries in between.
    """
    timed = records.withColumns(
        {"consumer": F.lit(0), "clock": times.epoch_micros("timestamp")}
    )
    deliveries = _number_deliveries(timed)
    matched = asof_join_forward(
        timed.withColumn("clock", F.col("clock") - 1),
        deliveries.frame,
        ["consumer"],
        "clock",
        "seen",
    )
    counts = matched.groupBy(
        "topic", F.col("partition").alias("partition_no"), "delivery_no", "seen"
    ).agg(
        F.count("*").alias("records"),
        F.min("timestamp").alias("oldest"),
        F.min("offset").alias("least"),
        F.max("offset").alias("greatest"),
    )
    first_seen_indexes = deliveries.frame.groupBy(F.col("clock").alias("seen")).agg(
        F.min("turn").alias("seen_turn")
    )
    fetch_indexes = deliveries.narrowed(
        lambda df: df.select("delivery_no", F.col("turn").alias("own_turn"))
    )
    indexed_counts = join_lookup(
        join_lookup(counts, first_seen_indexes, ["seen"]),
        fetch_indexes,
        ["delivery_no"],
    )

    delivery_index = F.col("turn")
    fetch_index = F.col("own_turn")
    next_fetch = F.lead(fetch_index, 1, deliveries.rows).over(
        Window.partitionBy(*PARTITION_KEY).orderBy(fetch_index)
    )
    delivery_ranges = indexed_counts.withColumn(
        "last_turn", F.greatest(fetch_index, next_fetch - 1)
    )
    delivery_stats = (
        delivery_ranges.withColumn(
            "turn", F.explode(F.sequence("seen_turn", "last_turn"))
        )
        .groupBy(*PARTITION_KEY, "turn")
        .agg(
            F.sum(
                F.when(delivery_index == fetch_index, F.col("records")).otherwise(0)
            ).alias("fetched_count"),
            F.min(F.when(delivery_index == fetch_index, F.col("least"))).alias("least"),
            F.max(F.when(delivery_index == fetch_index, F.col("greatest"))).alias(
                "greatest"
            ),
            F.sum(
                F.when(delivery_index < fetch_index, F.col("records")).otherwise(0)
            ).alias("backlog_count"),
            F.min(F.when(delivery_index < fetch_index, F.col("oldest"))).alias(
                "oldest_waiting"
            ),
        )
    )
    running_window = Window.partitionBy(*PARTITION_KEY).orderBy(delivery_index)
    next_offset = F.max("greatest").over(running_window) + 1
    missing = (
        next_offset
        - F.min("least").over(running_window)
        - F.sum("fetched_count").over(running_window)
    )
    positions = delivery_stats.withColumns(
        {"next_offset": next_offset, "missing_offsets": F.coalesce(missing, F.lit(0))}
    )
    return join_lookup(positions, deliveries, ["turn"]).select(
        "delivery_no",
        *PARTITION_KEY,
        "fetched_count",
        "next_offset",
        "missing_offsets",
        "backlog_count",
        "oldest_waiting",
    )


def _number_deliveries(records: DataFrame) -> MaterializedFrame:
    """Assign each delivery a zero-based index (``turn``) and a running maximum timestamp (``clock``)."""
    latest = records.groupBy("consumer", "delivery_no").agg(
        F.max("clock").alias("clock")
    )
    ordered = with_scans(
        latest,
        ["consumer"],
        ["delivery_no"],
        turn=sum_before(F.lit(1)),
        earlier=max_before("clock"),
    )
    return materialize_with_stats(
        ordered.withColumn("clock", F.greatest("clock", "earlier"))
        .drop("earlier")
        .fillna(0)
    )


def topic_backlog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumer's position, backlog and missing offsets per topic partition after each fetch."""
    return audit_backlog(
        read_table(spark, data_dir, "topic_records").drop("record_id", "key", "value")
    )
