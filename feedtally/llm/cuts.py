"""Compute exact weighted quantiles for many groups at once, without sorting or shuffling their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.operators.skew import join_lookup
from feedtally.workspace import MaterializedFrame, materialize_with_stats

BINS = 4096


def find_weighted_cutoffs(rows: DataFrame) -> MaterializedFrame:
    """Find the cutoff in each ``part`` where the cumulative ``weight`` is closest to the part's sum of ``wanted``.

    Rows are ordered by ``position``, from 0 to 1, and ties fall on the same side of the cutoff. Returns a lookup table
    keyed by ``part``; after joining it, use :func:`is_before_cutoff` to check which side a row is on.

    Each pass builds a weighted histogram of ``BINS`` bins and narrows the search to the bin containing the cutoff, so a
    part with billions of rows takes about four scans. ``rows`` is scanned once per pass and should be cheap to read.
    """
    search = rows.withColumns({"low": F.lit(0.0), "high": F.lit(1.0)})
    cutoff_bins = _narrow_cutoff_range(
        search, F.sum(F.sum("wanted")).over(Window.partitionBy("part"))
    )
    while cutoff_bins.flagged:
        search = join_lookup(rows, cutoff_bins, ["part"]).filter(
            F.col("position").between(F.col("low"), F.col("high"))
        )
        cutoff_bins = _narrow_cutoff_range(search, F.first("missing"))
    is_inclusive = 2 * F.col("missing") >= F.col("bin_weight")
    return cutoff_bins.narrowed(
        lambda df: df.select(
            "part", F.col("low").alias("cut"), is_inclusive.alias("inclusive")
        )
    )


def is_before_cutoff() -> Column:
    return (F.col("position") < F.col("cut")) | (
        F.col("inclusive") & (F.col("position") == F.col("cut"))
    )


def _narrow_cutoff_range(search: DataFrame, target_weight: Column) -> MaterializedFrame:
    """Return each part's last bin whose preceding weight is at most ``target_weight``, with the remainder as ``missing``."""
    relative_position = F.try_divide(
        F.col("position") - F.col("low"), F.col("high") - F.col("low")
    )
    bins_df = search.groupBy(
        "part", F.floor(relative_position * BINS).alias("bin")
    ).agg(
        F.min("position").alias("low"),
        F.max("position").alias("high"),
        F.sum("weight").alias("bin_weight"),
        target_weight.alias("goal"),
    )
    window = Window.partitionBy("part").orderBy("bin")
    remaining_weight = F.col("goal") - (
        F.sum("bin_weight").over(window) - F.col("bin_weight")
    )
    remaining_df = bins_df.withColumn("missing", remaining_weight).withColumn(
        "next", F.lead("missing", 1, -1.0).over(window)
    )
    cutoff_bins_df = remaining_df.filter((F.col("missing") >= 0) & (F.col("next") < 0))
    return materialize_with_stats(
        cutoff_bins_df.select("part", "low", "high", "bin_weight", "missing"),
        flag=F.col("low") < F.col("high"),
    )
