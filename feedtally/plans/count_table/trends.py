"""Gap filling, trends, outliers and level shifts in the stored hourly counts.

The window functions here run on deduplicated hours or days, so a database's partition size is bounded by its date
range, however skewed the stored rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.plans.count_table.stored import get_daily_totals, get_hourly_counts
from feedtally.sources.tables import read_history

# Gaps are exploded in chunks of this many hours, so that an outlier date centuries away doesn't create one huge array.
_FILL_CHUNK_SIZE = 1_000


def fill_missing_hours(history: DataFrame) -> DataFrame:
    """Zero-fill gaps between a database's first and last stored hours. Each stored row generates the gap after it."""
    micros = F.col("micros")
    offset = F.col("offset")
    gap_hours = F.col("hole")
    next_micros = F.lead(micros).over(Window.partitionBy("db_name").orderBy(micros))
    return (
        get_hourly_counts(history)
        .withColumn("micros", times.epoch_micros("hour_start"))
        .withColumn(
            "hole",
            F.coalesce(times.floor_div(next_micros - micros, times.HOUR) - 1, F.lit(0)),
        )
        .withColumn(
            "piece", F.explode(F.sequence(F.lit(0), gap_hours, F.lit(_FILL_CHUNK_SIZE)))
        )
        .withColumn(
            "offset",
            F.explode(
                F.sequence(
                    "piece", F.least(gap_hours, F.col("piece") + (_FILL_CHUNK_SIZE - 1))
                )
            ),
        )
        .select(
            "db_name",
            times.from_epoch_micros(micros + offset * times.HOUR).alias("hour_start"),
            F.when(offset == 0, F.col("insert_count"))
            .otherwise(0)
            .alias("insert_count"),
            F.when(offset == 0, 0).otherwise(gap_hours).cast("int").alias("gap_hours"),
        )
    )


def hourly_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free hourly series for dashboards, since empty windows are never written."""
    return fill_missing_hours(read_history(spark, data_dir))


def compute_daily_trends(history: DataFrame) -> DataFrame:
    """Return daily totals with their running sum, seven-day moving average and week-over-week ratio."""
    db_window = Window.partitionBy("db_name").orderBy("day_number")

    def sum_over_days(start_offset: int, end_offset: int) -> Column:
        return F.sum("insert_count").over(
            db_window.rangeBetween(start_offset, end_offset)
        )

    return (
        get_daily_totals(history)
        .withColumn("day_number", F.unix_date("count_day"))
        .select(
            "db_name",
            "count_day",
            "insert_count",
            sum_over_days(Window.unboundedPreceding, 0).alias("running_total"),
            (sum_over_days(-6, 0) / 7).alias("mean_7d"),
            (F.col("insert_count") / sum_over_days(-7, -7)).alias("week_ratio"),
        )
    )


def daily_insert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each database's daily growth."""
    return compute_daily_trends(read_history(spark, data_dir))


def find_outlier_hours(
    history: DataFrame, min_days: int = 7, mad_threshold: float = 6
) -> DataFrame:
    """Return hours more than ``mad_threshold`` median absolute deviations from the median for their hour of day."""
    hour_window = Window.partitionBy("db_name", "hour_of_day")
    deviation = F.col("insert_count") - F.col("usual_count")
    direction = F.when(deviation > 0, "high").otherwise("low")
    return (
        get_hourly_counts(history)
        .withColumn("hour_of_day", F.hour("hour_start"))
        .withColumns(
            {
                "days": F.count("*").over(hour_window),
                "usual_count": F.median("insert_count").over(hour_window),
            }
        )
        .filter(F.col("days") >= min_days)
        .withColumn("spread", F.median(F.abs(deviation)).over(hour_window))
        .filter(F.abs(deviation) > mad_threshold * F.greatest("spread", F.lit(1.0)))
        .select(
            "db_name",
            "hour_start",
            "insert_count",
            "usual_count",
            "spread",
            direction.alias("direction"),
        )
    )


def insert_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose insert count is far from the database's baseline for that time of day."""
    return find_outlier_hours(read_history(spark, data_dir))


def fit_level_shifts(history: DataFrame, min_days: int = 4) -> DataFrame:
    """Find each database's change point: the split into two segments of at least ``min_days`` with the lowest L1 cost."""
    totals = F.col("totals")
    day_count = F.size("totals")

    def get_sorted_segments(split: Column) -> tuple[Column, Column]:
        return F.sort_array(F.slice(totals, 1, split)), F.sort_array(
            F.slice(totals, split + 1, day_count)
        )

    def score_split(split: Column) -> Column:
        left, right = get_sorted_segments(split)
        cost = _absolute_deviation(left, split) + _absolute_deviation(
            right, day_count - split
        )
        return F.struct(cost.alias("cost"), split.alias("split"))

    best_split = F.col("best.split")
    before, after = get_sorted_segments(best_split)
    return (
        get_daily_totals(history)
        .groupBy("db_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("count_day", "insert_count"))).alias(
                "days"
            )
        )
        .withColumn("totals", F.col("days.insert_count"))
        .filter(day_count >= 2 * min_days)
        .withColumn(
            "best",
            F.array_min(
                F.transform(
                    F.sequence(F.lit(min_days), day_count - min_days), score_split
                )
            ),
        )
        .select(
            "db_name",
            F.get("days", best_split)["count_day"].alias("shift_day"),
            _median(before, best_split).alias("level_before"),
            _median(after, day_count - best_split).alias("level_after"),
            _absolute_deviation(F.sort_array(totals), day_count).alias("cost_flat"),
            F.col("best.cost").alias("cost_split"),
        )
    )


def insert_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a step function to each database's daily inserts, to detect sustained volume changes rather than spikes."""
    return fit_level_shifts(read_history(spark, data_dir))


def _median(sorted_values: Column, size: Column) -> Column:
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def _absolute_deviation(sorted_values: Column, size: Column) -> Column:
    """Sum the absolute deviations from the median, computed as the upper half's sum minus the lower half's."""
    signed_values = F.transform(
        sorted_values,
        lambda value, index: value * F.signum(2 * index + 1 - size).cast("bigint"),
    )
    return F.aggregate(signed_values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
