"""Models of the databases' daily and weekly seasonality, fitted to the stored hourly counts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.plans.count_table.stored import get_hourly_counts
from feedtally.sources.tables import read_history
from feedtally.workspace import materialize

log = logging.getLogger(__name__)

FORECAST_START_DATE = dt.date(2024, 2, 27)

# A database's current level is estimated from this many of its most recent stored hours.
RECENT_HOURS = 120

# Bounds on the number of k-means runs. Restarts stop once at most this share of the variance is left unexplained.
MIN_STARTS, MAX_STARTS = 2, 8
GOOD_ENOUGH_SHARE = 0.7

_HOURS_OF_DAY = range(24)


def forecast_hours(
    history: DataFrame, first_day: dt.date, horizon_hours: int = 72, min_hours: int = 48
) -> DataFrame:
    """Forecast hourly counts from ``first_day``, for each database with at least ``min_hours`` stored hours before it.

    The log count is modelled as the sum of three effects: hour of day, weekday or weekend, and the recent level. Each
    is the median of the residuals left by the others, which makes it robust to spikes and undercounts. Forecast hours
    are included as rows with a null observation, so they receive the effects without influencing them.
    """
    hourly_counts = get_hourly_counts(history).withColumn(
        "micros", times.epoch_micros("hour_start")
    )
    micros = F.col("micros")
    origin = times.epoch_micros(F.lit(first_day).cast("timestamp_ntz"))
    horizon = F.sequence(
        origin, origin + (horizon_hours - 1) * times.HOUR, F.lit(times.HOUR)
    )
    is_past = micros < origin

    # Generate the horizon hours that have no stored row by exploding each database's last row before the origin.
    db_window = Window.partitionBy("db_name")
    missing_hours = F.array_except(horizon, F.col("held_out"))
    output_hours = F.when(
        is_past & (F.col("age") == 1), F.array_append(missing_hours, micros)
    ).otherwise(F.array(micros))
    series = (
        hourly_counts.filter(micros < origin + horizon_hours * times.HOUR)
        .withColumns(
            {
                "past_hours": F.count_if(is_past).over(db_window),
                "held_out": F.collect_list(F.when(~is_past, micros)).over(db_window),
                "age": F.count_if(is_past).over(db_window.orderBy(micros.desc())),
            }
        )
        .filter(F.col("past_hours") >= min_hours)
        .withColumn("hour", F.explode(output_hours))
        .select(
            "db_name",
            times.from_epoch_micros("hour").alias("hour_start"),
            (F.col("hour") < origin).alias("is_past"),
            (F.col("age") <= RECENT_HOURS).alias("is_recent"),
            F.when(F.col("hour") == micros, F.col("insert_count")).alias(
                "actual_count"
            ),
        )
    )

    def median(value: Column, *partition_cols: Column) -> Column:
        return F.median(value).over(Window.partitionBy("db_name", *partition_cols))

    log_count = F.when(F.col("is_past"), F.log("actual_count"))
    level = log_count - F.col("hour_effect")
    residual = F.when(F.col("is_recent"), level - F.col("week_effect"))
    predicted = F.exp(
        F.col("hour_effect") + F.col("week_effect") + F.col("recent_effect")
    )
    return (
        series.withColumn("day_level", median(log_count, times.to_date("hour_start")))
        .withColumn(
            "hour_effect",
            F.coalesce(
                median(log_count - F.col("day_level"), F.hour("hour_start")), F.lit(0.0)
            ),
        )
        .withColumn(
            "week_effect",
            F.coalesce(median(level, F.weekday("hour_start") >= 5), median(level)),
        )
        .withColumn("recent_effect", median(residual))
        .filter(~F.col("is_past"))
        .select(
            "db_name", "hour_start", predicted.alias("predicted_count"), "actual_count"
        )
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Return one row with the number of held-out hours, the mean absolute error and the relative error (WAPE)."""
    abs_error = F.abs(F.col("predicted_count") - F.col("actual_count"))
    return forecast.agg(
        F.count("actual_count").alias("held_out_hours"),
        F.avg(abs_error).alias("mean_absolute_error"),
        F.try_divide(F.sum(abs_error), F.sum("actual_count")).alias("relative_error"),
    )


def hourly_insert_forecast(
    spark: SparkSession, data_dir: str, first_day: dt.date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast each database's hourly inserts for three days, and log the error on the hours that have actuals."""
    forecast = materialize(forecast_hours(read_history(spark, data_dir), first_day))
    log.info(
        "forecast from %s: %s", first_day, forecast_error(forecast).first().asDict()
    )
    return forecast


def cluster_days(
    history: DataFrame, num_clusters: int = 4, min_inserts: int = 100
) -> DataFrame:
    """Cluster days by load profile (24 hourly shares of inserts) and add each day's squared distance to its centroid."""
    count = F.col("insert_count")
    counts_by_hour = F.map_from_entries(
        F.collect_list(F.struct(F.hour("hour_start"), count))
    )
    profile = F.transform(
        F.lit(list(_HOURS_OF_DAY)),
        lambda hour: F.coalesce(F.try_element_at("counts", hour), F.lit(0)) / count,
    )
    daily_profiles = materialize(
        get_hourly_counts(history)
        .groupBy("db_name", times.to_date("hour_start").alias("count_day"))
        .agg(counts_by_hour.alias("counts"), F.sum(count).alias("insert_count"))
        .filter(count >= min_inserts)
        .select("db_name", "count_day", count, profile.alias("shape"))
    )
    clustered = _assign_cluster_ids(
        daily_profiles,
        daily_profiles.select("shape").distinct().limit(num_clusters).count(),
    )
    mean_profile = F.array(*(F.avg(F.col("shape")[hour]) for hour in _HOURS_OF_DAY))
    centroids = clustered.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    squared_diffs = F.zip_with(
        "shape", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "db_name",
        "count_day",
        count,
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )


def daily_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn four typical daily load profiles, to schedule snapshots in off-peak hours and detect outlier days."""
    return cluster_days(read_history(spark, data_dir))


def _assign_cluster_ids(daily_profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id`` from the best of several k-means runs, as one run may waste its clusters on days with spikes."""
    if num_clusters < 2:
        return daily_profiles.withColumn("cluster_id", F.lit(0))
    total_sum_squares = sum(
        daily_profiles.agg(
            *(F.var_pop(F.col("shape")[hour]) * F.count("*") for hour in _HOURS_OF_DAY)
        ).first()
    )
    training_data = daily_profiles.withColumn("features", array_to_vector("shape"))
    models_by_score = {}
    for attempt in range(1, MAX_STARTS + 1):
        # Later runs sample more candidate centroids, which finds rare profiles when nearly all days are similar.
        model = KMeans(
            k=num_clusters, seed=attempt, initSteps=1 + attempt, tol=1e-3
        ).fit(training_data)
        models_by_score[
            num_clusters - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        ] = model
        empty_clusters, cost = min(models_by_score)
        if (
            attempt >= MIN_STARTS
            and not empty_clusters
            and cost <= GOOD_ENOUGH_SHARE * total_sum_squares
        ):
            break
    return (
        models_by_score[min(models_by_score)]
        .setPredictionCol("cluster_id")
        .transform(training_data)
        .drop("features")
    )
