"""Validate the ML jobs against holdout data, naive baselines and closed-form solutions."""

import datetime as dt
import logging
import math

import numpy as np
import pandas as pd
import pytest

from feedtally.plans.count_table.models import (
    FORECAST_START_DATE,
    daily_load_clusters,
    hourly_insert_forecast,
)
from feedtally.plans.snapshots.loads import snapshot_duration_model
from tests.builders import DAY, HOUR, START, timestamp_at, count_row
from tests.compare import collect_column, query, collect_rows


def query_to_pandas(data_dir, sql):
    return pd.DataFrame(query(data_dir, sql))


def rhythm(hour):
    return (10 + 5 * (hour % 24)) * (
        1 if timestamp_at(hour * HOUR).weekday() >= 5 else 3
    )


def test_forecast_beats_mean_baseline_on_holdout_and_logs_metrics(
    spark, sample_dir, caplog
):
    with caplog.at_level(logging.INFO, "feedtally"):
        forecast = hourly_insert_forecast(spark, sample_dir).toArrow().to_pandas()
    hourly_counts = query_to_pandas(sample_dir, "FROM stored_hours")
    train = (
        hourly_counts[hourly_counts.hour_start < pd.Timestamp(FORECAST_START_DATE)]
        .groupby("db_name")
        .insert_count
    )
    assert forecast.groupby("db_name").size().to_dict() == {
        name: 72 for name, n in train.size().items() if n >= 48
    }

    holdout = forecast.merge(hourly_counts)
    assert holdout.actual_count.eq(
        holdout.insert_count
    ).all() and forecast.actual_count.count() == len(holdout)
    abs_error = (holdout.predicted_count - holdout.actual_count).abs().sum()
    assert (
        abs_error
        <= 0.8 * (holdout.db_name.map(train.mean()) - holdout.actual_count).abs().sum()
    )
    assert f"'held_out_hours': {len(holdout)}" in caplog.text


def test_forecast_fits_seasonality_despite_outliers_and_gaps_and_ignores_future_data(
    spark, tables
):
    history = [
        count_row(hour * HOUR, HOUR, rhythm(hour))
        for hour in range(-21 * 24, 0)
        if hour // 24 != -9
    ]
    history += [
        count_row(-5 * HOUR, HOUR, 10**6),
        count_row(-6 * HOUR, HOUR, 1),
        count_row(0, HOUR, 10**9),
    ]
    history += [
        count_row(hour * HOUR, HOUR, 7, db_name="too_short") for hour in range(-47, 3)
    ]
    history += [
        count_row(day * DAY, HOUR, 7, db_name="only_midnights") for day in range(-48, 0)
    ]
    forecast = collect_rows(
        hourly_insert_forecast(spark, tables(count_history=history), START.date())
    )
    assert [row[:2] for row in forecast] == [
        (name, timestamp_at(hour * HOUR))
        for name in ("only_midnights", "shop")
        for hour in range(72)
    ]
    assert [row[2] for row in forecast] == pytest.approx(
        [7] * 72 + list(map(rhythm, range(72))), rel=0.02
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_clusters_explain_daily_profile_variance_and_report_centroid_distances(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    hourly = query_to_pandas(
        data_dir,
        "SELECT *, hour_start::DATE AS count_day, hour(hour_start) AS hour FROM stored_hours",
    )
    daily = hourly.pivot(
        index=["db_name", "count_day"], columns="hour", values="insert_count"
    ).fillna(0)
    daily = daily[daily.sum(axis=1) >= 100]
    profiles = daily.div(daily.sum(axis=1), axis=0)

    actual = (
        daily_load_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(["db_name", "count_day"])
        .sort_index()
    )
    assert (
        actual.index.equals(profiles.index)
        and actual.insert_count.eq(daily.sum(axis=1)).all()
    )
    assert set(actual.cluster_id) == {0, 1, 2, 3}
    squared_distances = (
        (profiles - profiles.groupby(actual.cluster_id).transform("mean"))
        .pow(2)
        .sum(axis=1)
    )
    assert actual.squared_distance.tolist() == pytest.approx(squared_distances.tolist())
    assert (
        squared_distances.sum()
        <= 0.8 * (profiles - profiles.mean()).pow(2).to_numpy().sum()
    )


@pytest.mark.parametrize("shapes", [1, 3, 4, 5])
def test_no_empty_clusters_when_most_daily_profiles_are_identical(
    spark, tables, shapes
):
    peak_hours = [0] * 200 + list(range(shapes))
    history = [
        count_row(day * DAY + peak_hour * HOUR, HOUR, 100 + day)
        for day, peak_hour in enumerate(peak_hours)
    ]
    clustered_df = daily_load_clusters(spark, tables(count_history=history))
    cluster_ids = [
        cluster_id
        for _, cluster_id in collect_rows(clustered_df, "count_day", "cluster_id")
    ]
    assert set(cluster_ids) == set(range(min(shapes, 4)))
    assert len(set(zip(peak_hours, cluster_ids))) == shapes
    assert all(map(math.isfinite, collect_column(clustered_df, "squared_distance")))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_snapshot_duration_model_matches_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table_key = ["db_name", "schema_name", "table_name"]
    reads = query_to_pandas(
        data_dir,
        """
        SELECT db_name, schema_name, table_name, arrived_at, strlen(envelope) AS bytes
        FROM feed_events WHERE op = 'r' AND schema_name IS NOT NULL
        """,
    ).sort_values([*table_key, "arrived_at"])
    reads["load"] = (
        ~(reads.groupby(table_key).arrived_at.diff() <= dt.timedelta(seconds=5))
    ).cumsum()
    loads = reads.groupby([*table_key, "load"]).agg(
        start=("arrived_at", "min"),
        end=("arrived_at", "max"),
        reads=("bytes", "size"),
        bytes=("bytes", "sum"),
    )
    loads = loads[loads.reads >= 2].assign(
        one=1, millis=lambda df: (df.end - df.start) / pd.Timedelta("1ms")
    )

    expected = []
    for _, group in loads.groupby("db_name"):
        features = group[["one", "reads", "bytes"]].to_numpy(float)
        predictions = np.maximum(
            features @ np.linalg.lstsq(features, group.millis, rcond=1e-12)[0], 1
        )
        for load, prediction in zip(group.itertuples(), predictions):
            durations = pytest.approx(load.millis), pytest.approx(prediction)
            expected.append(
                (*load.Index[:3], load.start, load.reads, load.bytes, *durations)
            )
    assert collect_rows(snapshot_duration_model(spark, data_dir)) == expected
