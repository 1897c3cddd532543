"""Test the approximate aggregation jobs against exact results."""

import math

import pytest
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators.envelopes import ROW_KEY
from feedtally.plans.counting import estimates
from feedtally.plans.delivery.lateness import approx_lag_quantiles
from tests.compare import query, collect_rows

ROW_CHANGES_SQL = """
    SELECT *, arrived_at::DATE AS day, (schema_name, table_name, row_key) AS identity FROM feed_events
    WHERE op IN ('c', 'u', 'd') AND schema_name IS NOT NULL AND row_key IS NOT NULL
"""


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    """Write a feed with enough distinct keys and lags to force every sketch to approximate.

    Key frequencies fall on both sides of the hot-row thresholds.
    """
    row_id = F.col("id")
    output_dir = tmp_path_factory.mktemp("wide")
    key = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 1_500 < 5, -2)
        .when(row_id % 1_500 == 7, -3)
        .otherwise(row_id)
    )
    envelope_template = (
        '{"op":"u","source":{"db":"shop","schema":"public","table":"items","ts_ms":%d}}'
    )
    spark.range(90_000, numPartitions=6).select(
        row_id.alias("message_id"),
        F.lit(1).cast("bigint").alias("job_id"),
        times.from_epoch_micros(row_id * 10 * times.SECOND).alias("arrived_at"),
        key.cast("string").alias("row_key"),
        F.format_string(
            envelope_template, row_id * 10_000 - F.hash(row_id) % 5_000
        ).alias("envelope"),
    ).write.parquet(f"{output_dir}/change_feed.parquet")
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "wide_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_changed_row_estimates_are_within_five_percent(spark, data_dir):
    exact = query(
        data_dir,
        f"""
        WITH changes AS ({ROW_CHANGES_SQL}), days AS (SELECT DISTINCT db_name, day FROM changes)
        SELECT d.db_name, d.day, count(*) FILTER (c.day = d.day) AS changes,
            count(DISTINCT identity) FILTER (c.day = d.day) AS daily, count(DISTINCT identity) AS weekly
        FROM days d JOIN changes c ON c.db_name = d.db_name AND c.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
        """,
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_changed_rows(spark, data_dir))
    }
    assert estimated == {
        (row["db_name"], row["day"]): (
            row["changes"],
            *(
                pytest.approx(row[name], rel=0.05, abs=2)
                for name in ("daily", "weekly")
            ),
        )
        for row in exact
    }


def test_hot_rows_include_all_frequent_keys_and_exclude_infrequent_keys(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(estimates, "MERGE_FAN_IN", 2)
    key_counts = query(
        data_dir,
        f"SELECT {', '.join(ROW_KEY)}, count(*) FROM ({ROW_CHANGES_SQL}) GROUP BY ALL",
    )
    exact = {tuple(key): count for *key, count in map(dict.values, key_counts)}
    total = sum(exact.values())
    estimated = {
        row[:-1]: row[-1]
        for row in collect_rows(estimates.approx_hot_rows(spark, data_dir))
    }
    assert (
        estimated.keys()
        >= {key for key, count in exact.items() if count >= 0.002 * total}
        != set()
    )
    for key, estimate in estimated.items():
        assert (
            exact[key] >= 0.001 * total and abs(estimate - exact[key]) <= 0.0005 * total
        )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = query(
        data_dir,
        """
        SELECT db_name, arrived_at::DATE AS day, list_sort(list(epoch_us(arrived_at) // 1000 - commit_ms)) AS lags
        FROM feed_events WHERE op <> 'r' AND commit_ms IS NOT NULL GROUP BY ALL
        """,
    )
    estimated = {
        row[:2]: row[2:] for row in collect_rows(approx_lag_quantiles(spark, data_dir))
    }
    assert len(estimated) == len(exact)
    for db_name, day, lags in map(dict.values, exact):
        count, *quantiles, max_lag = estimated[db_name, day]
        assert (count, max_lag) == (len(lags), lags[-1]) and quantiles == sorted(
            quantiles
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                lags[max(min_rank, 1) - 1] <= estimate <= lags[min(max_rank, count) - 1]
            )
