import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedtally.operators import skew
from feedtally.session import session_conf
from tests.compare import collect_rows

ROW_COUNT = 3_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and a fifth of the values are null."""
    row_id = F.col("id")
    return spark.range(ROW_COUNT).select(
        F.when(row_id % 2 == 0, 0).otherwise(row_id % 97).alias("key"),
        (row_id * 7_919 % ROW_COUNT).alias("position"),
        F.when(row_id % 5 != 0, F.hash(row_id) % 100).alias("value"),
    )


@pytest.fixture
def many_tasks(spark):
    with session_conf(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


def max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_scans_match_native_window_functions(rows, any_limits):
    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    entry = F.struct("position", "value")
    expected_df = rows.select(
        "*",
        *(agg_fn("value").over(preceding_window) for agg_fn in (F.max, F.sum)),
        *(offset_fn(entry).over(window) for offset_fn in (F.lag, F.lead)),
    )
    scanned_df = skew.with_scans(
        rows,
        ["key"],
        ["position"],
        greatest=skew.max_before("value"),
        total=skew.sum_before("value"),
        previous=skew.previous_value(entry),
        following=skew.next_value(entry),
    )
    assert collect_rows(scanned_df) == collect_rows(expected_df)


def test_scan_distributes_hot_key_across_partitions(rows, crowded, many_tasks):
    scanned_df = skew.with_scans(
        rows, ["key"], ["position"], earlier=skew.sum_before(F.lit(1))
    )
    assert max_partition_share(scanned_df.filter(F.col("earlier") > 0)) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins_match_native_joins(spark, rows, any_limits, how):
    lookup_df = spark.range(0, 200, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    assert collect_rows(
        skew.join_lookup(rows, lookup_df, ["key"], how)
    ) == collect_rows(rows.join(lookup_df, "key", how))


def test_large_lookup_join_distributes_hot_key_across_partitions(
    spark, rows, crowded, many_tasks
):
    assert (
        max_partition_share(
            skew.join_lookup(rows, spark.range(97).toDF("key"), ["key"])
        )
        < 0.2
    )


def test_asof_joins_match_brute_force_search(spark, rows, any_limits):
    left_df = rows.withColumn("position", F.col("position") % 50 - 25)
    right_df = left_df.filter(F.col("value") > 90)
    right_rows = collect_rows(right_df, "key", "position")
    expected = [
        (
            key,
            position,
            value,
            max(
                (
                    right_pos
                    for right_key, right_pos in right_rows
                    if right_key == key and right_pos < position
                ),
                default=None,
            ),
            min(
                (
                    right_pos
                    for right_key, right_pos in right_rows
                    if right_key == key and right_pos > position
                ),
                default=None,
            ),
        )
        for key, position, value in collect_rows(left_df)
    ]
    backward_df = skew.asof_join_backward(
        left_df, right_df, ["key"], "position", "below"
    )
    assert (
        collect_rows(
            skew.asof_join_forward(backward_df, right_df, ["key"], "position", "above")
        )
        == expected
    )
