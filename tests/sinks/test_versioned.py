import datetime as dt
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedtally.sinks.folders import overwrite_date_partitions, write_table
from feedtally.sinks.versioned import AppendTable, KeyedTable, OverwriteTable
from tests.compare import collect_column, get_query_plan, collect_rows

ENTRY_SCHEMA = "key int, rank int, value int"


def make_entries_df(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))}").toDF("key", "rank", "value")


def march(day):
    return dt.date(2024, 3, day)


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    written_df = write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(5), str(tmp_path), "numbers")
    assert written_df.count() == 3


def test_append_is_idempotent_across_restarts(spark, tmp_path):
    for _ in range(2):
        table = AppendTable(spark, str(tmp_path), "id bigint")
        table.append(spark.range(2), 0)
        table.append(spark.range(1), 3)
    assert collect_column(table.read(), "id") == [0, 0, 1]


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, tmp_path):
    uncommitted_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{tmp_path}/version=0000000000_rows_lost")
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(1), 0)
    assert collect_column(
        AppendTable(spark, str(tmp_path), "id bigint").read(), "id"
    ) == [0]


def test_overwrite_table_reads_only_latest_version(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(3), 0)
    table.replace(spark.range(0), 1)
    assert table.read().isEmpty()
    assert table.superseded() == [table.versions[0].path]


def test_upserts_keep_latest_row_per_key_across_compactions(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), ENTRY_SCHEMA, ["key"], newest_by=["rank"], fan_in=3
        )

    expected = {}
    for batch_id in range(14):
        rows = [
            (batch_id % 4, batch_id * 5 % 3, batch_id),
            (100 + batch_id, 0, batch_id),
        ]
        open_table().upsert(make_entries_df(spark, *rows), batch_id)
        expected |= {row[0]: max(row, expected.get(row[0], row)) for row in rows}
    table = open_table()
    assert collect_rows(table.read()) == sorted(expected.values())
    assert len(table.versions) - len(table.superseded()) <= 3


def test_small_upserts_do_not_rewrite_or_shuffle_large_version(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], newest_by=["rank"], fan_in=3
    )
    table.upsert(
        spark.range(20_000).selectExpr(
            "nullif(int(id), 0) AS key", "1 AS rank", "hash(id) AS value"
        ),
        0,
    )
    for batch_id in range(1, 8):
        table.upsert(
            make_entries_df(spark, (batch_id, batch_id % 2 * 2, -1), "(NULL, 1, -1)"),
            batch_id,
        )
    assert (
        table.versions[0].path not in table.superseded()
        and len(table.superseded()) >= 5
    )

    df = table.read()
    assert df.count() == 20_000 and collect_column(df.filter("value = -1"), "key") == [
        None,
        1,
        3,
        5,
        7,
    ]
    anti_join_scan = re.search(
        r"LeftAnti.*?Scan parquet", get_query_plan(df), re.DOTALL
    )
    assert "Exchange" not in get_query_plan(df)[: anti_join_scan.end()]


def test_partition_overwrite_preserves_other_dates_clears_empty_dates_and_keeps_backups(
    spark, tmp_path
):
    path = tmp_path / "days"
    for run_id, days, first_day, last_day in [
        (1, [1, 2, 3, 4], 1, 4),
        (2, [2, 3], 2, 3),
        (3, [2], 2, 3),
    ]:
        df = spark.range(1).select(
            F.lit(run_id).alias("run"),
            F.explode(F.lit(list(map(march, days)))).alias("day"),
        )
        overwrite_date_partitions(
            df, str(path), "day", march(first_day), march(last_day)
        )
    assert collect_rows(spark.read.parquet(str(path)), "day", "run") == [
        (march(1), 1),
        (march(2), 3),
        (march(4), 1),
    ]
    assert len(list(path.glob("_reruns/*/replaced/day=*"))) == 4
