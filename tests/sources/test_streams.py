import json
import os
import re

import pytest
from pyspark.errors import AnalysisException

from feedtally.config import SourceSettings
from feedtally.operators.lanes import ACCEPTED, filter_lane
from feedtally.sources.streams import (
    kafka_records_to_messages,
    open_feed,
    topic_options,
)
from feedtally.streaming.ingest import ingest_changes, summarize_ingest
from feedtally.streaming.intake import list_quarantine
from tests.builders import START, envelope, millis
from tests.compare import collect_rows


def test_subscribes_to_single_database_from_earliest_offsets():
    options = topic_options(
        SourceSettings(
            "kafka", topic_prefix="eu.shop", options={"maxOffsetsPerTrigger": "9"}
        )
    )
    topics = [
        "eu.shop.public.items",
        "__debezium-heartbeat.eu.shop",
        "eu.shop2.public.items",
        "eu_shop.public.items",
    ]
    assert [
        bool(re.fullmatch(options["subscribePattern"], topic)) for topic in topics
    ] == [True, True, False, False]
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "9",
    )


def test_converts_kafka_records_to_messages_in_offset_order(spark, feed_of):
    records_df = spark.sql(f"""
        SELECT binary('{{"id":1}}') AS key, binary(if(id = 1, NULL, 'é')) AS value, 'shop.public.items' AS topic,
            int(id DIV 2) AS partition, id % 2 AS offset, timestamp_millis({millis(0)}) AS timestamp
        FROM range(3)
        """)
    messages_df = kafka_records_to_messages(records_df, job_id=7)
    first, tombstone, other_partition = messages_df.collect()
    assert messages_df.dtypes == feed_of().dtypes
    assert first[1:] == (7, START, '{"id":1}', "é")
    assert (tombstone.message_id, tombstone.envelope) == (first.message_id + 1, None)
    assert other_partition.message_id not in (first.message_id, tombstone.message_id)


def test_missing_data_dir_raises_instead_of_returning_empty_feed(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_feed(spark, SourceSettings(data_dir=str(tmp_path / "nowhere")))


def test_landing_files_are_ingested_exactly_once_regardless_of_age(
    spark, tmp_path, job_settings
):
    landing_dir = tmp_path / "lines"
    landing_dir.mkdir()
    source = SourceSettings("lines", landing_dir=str(landing_dir), files_per_batch=1)
    insert = json.dumps(envelope("c", after={"city": "Zürich"}), ensure_ascii=False)

    # The truncated line is synthetic test data.
    (landing_dir / "new.txt").write_text(
        f"{insert}\n\n{insert[:-1]}\n", encoding="utf-8"
    )
    ingest_changes(open_feed(spark, source), job_settings)
    (landing_dir / "restored.txt").write_text(insert, encoding="utf-8")
    os.utime(landing_dir / "restored.txt", (START.timestamp(), START.timestamp()))
    change_log_df = ingest_changes(open_feed(spark, source), job_settings)

    assert collect_rows(summarize_ingest(change_log_df)) == [
        (None, "rejected", 2),
        ("shop", "insert", 2),
    ]
    assert (
        collect_rows(filter_lane(change_log_df, ACCEPTED), "table_name", "data")
        == [("items", '{"city": "Zürich"}')] * 2
    )
    assert collect_rows(list_quarantine(spark, job_settings), "envelope", "data") == [
        ("", "{}"),
        (insert[:-1], "{}"),
    ]
