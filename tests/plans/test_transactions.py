"""Check transaction summaries against hand-computed results."""

from feedtally.plans.replication.transactions import summarize_transactions
from feedtally.session import session_conf
from tests.builders import heartbeat, message, timestamp_at, raw
from tests.compare import collect_rows


def test_deduplication_keeps_first_delivery_and_treats_null_keys_as_equal(feed_of):
    keyless = message("c", 9.999999, txId=1, lsn=1)
    feed_df = feed_of(
        keyless,
        keyless,
        message("c", 500, txId=1, lsn=1),
        message("c", 10, key='{"id":1}', txId=1, lsn=1),
        message("d", 19, key='{"id":1}', txId=1, lsn=1),
        message("t", 40, txId=1, lsn=1, db="other"),
    )
    assert collect_rows(summarize_transactions(feed_df)) == [
        ("other", 1, 1, 0, 1, timestamp_at(40), timestamp_at(40), 1),
        ("shop", 1, 3, 2, 1, timestamp_at(9.999999), timestamp_at(19), 2),
    ]


def test_counts_distinct_tables_by_schema_and_name(feed_of):
    tables = [("a.b", "c"), ("a", "b.c"), ("a", "B.c"), ("", "a"), ("a", ""), ("a", "")]
    feed_df = feed_of(
        *(
            message(schema=schema, table=name, txId=1, lsn=lsn)
            for lsn, (schema, name) in enumerate(tables)
        )
    )
    assert collect_rows(
        summarize_transactions(feed_df), "change_count", "table_count"
    ) == [(6, 5)]


def test_change_with_null_arrival_time_is_counted_but_has_no_window(feed_of):
    null_arrivals = [
        {**message(txId=tx_id, lsn=1), "arrived_at": None} for tx_id in (1, 2)
    ]
    assert collect_rows(
        summarize_transactions(feed_of(*null_arrivals, message("u", 3, txId=2, lsn=2)))
    ) == [
        ("shop", 1, 1, 1, 1, None, None, 0),
        ("shop", 2, 2, 1, 1, timestamp_at(3), timestamp_at(3), 1),
    ]


def test_ignores_invalid_and_non_transactional_messages(feed_of):
    # The malformed envelopes are synthetic test data.
    invalid = [raw(None), raw(""), raw('{"op":"c","source":'), heartbeat(0)]
    non_transactional = [
        message("r", txId=1, lsn=1),
        message(txId=1),
        message(lsn=1),
        message(txId=1, lsn=1, schema=None),
    ]
    assert summarize_transactions(feed_of(*invalid, *non_transactional)).isEmpty()
    assert summarize_transactions(feed_of()).isEmpty()


def test_transaction_spanning_partitions_counts_each_table_and_window_once(
    spark, feed_of
):
    large_tx = [
        message("c", lsn % 70, table=f"table_{lsn % 3}", txId=0, lsn=lsn)
        for lsn in range(500)
    ]
    small_txs = [message("u", 5, txId=tx_id, lsn=1) for tx_id in range(1, 2_001)]
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        large_row, *small_rows = collect_rows(
            summarize_transactions(
                feed_of(*large_tx[:250], *small_txs, *large_tx[250:])
            )
        )
    assert large_row == ("shop", 0, 500, 500, 3, timestamp_at(0), timestamp_at(69), 7)
    assert small_rows == [
        ("shop", tx_id, 1, 0, 1, timestamp_at(5), timestamp_at(5), 1)
        for tx_id in range(1, 2_001)
    ]
