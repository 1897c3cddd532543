"""Check physical plan properties that affect job performance."""

import datetime as dt
import re

import pytest

from feedtally import workspace
from feedtally.operators import envelopes
from feedtally.plans.count_table.trends import daily_insert_trend
from feedtally.plans.replication import history
from feedtally.plans.replication.transactions import transaction_summary
from feedtally.plans.snapshots.loads import global_snapshot_sessions
from feedtally.sources.tables import read_feed
from tests.compare import get_query_plan


def test_transaction_summary_avoids_expand_and_extra_shuffles(spark, odd_dir):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(transaction_summary(spark, odd_dir)),
        re.MULTILINE,
    )
    assert operators.count("Exchange") == 2 and "Expand" not in operators


def test_unused_columns_and_json_fields_are_pruned(spark, sample_dir):
    plan = get_query_plan(
        envelopes.get_change_events(
            read_feed(spark, sample_dir), "r", having=["lsn"]
        ).select("lsn")
    )
    assert (
        "ReadSchema: struct<envelope:string>" in plan
        and 'StringContains(envelope,"r")' in plan
    )
    assert "txId" not in plan


def test_sink_type_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_query_plan(daily_insert_trend(spark, sample_dir))
    assert "EqualTo(sink_type,hour)" in plan and "emitted_at" not in plan


def test_row_history_sorts_without_payloads_and_reads_them_once(
    spark, odd_dir, crowded, monkeypatch
):
    materialized_plans = []
    materialize = workspace.materialize
    monkeypatch.setattr(
        workspace,
        "materialize",
        lambda df: materialized_plans.append(get_query_plan(df)) or materialize(df),
    )
    final_plan = get_query_plan(history.build_row_versions(read_feed(spark, odd_dir)))
    assert len(materialized_plans) > 2 and not any(
        "data:string" in plan or "envelope" in plan for plan in materialized_plans
    )
    assert final_plan.count("data:string") == 1
