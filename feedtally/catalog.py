"""Registry of CLI jobs. Each job is exposed as a subcommand named after its function."""

from feedtally.plans.count_table import audits, models, trends, upkeep
from feedtally.plans.counting import activity, estimates, inserts
from feedtally.plans.decoding import own_schemas, payloads, records, typed_tables
from feedtally.plans.delivery import backlog, health, lateness
from feedtally.plans.replication import history, mirror, sizes, transactions
from feedtally.plans.snapshots import coverage, dumps, loads
from feedtally.streaming import (
    closing_reports,
    commit_counts,
    ingest,
    insert_counts,
    intake,
    live_counts,
    mirrors,
    silences,
    snapshot_sessions,
    surges,
)

# Jobs whose source, sink and checkpoint are defined in a config file.
CONFIGURED_JOBS = (
    insert_counts.count_inserts,
    insert_counts.count_fleet_inserts,
    insert_counts.count_record_inserts,
    insert_counts.list_corrections,
    snapshot_sessions.size_snapshots,
    snapshot_sessions.list_session_corrections,
    ingest.archive_feed,
    ingest.ingest_changes,
    ingest.relay_records,
    intake.list_quarantine,
    closing_reports.close_days,
    closing_reports.list_day_corrections,
    closing_reports.count_sliding,
    closing_reports.list_sliding_corrections,
    commit_counts.count_by_deadline,
    commit_counts.count_distinct_inserts,
    live_counts.keep_live_counts,
    mirrors.keep_mirror,
    mirrors.keep_typed_mirror,
    silences.watch_for_silence,
    surges.watch_for_surges,
    surges.list_surge_corrections,
    inserts.deliver_counts,
    inserts.export_counts,
    dumps.dump_source_table,
)

# Jobs that read a directory of archived tables.
ARCHIVE_JOBS = (
    insert_counts.insert_count_job,
    insert_counts.topic_insert_count_job,
    insert_counts.insert_count_fleet_job,
    insert_counts.record_insert_count_job,
    insert_counts.wall_clock_insert_count_job,
    snapshot_sessions.snapshot_session_job,
    closing_reports.stream_daily_close,
    closing_reports.stream_sliding_insert_counts,
    commit_counts.stream_event_time_counts,
    commit_counts.stream_distinct_insert_counts,
    live_counts.stream_live_counts,
    mirrors.stream_change_mirror,
    silences.stream_silence_alerts,
    surges.stream_surge_alerts,
    records.feed_quarantine,
    records.envelope_decode,
    records.change_record_export,
    records.typed_envelope_records,
    records.table_selection_report,
    own_schemas.schema_envelope_decode,
    own_schemas.declared_type_changes,
    payloads.after_image_fields,
    payloads.payload_catalog_check,
    payloads.payload_schema_versions,
    payloads.updated_column_counts,
    typed_tables.invoice_payload_decode,
    typed_tables.typed_table_rows,
    inserts.insert_count_backfill,
    inserts.event_time_insert_counts,
    inserts.calendar_insert_counts,
    inserts.local_day_insert_counts,
    inserts.payload_time_insert_counts,
    activity.table_change_counts,
    activity.change_volume_rollup,
    activity.top_tables_daily,
    activity.bulk_insert_bursts,
    activity.peak_insert_rate,
    estimates.approx_changed_rows,
    estimates.approx_hot_rows,
    loads.global_snapshot_sessions,
    loads.snapshot_table_sizes,
    loads.snapshot_duration_model,
    coverage.snapshot_backfill,
    coverage.snapshot_completeness,
    coverage.snapshot_marker_audit,
    upkeep.count_table_validate,
    upkeep.count_table_dedup,
    upkeep.count_table_upsert,
    upkeep.count_table_day_repair,
    upkeep.count_table_compaction,
    audits.count_table_consistency,
    audits.count_table_reconcile,
    audits.count_emit_delay,
    trends.hourly_series_fill,
    trends.daily_insert_trend,
    trends.insert_rate_anomalies,
    trends.insert_level_shifts,
    models.hourly_insert_forecast,
    models.daily_load_clusters,
    lateness.arrival_vs_commit_counts,
    lateness.watermark_delay_losses,
    lateness.approx_lag_quantiles,
    lateness.redelivery_report,
    health.capture_job_health,
    health.commit_time_audit,
    health.overtaken_rows,
    backlog.topic_backlog_audit,
    mirror.current_rows_merge,
    mirror.source_rows_as_of,
    history.row_version_history,
    history.change_sequence_audit,
    history.lost_update_audit,
    history.key_change_chains,
    sizes.table_size_daily,
    transactions.transaction_summary,
    transactions.co_changed_table_groups,
    transactions.transaction_replay_groups,
)
