"""Each query whose result plain SQL can state equals its DuckDB reference."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duckdb_rows
from flowlens.plans import daily_jobs, history_jobs, ledger_jobs, leg_jobs, transfer_jobs
from flowlens.plans import reference_sql as R

CASES = {
    "income_10s": (leg_jobs.income_10s, R.INCOME_10S),
    "income_hourly": (leg_jobs.income_hourly, R.INCOME_HOURLY),
    "income_daily": (leg_jobs.income_daily, R.INCOME_DAILY),
    "outcome_10s": (leg_jobs.outcome_10s, R.OUTCOME_10S),
    "outcome_hourly": (leg_jobs.outcome_hourly, R.OUTCOME_HOURLY),
    "outcome_daily": (leg_jobs.outcome_daily, R.OUTCOME_DAILY),
    "activity_1min": (leg_jobs.activity_1min, R.ACTIVITY_1MIN),
    "activity_7d": (leg_jobs.activity_7d, R.ACTIVITY_7D),
    "activity_90d": (leg_jobs.activity_90d, R.ACTIVITY_90D),
    "leg_event_time": (leg_jobs.leg_event_time, R.LEG_EVENT_TIME),
    "validate_transfers": (transfer_jobs.validate_transfers, R.VALIDATE_TRANSFERS),
    "account_daily_net_flow": (transfer_jobs.account_daily_net_flow, R.ACCOUNT_DAILY_NET_FLOW),
    "top_receivers_daily": (transfer_jobs.top_receivers_daily, R.TOP_RECEIVERS_DAILY),
    "route_daily_activity": (transfer_jobs.route_daily_activity, R.ROUTE_DAILY_ACTIVITY),
    "transfer_type_volume_daily": (transfer_jobs.transfer_type_volume_daily, R.TRANSFER_TYPE_VOLUME_DAILY),
    "calendar_slot_loss": (transfer_jobs.calendar_slot_loss, R.CALENDAR_SLOT_LOSS),
    "replayed_transfers_report": (transfer_jobs.replayed_transfers_report, R.REPLAYED_TRANSFERS_REPORT),
    "daily_aggregates_upsert": (daily_jobs.daily_aggregates_upsert, R.DAILY_AGGREGATES_UPSERT),
    "late_leg_audit": (leg_jobs.late_leg_audit, R.LATE_LEG_AUDIT),
    "late_leg_corrections": (ledger_jobs.late_leg_corrections, R.LATE_LEG_CORRECTIONS),
    "reconcile_daily_rollups": (ledger_jobs.reconcile_daily_rollups, R.RECONCILE_DAILY_ROLLUPS),
    "late_daily_audit": (daily_jobs.late_daily_audit, R.LATE_DAILY_AUDIT),
    "aggregate_event_time": (daily_jobs.aggregate_event_time, R.AGGREGATE_EVENT_TIME),
    "history_revision_audit": (history_jobs.history_revision_audit, R.HISTORY_REVISION_AUDIT),
    "income_history_30d": (leg_jobs.income_history_30d, R.INCOME_HISTORY_30D),
    "outcome_history_30d": (leg_jobs.outcome_history_30d, R.OUTCOME_HISTORY_30D),
    "history_180d": (leg_jobs.history_180d, R.HISTORY_180D),
    "income_hourly_history_1d": (leg_jobs.income_hourly_history_1d, R.INCOME_HOURLY_HISTORY_1D),
    "amounts_10s": (leg_jobs.amounts_10s, R.AMOUNTS_10S),
    "history_from_daily_aggregates": (daily_jobs.history_from_daily_aggregates, R.HISTORY_FROM_DAILY_AGGREGATES),
    "latest_history_revisions": (history_jobs.latest_history_revisions, R.LATEST_HISTORY_REVISIONS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    result = job(spark, data_dir)
    names, expected = duckdb_rows(data_dir, sql)
    assert result.columns == names
    assert_same_rows(result.collect(), expected)
