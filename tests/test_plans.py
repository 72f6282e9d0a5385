"""Physical plans: one pruned scan with pushed filters, and the expected
exchanges, so the jobs keep the shape that scales."""

from __future__ import annotations

import re

from flowlens.plans import leg_jobs, transfer_jobs


def formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_reads_transfers_once_with_pushed_filters(spark, sf0001):
    plan = formatted_plan(transfer_jobs.account_spectral_features(spark, sf0001))
    scans = re.findall(r"\(\d+\) Scan parquet", plan)
    assert len(scans) == 1
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    for field in ("transaction_id", "ts", "amount", "name_orig", "name_dest", "new_balance_dest"):
        assert f"IsNotNull({field})" in pushed
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert "ingest_ts" not in read_schema
    exchanges = re.findall(r"\(\d+\) Exchange", plan)
    assert len(exchanges) == 3


def test_roll_up_prunes_leg_columns(spark, sf0001):
    plan = formatted_plan(leg_jobs.income_daily(spark, sf0001))
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    for unused in ("counterparty", "type", "ingest_ts", "transaction_id"):
        assert unused not in read_schema
    assert "In(topic, [income-context])" in plan or "EqualTo(topic,income-context)" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
