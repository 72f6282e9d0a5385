"""Leg dispatch, event-time boundaries and the late-record audit."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.functions import timecols as T
from flowlens.operators import activity, lateness
from flowlens.operators import legs as L
from flowlens.operators.validation import split_transfers

EPOCH = datetime(1970, 1, 1)


def transfer(i, ms, amount=1.0, orig="C1", dest="C2", **nulls):
    """A transfer record made up for the tests, ``ms`` milliseconds after the epoch."""
    row = {
        "transaction_id": f"t{i}",
        "ts": EPOCH + timedelta(milliseconds=ms),
        "type": "payment",
        "amount": amount,
        "name_orig": orig,
        "old_balance_orig": 0.0,
        "new_balance_orig": 0.0,
        "name_dest": dest,
        "old_balance_dest": 0.0,
        "new_balance_dest": 0.0,
        "log_partition": 0,
        "log_offset": i,
        "ingest_ts": EPOCH,
    }
    row.update(nulls)
    return row


def test_window_boundaries(spark):
    rows = [transfer(0, 0), transfer(1, 1), transfer(2, 10_000), transfer(3, 10_000.9), transfer(4, 10_001)]
    df = spark.createDataFrame(rows, schemas.TRANSFERS)
    legs = L.with_event_time(L.dispatch(df)).withColumn("w", T.tumbling(F.col("event_time"), T.SECONDS_10).start)
    got = {(r["transaction_id"], r["direction"]): r["w"] for r in legs.collect()}

    def second(s):
        return EPOCH + timedelta(seconds=s)

    assert ("t0", "income") not in got and got[("t0", "outcome")] == second(0)
    assert got[("t1", "income")] == second(0) and got[("t1", "outcome")] == second(0)
    assert got[("t2", "income")] == second(0) and got[("t2", "outcome")] == second(10)
    assert got[("t3", "income")] == second(0) and got[("t3", "outcome")] == second(10)
    assert got[("t4", "income")] == second(10) and got[("t4", "outcome")] == second(10)


def test_validation_and_fan_out(spark):
    rows = [
        transfer(0, 5),
        transfer(1, 6, orig="C7", dest="C7"),
        transfer(2, 7, amount=0.0),
        transfer(3, 8, amount=-4.0),
        transfer(4, 9, type=None),
        transfer(5, 10, new_balance_dest=None, ts=None),
    ]
    rows[2]["transaction_id"] = "t0"
    df = spark.createDataFrame(rows, schemas.TRANSFERS)
    valid, rejected = split_transfers(df)
    assert sorted(r["log_offset"] for r in valid.collect()) == [0, 1, 2, 3]
    missing = {r["log_offset"]: r["missing_fields"] for r in rejected.collect()}
    assert missing == {4: ["type"], 5: ["ts", "new_balance_dest"]}
    legs = L.dispatch(valid).collect()
    assert len(legs) == 8
    self_legs = [r for r in legs if r["log_offset"] == 1]
    assert {r["direction"] for r in self_legs} == {"income", "outcome"}
    assert all(r["account"] == "C7" for r in self_legs)
    per_direction = {d: sum(r["amount"] for r in legs if r["direction"] == d) for d in ("income", "outcome")}
    assert per_direction["income"] == per_direction["outcome"] == -2.0


def _records(spark, arrivals):
    """Income legs of one made-up account, in arrival order."""
    rows = [
        ("0", "income-context", "A", EPOCH + timedelta(seconds=s), "payment", float(a), "B", 0, i, EPOCH)
        for i, (s, a) in enumerate(arrivals)
    ]
    return spark.createDataFrame(rows, schemas.LEG_EVENTS)


# One account, 10-second windows, 2 s of grace, in arrival order: (event second, amount).
ARRIVALS = [(101, 1), (111, 2), (105, 4), (113, 8), (106, 16), (107, 32), (200, 64)]


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_late_audit_per_record_rule(spark, block):
    legs = L.with_event_time(L.from_leg_log(_records(spark, ARRIVALS)))
    legs = legs.withColumn("event_time", F.col("ts"))
    w = T.tumbling(F.col("event_time"), T.SECONDS_10)
    recs = legs.select("topic", "log_partition", "log_offset", "event_time", "amount", w.end.alias("window_end"))
    marked = lateness.mark_late(recs, "event_time", "window_end", 2000, ["topic", "log_partition"], block=block)
    late = {r["log_offset"]: r["late"] for r in marked.collect()}
    assert late == {0: False, 1: False, 2: False, 3: False, 4: True, 5: True, 6: False}
    accepted = marked.filter(~F.col("late")).withColumn("w", w.start)
    totals = {r["w"].second + 60 * r["w"].minute: r["s"] for r in accepted.groupBy("w").agg(F.sum("amount").alias("s")).collect()}
    assert totals == {100: 5.0, 110: 10.0, 200: 64.0}


def test_cascade_equals_direct(spark, sf001):
    from flowlens.plans.inputs import leg_log_legs

    legs = leg_log_legs(spark, sf001)
    tens = activity.roll_up(legs, T.SECONDS_10)
    via_cascade = activity.merge_up(activity.merge_up(tens, T.HOUR), T.DAY)
    direct = activity.roll_up(legs, T.DAY)
    key = ["direction", "account", "window_start"]
    a = {tuple(r[k] for k in key): (round(r["total"], 6), r["txn_count"], r["last_ts"]) for r in via_cascade.collect()}
    b = {tuple(r[k] for k in key): (round(r["total"], 6), r["txn_count"], r["last_ts"]) for r in direct.collect()}
    assert a == b
