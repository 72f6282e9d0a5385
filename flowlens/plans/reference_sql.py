"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can
state, over the log tables registered as views under their names. Tests run
each statement and compare it with the Spark job's result.

Times are computed on whole milliseconds (``epoch_us(ts) // 1000``) and
returned as UTC ``TIMESTAMP`` values; windows are epoch-aligned by integer
division, which is exact for the non-negative event times kept.
"""

DAY_MS = 86_400_000

_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL"
    for c in [
        "transaction_id",
        "ts",
        "type",
        "amount",
        "name_orig",
        "old_balance_orig",
        "new_balance_orig",
        "name_dest",
        "old_balance_dest",
        "new_balance_dest",
    ]
)

_LEG_LOG = """
WITH once AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM leg_events),
legs AS (
  SELECT CASE topic WHEN 'income-context' THEN 'income' ELSE 'outcome' END AS direction,
         account, transaction_id, amount, log_partition, log_offset,
         epoch_us(ts) // 1000 AS ts_ms,
         epoch_us(ts) // 1000 - CASE WHEN topic = 'income-context' THEN 1 ELSE 0 END AS ev
  FROM once
  WHERE account IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
    AND topic IN ('income-context', 'outcome-context')
)
"""

_TRANSFER_LEGS = f"""
WITH once AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM transfers WHERE {_COMPLETE}),
legs AS (
  SELECT 'income' AS direction, name_dest AS account, name_orig AS counterparty, transaction_id, type, amount,
         epoch_us(ts) // 1000 AS ts_ms, epoch_us(ts) // 1000 - 1 AS ev, log_partition, log_offset
  FROM once
  UNION ALL
  SELECT 'outcome', name_orig, name_dest, transaction_id, type, amount,
         epoch_us(ts) // 1000, epoch_us(ts) // 1000, log_partition, log_offset
  FROM once
)
"""

_ROUTE = """CASE WHEN replace(lower(regexp_replace(type, '^[ \\t]+|[ \\t]+$', '', 'g')), '_', '-')
     IN ('cash-in', 'cash-out', 'debit', 'transfert', 'payment')
     THEN replace(lower(regexp_replace(type, '^[ \\t]+|[ \\t]+$', '', 'g')), '_', '-') ELSE 'other' END"""


def _leg_activity(size_ms: int, direction: str | None) -> str:
    keep = "" if direction is None else f"AND direction = '{direction}'"
    head = "" if direction is None else ""
    dir_col = "direction, " if direction is None else ""
    return f"""{_LEG_LOG}
SELECT {dir_col}account,
       make_timestamp(ev // {size_ms} * {size_ms} * 1000) AS window_start,
       make_timestamp((ev // {size_ms} * {size_ms} + {size_ms}) * 1000) AS window_end,
       sum(amount) AS total, count(*) AS txn_count, make_timestamp(max(ts_ms) * 1000) AS last_ts
FROM legs WHERE ev >= 0 {keep}{head}
GROUP BY ALL
"""


INCOME_10S = _leg_activity(10_000, "income")
INCOME_HOURLY = _leg_activity(3_600_000, "income")
INCOME_DAILY = _leg_activity(DAY_MS, "income")
OUTCOME_10S = _leg_activity(10_000, "outcome")
OUTCOME_HOURLY = _leg_activity(3_600_000, "outcome")
OUTCOME_DAILY = _leg_activity(DAY_MS, "outcome")
ACTIVITY_1MIN = _leg_activity(60_000, None)
ACTIVITY_7D = _leg_activity(7 * DAY_MS, None)
ACTIVITY_90D = _leg_activity(90 * DAY_MS, None)

LEG_EVENT_TIME = """
WITH once AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM leg_events
              WHERE topic IN ('income-context', 'outcome-context')),
t AS (
  SELECT *, CASE topic WHEN 'income-context' THEN 'income' ELSE 'outcome' END AS direction,
         epoch_us(ts) // 1000 AS ts_ms,
         epoch_us(ts) // 1000 - CASE WHEN topic = 'income-context' THEN 1 ELSE 0 END AS ev
  FROM once WHERE ts IS NOT NULL
)
SELECT log_partition, log_offset, direction, account, transaction_id,
       make_timestamp(ts_ms * 1000) AS ts, make_timestamp(ev * 1000) AS event_time,
       type, amount, counterparty
FROM t WHERE ev >= 0
"""

VALIDATE_TRANSFERS = """
WITH once AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM transfers)
SELECT log_partition, log_offset, transaction_id, missing_fields FROM (
  SELECT *, list_filter([
      CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
      CASE WHEN ts IS NULL THEN 'ts' END,
      CASE WHEN type IS NULL THEN 'type' END,
      CASE WHEN amount IS NULL THEN 'amount' END,
      CASE WHEN name_orig IS NULL THEN 'name_orig' END,
      CASE WHEN old_balance_orig IS NULL THEN 'old_balance_orig' END,
      CASE WHEN new_balance_orig IS NULL THEN 'new_balance_orig' END,
      CASE WHEN name_dest IS NULL THEN 'name_dest' END,
      CASE WHEN old_balance_dest IS NULL THEN 'old_balance_dest' END,
      CASE WHEN new_balance_dest IS NULL THEN 'new_balance_dest' END], lambda x: x IS NOT NULL) AS missing_fields
  FROM once)
WHERE len(missing_fields) > 0
"""

ACCOUNT_DAILY_NET_FLOW = f"""{_TRANSFER_LEGS}
SELECT account, make_timestamp(ev // {DAY_MS} * {DAY_MS} * 1000) AS day_start,
       coalesce(sum(amount) FILTER (WHERE direction = 'income'), 0.0) AS received,
       coalesce(sum(amount) FILTER (WHERE direction = 'outcome'), 0.0) AS sent,
       coalesce(sum(amount) FILTER (WHERE direction = 'income'), 0.0)
         - coalesce(sum(amount) FILTER (WHERE direction = 'outcome'), 0.0) AS net,
       count(*) FILTER (WHERE direction = 'income') AS legs_in,
       count(*) FILTER (WHERE direction = 'outcome') AS legs_out
FROM legs WHERE ev >= 0 GROUP BY ALL
"""

TOP_RECEIVERS_DAILY = f"""{_TRANSFER_LEGS},
daily AS (
  SELECT account, ev // {DAY_MS} AS day, sum(amount) AS total, count(*) AS txn_count
  FROM legs WHERE ev >= 0 AND direction = 'income' GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY total DESC, txn_count DESC, account ASC) AS rank
  FROM daily
)
SELECT make_timestamp(day * {DAY_MS} * 1000) AS day_start, CAST(rank AS INTEGER) AS rank, account, total, txn_count
FROM ranked WHERE rank <= 10
"""

ROUTE_DAILY_ACTIVITY = f"""{_TRANSFER_LEGS}
SELECT direction, account, {_ROUTE} AS route,
       make_timestamp(ev // {DAY_MS} * {DAY_MS} * 1000) AS day_start,
       sum(amount) AS total, count(*) AS txn_count, make_timestamp(max(ts_ms) * 1000) AS last_ts
FROM legs WHERE ev >= 0 GROUP BY ALL
"""

TRANSFER_TYPE_VOLUME_DAILY = f"""
WITH once AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM transfers WHERE {_COMPLETE})
SELECT make_timestamp((epoch_us(ts) // 1000) // {DAY_MS} * {DAY_MS} * 1000) AS day_start, {_ROUTE} AS route,
       count(*) AS transfers, sum(amount) AS amount,
       count(DISTINCT name_orig) AS senders, count(DISTINCT name_dest) AS receivers
FROM once GROUP BY ALL
"""

CALENDAR_SLOT_LOSS = f"""{_TRANSFER_LEGS},
daily AS (
  SELECT direction, account, ev // {DAY_MS} AS day, day(make_timestamp(max(ts_ms) * 1000)) AS slot
  FROM legs WHERE ev >= 0 GROUP BY direction, account, ev // {DAY_MS}
),
agg AS (
  SELECT direction, account, day // 30 AS w, count(*) AS active_days,
         count(*) FILTER (WHERE slot >= 30) AS out_of_range,
         count(DISTINCT slot) FILTER (WHERE slot BETWEEN 1 AND 29) AS shown_days
  FROM daily GROUP BY ALL
)
SELECT direction, account, make_timestamp(w * {30 * DAY_MS * 1000}) AS window_start,
       active_days, out_of_range, shown_days, active_days - out_of_range - shown_days AS collided
FROM agg
"""

REPLAYED_TRANSFERS_REPORT = """
WITH once AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM transfers)
SELECT transaction_id, count(*) AS positions,
       make_timestamp(epoch_us(min(ingest_ts))) AS first_ingest_ts,
       make_timestamp(epoch_us(max(ingest_ts))) AS last_ingest_ts,
       count(DISTINCT (ts, type, amount, name_orig, old_balance_orig, new_balance_orig,
                       name_dest, old_balance_dest, new_balance_dest)) = 1 AS same_content
FROM once GROUP BY transaction_id HAVING count(*) >= 2
"""

DAILY_AGGREGATES_UPSERT = """
WITH once AS (
  SELECT DISTINCT ON (log_partition, log_offset) * FROM daily_aggregates
  WHERE total IS NOT NULL AND txn_count IS NOT NULL AND last_ts IS NOT NULL
    AND topic IN ('income-daily', 'outcome-daily')
)
SELECT CASE topic WHEN 'income-daily' THEN 'income' ELSE 'outcome' END AS direction, account,
       make_timestamp(epoch_us(window_start)) AS day_start,
       arg_max(total, log_offset) AS total, arg_max(txn_count, log_offset) AS txn_count,
       make_timestamp(epoch_us(arg_max(last_ts, log_offset))) AS last_ts,
       max(log_offset) AS log_offset, count(*) AS revisions
FROM once GROUP BY ALL
"""

LATE_LEG_AUDIT = f"""{_LEG_LOG},
kept AS (SELECT l.*, o.topic FROM legs l JOIN (SELECT DISTINCT ON (log_partition, log_offset) log_partition,
         log_offset, topic FROM leg_events) o USING (log_partition, log_offset) WHERE ev >= 0),
timed AS (
  SELECT *, max(ev) OVER (PARTITION BY topic, log_partition ORDER BY log_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
  FROM kept
)
SELECT log_partition, log_offset, direction, account, make_timestamp(ev * 1000) AS event_time,
       make_timestamp(ev // 10000 * 10000 * 1000) AS window_start, make_timestamp(st * 1000) AS stream_time,
       (ev // 10000 * 10000 + 10000 + 2000) <= st AS late
FROM timed
"""

LATE_LEG_CORRECTIONS = f"""{_LEG_LOG},
timed AS (
  SELECT *, max(ev) OVER (PARTITION BY direction, log_partition ORDER BY log_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
  FROM legs WHERE ev >= 0
),
marked AS (SELECT *, (ev // 10000 * 10000 + 12000) <= st AS late FROM timed)
SELECT direction, account, make_timestamp(ev // {DAY_MS} * {DAY_MS} * 1000) AS day_start,
       sum(amount) FILTER (NOT late) AS old_total, sum(amount) AS new_total,
       count(*) FILTER (NOT late) AS old_count, count(*) AS new_count,
       make_timestamp(max(ts_ms) FILTER (NOT late) * 1000) AS old_last_ts, make_timestamp(max(ts_ms) * 1000) AS new_last_ts
FROM marked GROUP BY ALL HAVING bool_or(late)
"""

RECONCILE_DAILY_ROLLUPS = f"""{_LEG_LOG},
expected AS (
  SELECT direction, account, ev // {DAY_MS} AS day, sum(amount) AS t, count(*) AS n FROM legs WHERE ev >= 0 GROUP BY ALL
),
published AS (
  SELECT CASE topic WHEN 'income-daily' THEN 'income' ELSE 'outcome' END AS direction, account,
         epoch_us(window_start) // 1000 // {DAY_MS} AS day,
         arg_max(total, (log_offset, log_partition)) AS t, arg_max(txn_count, (log_offset, log_partition)) AS n
  FROM daily_aggregates WHERE total IS NOT NULL AND txn_count IS NOT NULL AND last_ts IS NOT NULL GROUP BY ALL
)
SELECT direction, account, make_timestamp(day * {DAY_MS} * 1000) AS day_start,
       CASE WHEN p.n IS NULL THEN 'missing' WHEN e.n IS NULL THEN 'extra' ELSE 'differs' END AS status,
       p.t AS published_total, e.t AS expected_total, p.n AS published_count, e.n AS expected_count
FROM published p FULL JOIN expected e USING (direction, account, day)
WHERE p.n IS NULL OR e.n IS NULL OR p.n <> e.n OR abs(p.t - e.t) > 1e-9 * greatest(abs(p.t), abs(e.t))
"""

LATE_DAILY_AUDIT = f"""
WITH once AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM daily_aggregates WHERE last_ts IS NOT NULL),
t AS (
  SELECT *, (epoch_us(window_start) // 1000) // {180 * DAY_MS} * {180 * DAY_MS} AS w,
         epoch_us(last_ts) // 1000 AS ev FROM once
),
timed AS (
  SELECT *, max(ev) OVER (PARTITION BY topic, log_partition ORDER BY log_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
  FROM t
)
SELECT log_partition, log_offset, topic, account, make_timestamp(w * 1000) AS window_start,
       make_timestamp(st * 1000) AS stream_time, (w + {181 * DAY_MS}) <= st AS late
FROM timed
"""

AGGREGATE_EVENT_TIME = """
SELECT 'daily_aggregates' AS source, log_partition, log_offset, account, topic,
       make_timestamp(epoch_us(last_ts)) AS event_time
FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM daily_aggregates)
UNION ALL
SELECT 'history_revisions', log_partition, log_offset, account, topic,
       make_timestamp(epoch_us(list_max([e.last_ts FOR e IN history])))
FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM history_revisions)
"""

HISTORY_REVISION_AUDIT = """
WITH once AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM history_revisions),
seq AS (
  SELECT topic, account, window_start, log_partition, log_offset,
         coalesce(history, []) AS cur,
         lag(coalesce(history, [])) OVER w AS prev,
         lag(log_offset) OVER w AS prev_offset
  FROM once WINDOW w AS (PARTITION BY topic, account, window_start ORDER BY log_offset)
)
SELECT topic, account, make_timestamp(epoch_us(window_start)) AS window_start, log_partition, log_offset, prev_offset,
       CASE WHEN len(cur) < len(prev) THEN 'shorter' ELSE 'changed' END AS reason
FROM seq
WHERE prev_offset IS NOT NULL
  AND (len(cur) < len(prev) OR list_slice(cur, 1, len(prev)) IS DISTINCT FROM prev)
"""


def _leg_histories(period_ms: int, window_ms: int, direction: str | None) -> str:
    keep = "" if direction is None else f"AND direction = '{direction}'"
    dir_col = "direction, " if direction is None else ""
    return f"""{_LEG_LOG},
periods AS (
  SELECT direction, account, ev // {period_ms} * {period_ms} AS p, sum(amount) AS total, count(*) AS txn_count,
         max(ts_ms) AS last_ms
  FROM legs WHERE ev >= 0 {keep} GROUP BY ALL
)
SELECT {dir_col}account, make_timestamp(p // {window_ms} * {window_ms} * 1000) AS window_start,
       make_timestamp((p // {window_ms} * {window_ms} + {window_ms}) * 1000) AS window_end,
       list(struct_pack(period_start := make_timestamp(p * 1000), total := total, txn_count := txn_count,
                        last_ts := make_timestamp(last_ms * 1000)) ORDER BY p) AS history
FROM periods GROUP BY direction, account, p // {window_ms}
"""


INCOME_HISTORY_30D = _leg_histories(DAY_MS, 30 * DAY_MS, "income")
OUTCOME_HISTORY_30D = _leg_histories(DAY_MS, 30 * DAY_MS, "outcome")
HISTORY_180D = _leg_histories(DAY_MS, 180 * DAY_MS, None)
INCOME_HOURLY_HISTORY_1D = _leg_histories(3_600_000, DAY_MS, "income")

AMOUNTS_10S = f"""{_LEG_LOG}
SELECT direction, account, make_timestamp(ev // 10000 * 10000 * 1000) AS window_start,
       make_timestamp((ev // 10000 * 10000 + 10000) * 1000) AS window_end,
       list(amount ORDER BY ts_ms, transaction_id, log_partition, log_offset) AS amounts
FROM legs WHERE ev >= 0 GROUP BY direction, account, ev // 10000
"""

HISTORY_FROM_DAILY_AGGREGATES = f"""
WITH newest AS (
  SELECT * FROM daily_aggregates
  WHERE total IS NOT NULL AND txn_count IS NOT NULL AND last_ts IS NOT NULL
    AND topic IN ('income-daily', 'outcome-daily')
  QUALIFY row_number() OVER (PARTITION BY topic, account, window_start ORDER BY log_offset DESC) = 1
), d AS (
  SELECT CASE topic WHEN 'income-daily' THEN 'income' ELSE 'outcome' END AS direction, account,
         epoch_us(window_start) // 1000 AS p, total, txn_count, epoch_us(last_ts) // 1000 AS last_ms
  FROM newest
)
SELECT direction, account, make_timestamp(p // {30 * DAY_MS} * {30 * DAY_MS * 1000}) AS window_start,
       make_timestamp((p // {30 * DAY_MS} * {30 * DAY_MS} + {30 * DAY_MS}) * 1000) AS window_end,
       list(struct_pack(period_start := make_timestamp(p * 1000), total := total,
                        txn_count := CAST(txn_count AS BIGINT), last_ts := make_timestamp(last_ms * 1000))
            ORDER BY p) AS history
FROM d GROUP BY direction, account, p // {30 * DAY_MS}
"""

LATEST_HISTORY_REVISIONS = """
SELECT topic, account, make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end,
       [struct_pack(total := e.total, txn_count := e.txn_count,
                    last_ts := make_timestamp(epoch_us(e.last_ts))) FOR e IN history] AS history,
       log_partition, log_offset, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts
FROM history_revisions
QUALIFY row_number() OVER (PARTITION BY topic, account, window_start ORDER BY log_offset DESC) = 1
"""
