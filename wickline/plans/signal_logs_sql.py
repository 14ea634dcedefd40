"""Plain SQL equivalents of the jobs in ``signal_logs``."""

from wickline.operators.series_sql import (
    LIVE_SQL,
    local_time_sql,
    enriched_bars_sql,
    strategy_entries_sql,
    windowed_sql,
)
from wickline.plans.bars_sql import utc_time_sql
from wickline.plans.polls_sql import TESTED_BARS_SQL

_COLUMNS = "symbol, ts, signal_type, price, trigger_text"
_ENTRIES = f"""(
    SELECT symbol, {utc_time_sql("ts_text[:19]")} - to_minutes(CASE
            WHEN length(ts_text) = 19 THEN 0
            WHEN regexp_full_match(ts_text[20:], '[+-][0-9]{{2}}:[0-9]{{2}}') THEN IF(ts_text[20] = '-', -1, 1)
                * (60 * try_cast(ts_text[21:22] AS INTEGER) + try_cast(ts_text[24:] AS INTEGER)) END) AS ts,
        signal_type, price, coalesce(trigger_text, '') AS trigger_text
    FROM signal_history WHERE ts IS NOT NULL AND signal_type IN ('bullish', 'bearish'))"""

READABLE_HISTORY_SQL = f"""
    SELECT symbol, ts, {local_time_sql("ts")} AS local_time, signal_type, price, trigger_text FROM {_ENTRIES}"""

APPENDED_LOG_SQL = f"""
    SELECT *, 'history' AS source FROM {_ENTRIES}
    UNION ALL SELECT {_COLUMNS}, strategy FROM {strategy_entries_sql(TESTED_BARS_SQL)} WHERE signal = 1"""

COMPACTED_LOG_SQL = f"""
    SELECT symbol, ts, signal_type, trigger_text, count(*) AS copies,
        min(price) FILTER (isfinite(price)) AS min_price, max(price) FILTER (isfinite(price)) AS max_price
    FROM {_ENTRIES} GROUP BY ALL"""

MISSING_SIGNALS_SQL = f"""
    SELECT {_COLUMNS} FROM {strategy_entries_sql(enriched_bars_sql(LIVE_SQL))}
    ANTI JOIN {_ENTRIES} USING (symbol, ts, signal_type, trigger_text) WHERE signal = 1"""

CHARTED_HISTORY_SQL = f"""
    SELECT {_COLUMNS} FROM {_ENTRIES} JOIN (
        SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts
        FROM {windowed_sql(LIVE_SQL)} WHERE bars_after < 50 GROUP BY symbol
    ) USING (symbol) WHERE ts BETWEEN first_ts AND last_ts"""

LOG_SCORECARD_SQL = f"""
    SELECT symbol, signal_type, trigger_text, count(*) AS signal_count, count(next_return) AS settled,
        count(*) FILTER (IF(signal_type = 'bullish', next_return > 0, next_return < 0)) AS hits,
        coalesce(hits / nullif(settled, 0), 0) AS hit_rate, avg(next_return) AS mean_return
    FROM (SELECT DISTINCT symbol, ts, signal_type, trigger_text FROM {_ENTRIES})
    LEFT JOIN {windowed_sql(LIVE_SQL)} USING (symbol, ts) GROUP BY symbol, signal_type, trigger_text"""
