"""Reference SQL for the expected output of the streaming jobs after all input has been processed."""

from wickline.operators.series_sql import (
    accepted_records_sql,
    bucket_sql,
    latest_bars_sql,
    local_time_sql,
    enriched_bars_sql,
    resampled_sql,
    strategy_entries_sql,
)
from wickline.plans.patterns_sql import pattern_rows_sql
from wickline.plans.polls_sql import KLINES_SQL, TESTED_BARS_SQL
from wickline.plans.predictions_sql import settled_sql
from wickline.plans.signals_sql import combined_flags_sql

_FEED_INDICATORS_SQL = enriched_bars_sql(accepted_records_sql("live_bars"))
_ON_TIME_MINUTE_BARS_SQL = latest_bars_sql(
    f"(SELECT * FROM minute_bars WHERE received_at >= ts AND received_at < {bucket_sql(5)} + INTERVAL 15 MINUTE)"
)


def _signals_sql(enriched_bars: str) -> str:
    return f"""
    SELECT symbol, ts, strategy, signal_type, price, trigger_text
    FROM {strategy_entries_sql(enriched_bars)} WHERE signal != 0"""


CLOSED_BARS_SQL = f"""
    SELECT * FROM {resampled_sql(_ON_TIME_MINUTE_BARS_SQL, 5)}
    WHERE ts + INTERVAL 15 MINUTE <= (SELECT max(ts) FROM {_ON_TIME_MINUTE_BARS_SQL})"""

ENRICHED_BARS_SQL = f"""
    SELECT symbol, ts, close, rsi, atr, mean_atr, macd, macd_signal, lower_band, volume_ma20, obv, ad, adosc, mfi,
        engulfing, hammer, shooting_star
    FROM {_FEED_INDICATORS_SQL}"""

FEED_SIGNALS_SQL = _signals_sql(_FEED_INDICATORS_SQL)
MINUTE_SIGNALS_SQL = _signals_sql(enriched_bars_sql(f"({CLOSED_BARS_SQL})"))
SETTLED_PREDICTIONS_SQL = settled_sql(accepted_records_sql("live_bars"))

STRATEGY_HIT_RATES_SQL = f"""
    SELECT symbol, strategy, count(next_return) FILTER (signal != 0) AS settled,
        count(*) FILTER (signal * next_return > 0) AS hits, coalesce(hits / nullif(settled, 0), 0) AS hit_rate,
        bool_or(signal != 0 AND bars_after = 0) AS is_waiting
    FROM {strategy_entries_sql(_FEED_INDICATORS_SQL)} GROUP BY symbol, strategy"""

STRATEGY_34_RESULTS_SQL = f"""
    SELECT poll_id, symbol, ts, {local_time_sql("ts")} AS local_time, close,
        signal_34 AS bullish_combined, trigger_34 AS trigger_text
    FROM {TESTED_BARS_SQL}"""

PATTERN_SCAN_SQL = f"""
    SELECT poll_id, pattern, symbol, ts, code, signal, direction FROM {pattern_rows_sql(TESTED_BARS_SQL)}"""

RULE_ALERTS_SQL = f"""
    SELECT poll_id, family, symbol, ts, close,
        coalesce(array_to_string(list_where([1, 2, 3, 4, 5], flags), ','), '') AS fired_rules,
        {combined_flags_sql("flags")}
    FROM (SELECT *, unnest(['strict', 'relaxed']) AS family, unnest([strict, relaxed]) AS flags
        FROM {TESTED_BARS_SQL})"""

POLLED_BARS_SQL = f"""
    SELECT symbol, ts, open, high, low, close, volume, poll_id,
        min(polled_at) OVER (PARTITION BY symbol, ts) AS first_seen_at
    FROM ({KLINES_SQL}) WHERE NOT is_forming
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY polled_at DESC, poll_id DESC) = 1"""
