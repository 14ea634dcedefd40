"""Plain SQL equivalents of the jobs in ``polls``."""

from wickline.operators.series_sql import VALID_SQL, enriched_bars_sql
from wickline.plans.bars_sql import decimal_sql

_FIELDS = ", ".join(
    f"{decimal_sql(f'(kline ->> {index})')} AS {name}"
    for index, name in enumerate(["millis", "open", "high", "low", "close", "volume"])
)

# Reject trailing commas explicitly: DuckDB's JSON parser accepts them, but they are not valid JSON.
KLINES_SQL = f"""
    SELECT poll_id, CAST(bar_no AS INTEGER) AS bar_no, symbol, polled_at,
        timezone('UTC', epoch_ms(try_cast(millis AS BIGINT))) AS ts, open, high, low, close, volume,
        bar_no = klines - 1 AS is_forming
    FROM (
        SELECT *, coalesce(millis > lag(millis) OVER (PARTITION BY poll_id ORDER BY bar_no), true) AS rises FROM (
            SELECT *, {_FIELDS} FROM (
                SELECT poll_id, symbol, polled_at, len(parts) AS klines, unnest(parts) AS kline,
                    unnest(range(len(parts))) AS bar_no
                FROM (
                    SELECT DISTINCT poll_id, symbol, polled_at, json_extract(try_cast(payload AS JSON), '$[*]') AS parts
                    FROM kline_polls WHERE NOT regexp_matches(payload, ',\\s*]')))))
    QUALIFY klines >= 2 AND bool_and(
        (json_array_length(kline) = 12 AND millis % 1 = 0 AND rises AND {VALID_SQL}) IS TRUE
    ) OVER (PARTITION BY poll_id)"""

TESTED_BARS_SQL = f"(SELECT * FROM {enriched_bars_sql(f'({KLINES_SQL})', 'poll_id')} WHERE bars_after = 1)"

_LATEST_POLLS = f"""(SELECT * FROM ({KLINES_SQL})
    QUALIFY rank() OVER (PARTITION BY symbol ORDER BY polled_at DESC, poll_id DESC) = 1)"""

CHART_ROWS_SQL = f"""
    SELECT *, IF(trigger_34 || trigger_25 != '', 1.005 * close, NULL) AS marker_price FROM (
        SELECT symbol, ts, open, high, low, close, volume, is_forming,
            rsi, atr, mean_atr, volume_ma20, macd, macd_signal,
            IF(bars_after = 1, trigger_34, '') AS trigger_34, IF(bars_after = 1, trigger_25, '') AS trigger_25
        FROM {enriched_bars_sql(_LATEST_POLLS)} WHERE bars_after < 50)"""

COVERAGE_SQL = f"""
    WITH klines AS MATERIALIZED (
        SELECT *, lead(is_forming) OVER (PARTITION BY poll_id ORDER BY ts) AS is_tested FROM ({KLINES_SQL})
    ), tests AS (
        SELECT symbol, count(*) AS tests, count(DISTINCT ts) AS tested, min(ts) AS first_ts, max(ts) AS last_ts
        FROM klines WHERE is_tested GROUP BY symbol
    ), closed AS (
        SELECT symbol, count(DISTINCT ts) AS seen FROM klines JOIN tests USING (symbol)
        WHERE NOT is_forming AND ts BETWEEN first_ts AND last_ts GROUP BY symbol
    )
    SELECT symbol, polls, polls - coalesce(tests, 0) AS failed_polls, coalesce(tested, 0) AS tested_bars,
        coalesce(tests - tested, 0) AS repeat_tests, coalesce(seen - tested, 0) AS missed_bars, first_ts, last_ts
    FROM (SELECT symbol, count(DISTINCT poll_id) AS polls FROM kline_polls GROUP BY symbol)
        LEFT JOIN tests USING (symbol) LEFT JOIN closed USING (symbol)"""
