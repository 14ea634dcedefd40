"""Reference SQL queries for the results of the jobs in ``volume``."""

from wickline.operators.series_sql import MINUTES_SQL, enriched_bars_sql, windowed_sql

_INDICATOR_NAMES = ["OBV", "AD", "ADOSC", "MFI", "BOP"]
_INDICATOR_KEYS = [name.lower() for name in _INDICATOR_NAMES]
_THRESHOLDS = "quantile_cont(mfi, 0.2) AS mfi_low, quantile_cont(mfi, 0.8) AS mfi_high"
_MFI_SIGNAL = "CASE WHEN mfi < mfi_low THEN 1 WHEN mfi > mfi_high THEN -1 ELSE 0 END"

_SIGNALS = f"""(
    WITH measured AS MATERIALIZED {enriched_bars_sql(MINUTES_SQL)}
    SELECT symbol, ts, close, IF(bar_no > 0 AND bar_no % 3 = 0, 1, 0) AS due,
        due * sign(sum(sign(coalesce(change, 0)) * volume) OVER last_three) AS signal_obv,
        due * sign(sum(ad_step) OVER last_three) AS signal_ad,
        due * sign(coalesce(adosc, 0)) AS signal_adosc,
        due * {_MFI_SIGNAL} AS signal_mfi,
        due * sign(close - open) AS signal_bop
    FROM measured JOIN (SELECT symbol, {_THRESHOLDS} FROM measured GROUP BY symbol) USING (symbol)
    WINDOW last_three AS (PARTITION BY symbol ORDER BY ts ROWS 2 PRECEDING))"""

_TRADING_SIMULATION = f"""(
    WITH held AS (
        SELECT *, (last_value(nullif(signal, 0) IGNORE NULLS) OVER w = 1) IS TRUE AS is_long FROM (
            SELECT symbol, ts, close, unnest({_INDICATOR_NAMES}) AS indicator,
                unnest([{", ".join(f"signal_{key}" for key in _INDICATOR_KEYS)}]) AS signal
            FROM {_SIGNALS})
        WINDOW w AS (PARTITION BY symbol, indicator ORDER BY ts)
    ), grown AS (
        SELECT *, is_long != lag(is_long, 1, false) OVER w AS trades,
            IF(lag(is_long) OVER w, close / lag(close) OVER w, 1) AS growth
        FROM held WINDOW w AS (PARTITION BY symbol, indicator ORDER BY ts)
    ), valued AS (
        SELECT *, 10000 * product(growth) OVER w AS equity, 10000 * close / first(close) OVER w AS hold_equity
        FROM grown WINDOW w AS (PARTITION BY symbol, indicator ORDER BY ts)
    )
    SELECT *, max(equity) OVER (PARTITION BY symbol, indicator ORDER BY ts) AS peak_equity FROM valued)"""

MFI_THRESHOLDS_SQL = f"""
    SELECT symbol, count(mfi) AS value_count, {_THRESHOLDS} FROM {windowed_sql(MINUTES_SQL)} GROUP BY symbol"""

PAST_ONLY_SIGNALS_SQL = f"""
    WITH bars AS (
        SELECT *, bars_after < ceil((bar_no + bars_after + 1) / 5) AS is_later FROM {windowed_sql(MINUTES_SQL)})
    SELECT symbol, ts, mfi, mfi_low, mfi_high, {_MFI_SIGNAL} AS signal
    FROM bars LEFT JOIN (SELECT symbol, {_THRESHOLDS} FROM bars WHERE NOT is_later GROUP BY symbol) USING (symbol)
    WHERE is_later AND bar_no > 0 AND bar_no % 3 = 0"""

VOLUME_SIGNALS_SQL = f"SELECT * EXCLUDE (close, due) FROM {_SIGNALS}"

POSITIONS_SQL = f"""
    SELECT symbol, ts, {", ".join(f"bool_or(is_long AND lower(indicator) = '{key}') AS long_{key}" for key in _INDICATOR_KEYS)}
    FROM {_TRADING_SIMULATION} GROUP BY symbol, ts"""

TRADES_SQL = f"""
    SELECT symbol, indicator, row_number() OVER w AS trade_no, ts, IF(is_long, 'buy', 'sell') AS side, close AS price,
        IF(is_long, NULL, (close - lag(close) OVER w) / lag(close) OVER w) AS trade_return
    FROM {_TRADING_SIMULATION} WHERE trades WINDOW w AS (PARTITION BY symbol, indicator ORDER BY ts)"""

BALANCES_SQL = f"""
    SELECT symbol, indicator, arg_max(equity, ts) AS final_balance,
        count(*) FILTER (trades AND is_long) AS buy_count, count(*) FILTER (trades AND NOT is_long) AS sell_count
    FROM {_TRADING_SIMULATION} GROUP BY symbol, indicator"""

BEST_BALANCES_SQL = f"""
    WITH balances AS MATERIALIZED (SELECT *, list_position({_INDICATOR_NAMES}, indicator) AS precedence FROM ({BALANCES_SQL}))
    SELECT symbol, CAST(count(*) AS INTEGER) AS place, a.indicator, a.final_balance
    FROM balances a JOIN balances b USING (symbol)
    WHERE IF(abs(b.final_balance / a.final_balance - 1) <= 1e-9,
        b.precedence <= a.precedence, b.final_balance > a.final_balance)
    GROUP BY symbol, a.indicator, a.final_balance HAVING place <= 3"""

EQUITY_CURVE_SQL = f"""
    SELECT symbol, indicator, CAST(timezone('UTC', ts) AS DATE) AS trade_date, equity, peak_equity, hold_equity
    FROM {_TRADING_SIMULATION} QUALIFY row_number() OVER (PARTITION BY symbol, indicator, trade_date ORDER BY ts DESC) = 1"""
