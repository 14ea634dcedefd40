"""Reference SQL queries for the jobs in ``indicators``."""

from wickline.operators.series_sql import (
    FIVE_MINUTES_SQL,
    LIVE_SQL,
    MINUTES_SQL,
    enriched_bars_sql,
    windowed_sql,
)

_WINDOWED_BARS = windowed_sql(MINUTES_SQL)
_ENRICHED_BARS = enriched_bars_sql(MINUTES_SQL)
_FETCHED_BARS = f"(SELECT * FROM {LIVE_SQL} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 1000)"

FORWARD_RETURNS_SQL = (
    f"SELECT symbol, ts, close, next_ts, next_close, next_return FROM {_WINDOWED_BARS}"
)
MOVING_AVERAGES_SQL = f"SELECT symbol, ts, ma5, ma20, volume_ma20 FROM {_WINDOWED_BARS}"
BOLLINGER_BANDS_SQL = (
    f"SELECT symbol, ts, middle_band, upper_band, lower_band FROM {_WINDOWED_BARS}"
)
RSI_SQL = f"SELECT symbol, ts, rsi FROM {_ENRICHED_BARS}"
ATR_SQL = f"SELECT symbol, ts, true_range, atr, mean_atr FROM {_ENRICHED_BARS}"
MACD_SQL = f"SELECT symbol, ts, macd, macd_signal, macd_hist FROM {_ENRICHED_BARS}"
ON_BALANCE_VOLUME_SQL = f"SELECT symbol, ts, obv FROM {_WINDOWED_BARS}"
AD_OSCILLATOR_SQL = f"SELECT symbol, ts, ad, adosc FROM {_ENRICHED_BARS}"
MONEY_FLOW_INDEX_SQL = f"SELECT symbol, ts, mfi FROM {_WINDOWED_BARS}"
BALANCE_OF_POWER_SQL = f"SELECT symbol, ts, bop, bop_model FROM {_WINDOWED_BARS}"

INDICATOR_TABLE_SQL = f"""
    SELECT symbol, ts, open, high, low, close, volume, ma5, ma20, volume_ma20, upper_band, lower_band,
        rsi, atr, mean_atr, macd, macd_signal, macd_hist, obv, ad, adosc, mfi, bop
    FROM {enriched_bars_sql(FIVE_MINUTES_SQL)}"""

FETCH_DRIFT_SQL = f"""
    SELECT symbol, ts, a.bar_no + 1 AS bars, a.rsi AS rsi_full, a.atr AS atr_full, a.obv AS obv_full, a.ad AS ad_full,
        f.rsi AS rsi_fetch, f.atr AS atr_fetch, f.obv AS obv_fetch, f.ad AS ad_fetch
    FROM {enriched_bars_sql(LIVE_SQL)} a JOIN {enriched_bars_sql(_FETCHED_BARS)} f USING (symbol, ts) WHERE a.bars_after = 0"""
