"""Plain SQL equivalents of the training tables built by the jobs in ``models``."""

from wickline.operators.series_sql import FIVE_MINUTES_SQL, enriched_bars_sql

_BASE_FEATURES = "close volume rsi macd macd_signal atr mean_atr volume_ma20 shooting_star obv ad adosc mfi bop".split()
_COMPLETE_ROWS = f"""
    FROM (SELECT * REPLACE (bop_model AS bop) FROM {enriched_bars_sql(FIVE_MINUTES_SQL)})
    WINDOW w AS (PARTITION BY symbol ORDER BY ts) QUALIFY bar_no >= 35 AND target IS NOT NULL"""

FEATURES_24_SQL = f"""
    SELECT symbol, ts, {", ".join(_BASE_FEATURES)},
        {", ".join(f"lag({name}, {lag}) OVER w AS {name}_lag{lag}" for lag in (1, 2) for name in _BASE_FEATURES)},
        lead(signal_24) OVER w AS target {_COMPLETE_ROWS}"""

FEATURES_25_SQL = f"""
    SELECT symbol, ts, close, volume, rsi, macd, macd_signal, macd_hist,
        lag(rsi) OVER w AS rsi_lag1, lag(rsi, 2) OVER w AS rsi_lag2,
        lag(macd_hist) OVER w AS macd_hist_lag1, lag(macd_hist, 2) OVER w AS macd_hist_lag2,
        engulfing, lead(signal_25) OVER w AS target {_COMPLETE_ROWS}"""
