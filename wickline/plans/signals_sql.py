"""Plain SQL equivalents of the jobs in ``signals``."""

from wickline.operators.series_sql import (
    FIVE_MINUTES_SQL,
    MINUTES_SQL,
    enriched_bars_sql,
)

_ENRICHED_BARS = enriched_bars_sql(MINUTES_SQL)


def combined_flags_sql(flags: str) -> str:
    """Builds the SQL expressions for a rule family's combined bullish and bearish flags."""
    return f"""IF({flags}[1] OR {flags}[3] OR {flags}[4], 1, 0) AS bullish_combined,
        IF({flags}[2] OR {flags}[5], -1, 0) AS bearish_combined"""


def _family_sql(family: str) -> str:
    rules = ", ".join(
        f"{family}[{rule_no}] AS rule_{rule_no}" for rule_no in range(1, 6)
    )
    return f"SELECT symbol, ts, {rules}, {combined_flags_sql(family)} FROM {_ENRICHED_BARS}"


STRICT_SIGNALS_SQL = _family_sql("strict")
RELAXED_SIGNALS_SQL = _family_sql("relaxed")

CROSSOVERS_SQL = f"""
    SELECT symbol, ts, line_pair, IF(side > 0, 'UP', 'DOWN') AS direction FROM (
        SELECT *, IF(abs(gap) < 1e-14 * close, 0, sign(gap)) AS side FROM (
            SELECT symbol, ts, close, unnest(['macd_signal', 'close_lower_band', 'ma5_ma20']) AS line_pair,
                unnest([macd_hist, close - lower_band, ma5 - ma20]) AS gap
            FROM {_ENRICHED_BARS}))
    QUALIFY side * lag(side) OVER (PARTITION BY symbol, line_pair ORDER BY ts) = -1"""

SIGNAL_EVENTS_SQL = f"""
    SELECT symbol, ts, IF(place < 5, 'strict', 'relaxed') AS family, CAST(place % 5 + 1 AS INTEGER) AS rule_no,
        IF(rule_no IN (2, 5), 'bearish', 'bullish') AS signal_type, close AS price,
        ['RSI Divergence + Hammer', 'MACD Flip + ShootingStar', 'Bollinger Rebound + RSI + BullishEngulfing',
         'ATR Spike + Volume Surge + RSI<30', 'RSI>70 + MACD Cross + BearishEngulfing',
         'RSI up 3 bars + Hammer', 'MACD < Signal + ShootingStar', 'Near Lower BB + RSI>45 + BullishEngulfing',
         'ATR↑ + Vol↑ + RSI<35', 'RSI>65 + MACD<Signal + BearishEngulfing'][place + 1] AS trigger_text
    FROM (SELECT symbol, ts, close, unnest(range(10)) AS place, unnest(strict || relaxed) AS fired FROM {_ENRICHED_BARS})
    WHERE fired"""

STRATEGY_SIGNALS_SQL = f"""
    SELECT symbol, ts, signal_34, trigger_34, signal_25, trigger_25, signal_24 FROM {enriched_bars_sql(FIVE_MINUTES_SQL)}"""
