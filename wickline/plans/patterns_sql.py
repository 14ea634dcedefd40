"""Plain SQL equivalents of the jobs in ``patterns``."""

from wickline.operators.series_sql import MINUTES_SQL, scores_sql, windowed_sql

_WINDOWED_BARS = windowed_sql(MINUTES_SQL)


def pattern_rows_sql(windowed_bars: str) -> str:
    """Builds a subquery that unpivots the pattern columns to one row per bar and pattern, including non-matches."""
    return f"""(
    SELECT *, IF(pattern = 'GravestoneDoji', -code, code) // 100 AS signal,
        ['DOWN', 'NONE', 'UP'][signal + 2] AS direction
    FROM {windowed_bars} UNPIVOT (code FOR pattern IN (
        hammer AS Hammer, hanging_man AS HangingMan, inverted_hammer AS InvertedHammer, shooting_star AS ShootingStar,
        bullish_engulfing AS BullishEngulfing, bearish_engulfing AS BearishEngulfing, piercing_line AS PiercingLine,
        dark_cloud_cover AS DarkCloudCover, morning_star AS MorningStar, evening_star AS EveningStar,
        evening_doji_star AS EveningDojiStar, dragonfly_doji AS DragonflyDoji, gravestone_doji AS GravestoneDoji,
        long_line AS LongLine, three_line_strike AS ThreeLineStrike)))"""


ENGULFING_SQL = f"SELECT symbol, ts, engulfing, bullish_engulfing, bearish_engulfing FROM {_WINDOWED_BARS}"
HAMMERS_SQL = f"SELECT symbol, ts, hammer, hanging_man, inverted_hammer, shooting_star FROM {_WINDOWED_BARS}"
SINGLE_CANDLES_SQL = f"SELECT symbol, ts, dragonfly_doji, gravestone_doji, long_line FROM {_WINDOWED_BARS}"
PIERCING_SQL = (
    f"SELECT symbol, ts, piercing_line, dark_cloud_cover FROM {_WINDOWED_BARS}"
)
STARS_SQL = f"SELECT symbol, ts, morning_star, evening_star, evening_doji_star FROM {_WINDOWED_BARS}"
THREE_LINE_STRIKE_SQL = (
    f"SELECT symbol, ts, three_line_strike AS code FROM {_WINDOWED_BARS}"
)

PATTERN_SIGNALS_SQL = f"""
    SELECT symbol, ts, pattern, code, signal, direction FROM {pattern_rows_sql(_WINDOWED_BARS)} WHERE code != 0"""

PATTERN_SCORECARD_SQL = f"""
    SELECT symbol, pattern, {scores_sql("code != 0", "signal * next_return > 0")}
    FROM {pattern_rows_sql(_WINDOWED_BARS)} GROUP BY symbol, pattern"""
