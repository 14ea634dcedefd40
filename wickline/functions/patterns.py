"""Candlestick patterns. Each column holds the pattern code (100 or -100) on a match, and 0 otherwise."""

from dataclasses import dataclass

from wickline.functions.formulas import Formulas, rolling_mean

# Candle features and their thresholds, which are based on rolling means that exclude the current bar. The "near"
# tolerance applies to the previous candle, so its window excludes that bar too.
_CANDLE_FEATURES: Formulas = {
    "white": "close >= open",
    "top": "greatest(open, close)",
    "bottom": "least(open, close)",
    "body": "abs(close - open)",
    "span": "high - low",
    "upper_shadow": "high - greatest(open, close)",
    "lower_shadow": "least(open, close) - low",
    "shadows": "upper_shadow + lower_shadow",
    **rolling_mean("usual_body", "body", 10, skip=1),
    **rolling_mean("usual_span", "span", 10, skip=1),
    **rolling_mean("recent_span", "span", 5, skip=2),
    **rolling_mean("usual_shadows", "shadows", 10, skip=1),
    "tiny": "0.1 * usual_span",
    "near": "0.2 * recent_span",
    "short_shadow": "0.5 * usual_shadows",
    "long_body": "body > usual_body",
    "doji": "body <= tiny",
    "hammer_shape": "body < usual_body AND lower_shadow > body AND upper_shadow < tiny",
    "inverted_shape": "body < usual_body AND upper_shadow > body AND lower_shadow < tiny",
    "gaps_up": "bottom > top_lag1",
    "gaps_down": "top < bottom_lag1",
    "opens_near_body": "open >= bottom_lag1 - near AND open <= top_lag1 + near",
    "step_up": "white AND white_lag1 AND close > close_lag1 AND opens_near_body",
    "step_down": "NOT white AND NOT white_lag1 AND close < close_lag1 AND opens_near_body",
    "morning_shape": """NOT white_lag2 AND long_body_lag2 AND gaps_down_lag1
        AND white AND long_body AND close > close_lag2 + 0.3 * body_lag2""",
    "evening_shape": """white_lag2 AND long_body_lag2 AND gaps_up_lag1
        AND NOT white AND long_body AND close < close_lag2 - 0.3 * body_lag2""",
}


def _pattern_code_expr(
    warmup_bars: int, plus: str = "false", minus: str = "false"
) -> str:
    return f"CASE WHEN bar_no < {warmup_bars} THEN 0 WHEN {plus} THEN 100 WHEN {minus} THEN -100 ELSE 0 END"


PATTERN_CODES: Formulas = _CANDLE_FEATURES | {
    "engulfing": _pattern_code_expr(
        2,
        plus="white AND NOT white_lag1 AND close > open_lag1 AND open < close_lag1",
        minus="NOT white AND white_lag1 AND open > close_lag1 AND close < open_lag1",
    ),
    "bullish_engulfing": "greatest(engulfing, 0)",
    "bearish_engulfing": "least(engulfing, 0)",
    "hammer": _pattern_code_expr(11, plus="hammer_shape AND bottom <= low_lag1 + near"),
    "hanging_man": _pattern_code_expr(
        11, minus="hammer_shape AND bottom >= high_lag1 - near"
    ),
    "inverted_hammer": _pattern_code_expr(11, plus="inverted_shape AND gaps_down"),
    "shooting_star": _pattern_code_expr(11, minus="inverted_shape AND gaps_up"),
    "dragonfly_doji": _pattern_code_expr(
        10, plus="doji AND upper_shadow < tiny AND lower_shadow > tiny"
    ),
    "gravestone_doji": _pattern_code_expr(
        10, plus="doji AND lower_shadow < tiny AND upper_shadow > tiny"
    ),
    "plain_long_body": "long_body AND upper_shadow < short_shadow AND lower_shadow < short_shadow",
    "long_line": _pattern_code_expr(
        10, plus="plain_long_body AND white", minus="plain_long_body AND NOT white"
    ),
    "piercing_line": _pattern_code_expr(
        11,
        plus="""NOT white_lag1 AND long_body_lag1 AND white AND long_body
            AND open < low_lag1 AND close > close_lag1 + 0.5 * body_lag1 AND close < open_lag1""",
    ),
    "dark_cloud_cover": _pattern_code_expr(
        11,
        minus="""white_lag1 AND long_body_lag1 AND NOT white
            AND open > high_lag1 AND close < close_lag1 - 0.5 * body_lag1 AND close > open_lag1""",
    ),
    "morning_star": _pattern_code_expr(12, plus="morning_shape AND NOT long_body_lag1"),
    "evening_star": _pattern_code_expr(
        12, minus="evening_shape AND NOT long_body_lag1"
    ),
    "evening_doji_star": _pattern_code_expr(12, minus="evening_shape AND doji_lag1"),
    "three_line_strike": _pattern_code_expr(
        8,
        plus="step_up_lag2 AND step_up_lag1 AND NOT white AND open > close_lag1 AND close < open_lag3",
        minus="step_down_lag2 AND step_down_lag1 AND white AND open < close_lag1 AND close > open_lag3",
    ),
}


@dataclass(frozen=True)
class Pattern:
    """A pattern's display name, its code column, and the direction that a positive code predicts."""

    name: str
    column: str
    polarity: int = 1


PATTERNS = (
    Pattern("Hammer", "hammer"),
    Pattern("HangingMan", "hanging_man"),
    Pattern("InvertedHammer", "inverted_hammer"),
    Pattern("ShootingStar", "shooting_star"),
    Pattern("BullishEngulfing", "bullish_engulfing"),
    Pattern("BearishEngulfing", "bearish_engulfing"),
    Pattern("PiercingLine", "piercing_line"),
    Pattern("DarkCloudCover", "dark_cloud_cover"),
    Pattern("MorningStar", "morning_star"),
    Pattern("EveningStar", "evening_star"),
    Pattern("EveningDojiStar", "evening_doji_star"),
    Pattern("DragonflyDoji", "dragonfly_doji"),
    Pattern("GravestoneDoji", "gravestone_doji", polarity=-1),
    Pattern("LongLine", "long_line"),
    Pattern("ThreeLineStrike", "three_line_strike"),
)
