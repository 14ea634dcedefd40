"""Jobs that detect candlestick patterns in the 1-minute history and evaluate their predictive accuracy."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import job
from wickline.operators.bars import BAR_KEY
from wickline.operators.scorecards import prioritize_patterns, score_patterns
from wickline.operators.series import measure
from wickline.operators.signals import PATTERN_COLUMNS, unpivot_patterns
from wickline.sources.storage import Store
from wickline.sources.tables import MINUTE_BARS


@job
def engulfing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detects candles whose body engulfs the previous candle's opposite-coloured body."""
    return measure(
        MINUTE_BARS.read(spark, data_dir),
        ["engulfing", "bullish_engulfing", "bearish_engulfing"],
    )


@job
def hammer_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detects small-bodied candles with one long shadow: hammer, hanging man, inverted hammer and shooting star."""
    return measure(
        MINUTE_BARS.read(spark, data_dir),
        ["hammer", "hanging_man", "inverted_hammer", "shooting_star"],
    )


@job
def single_candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detects dragonfly doji, gravestone doji and long line candles."""
    return measure(
        MINUTE_BARS.read(spark, data_dir),
        ["dragonfly_doji", "gravestone_doji", "long_line"],
    )


@job
def piercing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detects two-bar reversal patterns: piercing line and dark cloud cover."""
    return measure(
        MINUTE_BARS.read(spark, data_dir), ["piercing_line", "dark_cloud_cover"]
    )


@job
def star_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detects three-bar reversal patterns: morning star, evening star and evening doji star."""
    return measure(
        MINUTE_BARS.read(spark, data_dir),
        ["morning_star", "evening_star", "evening_doji_star"],
    )


@job
def three_line_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detects the three-line strike: three bars in one direction, fully reversed by the fourth."""
    return measure(
        MINUTE_BARS.read(spark, data_dir), ["code"], {"code": "three_line_strike"}
    )


@job
def pattern_signals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes every match of the 15 patterns, with its predicted direction, to ``pattern_signals``."""
    matches = unpivot_patterns(
        measure(MINUTE_BARS.read(spark, data_dir), PATTERN_COLUMNS), BAR_KEY
    ).filter("code != 0")
    return Store(spark, out_dir, "pattern_signals").write("pattern_signals", matches)


@job
def pattern_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes each pattern's hit rate at predicting the next bar's direction, per symbol."""
    return score_patterns(MINUTE_BARS.read(spark, data_dir))


@job
def pattern_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks the patterns by incremental accuracy, so that conflicting patterns on a bar resolve to one prediction."""
    return prioritize_patterns(MINUTE_BARS.read(spark, data_dir))
