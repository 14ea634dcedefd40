"""Jobs that compute indicators over each symbol's full history."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.indicators import INDICATORS
from wickline.jobs import job
from wickline.operators.bars import BAR_KEY, OHLCV_COLUMNS, get_latest_bars
from wickline.operators.quality import compute_restart_drift
from wickline.operators.series import measure
from wickline.operators.upkeep import IndicatorTable
from wickline.plans.bars import five_minute_bars
from wickline.sources.storage import Store
from wickline.sources.tables import LIVE_BARS, MINUTE_BARS

_AVERAGE_COLUMNS = ("ma5", "ma20", "volume_ma20", "upper_band", "lower_band")
_MOMENTUM_COLUMNS = ("rsi", "atr", "mean_atr", "macd", "macd_signal", "macd_hist")
_VOLUME_FLOW_COLUMNS = ("obv", "ad", "adosc", "mfi", "bop")
# Number of bars a live job fetches from the exchange.
_FETCH_BARS = 1000


@job
def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's forward return to the next close, which is used to score all signals."""
    return measure(
        MINUTE_BARS.read(spark, data_dir),
        ["close", "next_ts", "next_close", "next_return"],
    )


@job
def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5- and 20-bar moving averages of the close and the 20-bar moving average of volume."""
    return measure(MINUTE_BARS.read(spark, data_dir), ["ma5", "ma20", "volume_ma20"])


@job
def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-bar moving average of the close, plus and minus two standard deviations."""
    return measure(
        MINUTE_BARS.read(spark, data_dir), ["middle_band", "upper_band", "lower_band"]
    )


@job
def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index."""
    return measure(MINUTE_BARS.read(spark, data_dir), ["rsi"])


@job
def atr_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true range, the 14-bar ATR and the ATR's 20-bar moving average, used to detect volatility spikes."""
    return measure(MINUTE_BARS.read(spark, data_dir), ["true_range", "atr", "mean_atr"])


@job
def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12/26 MACD line, its 9-bar signal line and the histogram."""
    return measure(
        MINUTE_BARS.read(spark, data_dir), ["macd", "macd_signal", "macd_hist"]
    )


@job
def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume: the cumulative sum of volume, signed by the change in the close."""
    return measure(MINUTE_BARS.read(spark, data_dir), ["obv"])


@job
def ad_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accumulation/distribution line and its 3/10 oscillator."""
    return measure(MINUTE_BARS.read(spark, data_dir), ["ad", "adosc"])


@job
def money_flow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar money flow index."""
    return measure(MINUTE_BARS.read(spark, data_dir), ["mfi"])


@job
def balance_of_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balance of power as used in volume analysis, and the padded variant used by the models."""
    bars = get_latest_bars(MINUTE_BARS.read(spark, data_dir))
    return bars.selectExpr(
        *BAR_KEY, *(f"{INDICATORS[name]} AS {name}" for name in ("bop", "bop_model"))
    )


@job
def indicator_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 5-minute bars with every price and volume indicator to ``indicator_table``."""
    enriched_df = measure(
        five_minute_bars(spark, data_dir),
        [*OHLCV_COLUMNS, *_AVERAGE_COLUMNS, *_MOMENTUM_COLUMNS, *_VOLUME_FLOW_COLUMNS],
    )
    return Store(spark, out_dir, "indicator_table").write(
        "indicator_table", enriched_df
    )


@job
def refresh_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Incrementally update the stored table ``indicators`` with a load of new, late-arriving and revised bars.

    The ``load`` ID defaults to a checksum of the input rows, so a directory with added data counts as a new load.
    """
    raw_df = MINUTE_BARS.read(spark, data_dir)
    load = load or str(
        raw_df.selectExpr("sum(CAST(xxhash64(*) AS DECIMAL(28)))").first()[0]
    )
    return IndicatorTable(Store(spark, out_dir, "refresh_indicators")).apply(
        raw_df, load
    )


@job
def fetch_window_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare indicators computed from a 1,000-bar fetch with the full-history values that models are trained on."""
    return compute_restart_drift(
        LIVE_BARS.read(spark, data_dir), ["rsi", "atr", "obv", "ad"], _FETCH_BARS
    )
