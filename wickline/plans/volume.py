"""Jobs for the volume study, which backtests five volume signals as long/flat strategies."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.volume import (
    MFI_QUANTILES,
    VOLUME_INDICATORS,
    volume_signal_formulas,
)
from wickline.jobs import job
from wickline.operators import trading
from wickline.operators.bars import BAR_KEY, OHLCV_COLUMNS
from wickline.operators.ranks import approximate_quantiles
from wickline.operators.sampling import in_last_part
from wickline.operators.series import measure
from wickline.sources.scratch import stage
from wickline.sources.storage import Store
from wickline.sources.tables import MINUTE_BARS

_INDICATORS = [name.lower() for name in VOLUME_INDICATORS]
_SIGNAL_COLUMNS = [f"signal_{name}" for name in _INDICATORS]


def _compute_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched_bars = stage(
        trading.compute_volume_signals(MINUTE_BARS.read(spark, data_dir))
    )
    return trading.apply_mfi_thresholds(
        enriched_bars, trading.fit_mfi_thresholds(enriched_bars)
    )


@job
def volume_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Runs the full volume study, and returns each symbol's top three signals by final balance.

    Writes ``volume_bars`` (with indicators and signals), ``mfi_thresholds``, ``trades`` and ``balances``.
    """
    store = Store(spark, out_dir, "volume_study")
    enriched_bars = stage(
        trading.compute_volume_signals(
            MINUTE_BARS.read(spark, data_dir), also=[*OHLCV_COLUMNS, *_INDICATORS]
        )
    )
    thresholds = store.write(
        "mfi_thresholds", trading.fit_mfi_thresholds(enriched_bars)
    )
    signals = trading.apply_mfi_thresholds(
        enriched_bars, thresholds, thresholds.count()
    )
    signals = store.write(
        "volume_bars",
        signals.select(
            *BAR_KEY,
            "bar_no",
            "bars_after",
            *OHLCV_COLUMNS,
            *_INDICATORS,
            *_SIGNAL_COLUMNS,
        ),
    )
    trades, balances = trading.compute_trades_and_balances(signals)
    store.write("trades", trades)
    return trading.get_top_balances(store.write("balances", balances))


@job
def mfi_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes each symbol's buy and sell thresholds: the exact 20% and 80% quantiles of its money flow index (MFI)."""
    return trading.fit_mfi_thresholds(
        stage(measure(MINUTE_BARS.read(spark, data_dir), ["mfi"]))
    )


@job
def mfi_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximates the MFI thresholds in a single pass, with a rank error below 0.1%."""
    return approximate_quantiles(
        measure(MINUTE_BARS.read(spark, data_dir), ["mfi"]), "mfi", MFI_QUANTILES
    )


@job
def volume_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the five signals on every third bar. MFI thresholds use the full series, so they have look-ahead bias."""
    return _compute_signals(spark, data_dir).select(*BAR_KEY, *_SIGNAL_COLUMNS)


@job
def mfi_signals_past_only(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Computes MFI signals on the last 20% of each series, using ``past_mfi_thresholds`` fitted on the earlier bars."""
    formulas = volume_signal_formulas() | {
        "is_later": in_last_part("bar_no", "bar_no + bars_after + 1")
    }
    enriched_bars = stage(
        measure(
            MINUTE_BARS.read(spark, data_dir),
            ["mfi", "on_stride", "is_later"],
            formulas,
        )
    )
    thresholds = trading.fit_mfi_thresholds(enriched_bars.filter("NOT is_later"))
    thresholds = Store(spark, out_dir, "mfi_signals_past_only").write(
        "past_mfi_thresholds", thresholds
    )
    signals = trading.apply_mfi_thresholds(
        enriched_bars.filter("is_later AND on_stride"), thresholds
    )
    return signals.selectExpr(*BAR_KEY, "mfi", *MFI_QUANTILES, "signal_mfi AS signal")


@job
def position_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes each volume strategy's position (long or flat) after every bar."""
    return trading.compute_positions(_compute_signals(spark, data_dir))


@job
def trade_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes every buy and sell of the volume strategies, and the return of each sell, to ``trades``."""
    return Store(spark, out_dir, "trade_log").write(
        "trades", trading.trades(_compute_signals(spark, data_dir))
    )


@job
def equity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the final balance and trade counts of each volume strategy, per symbol."""
    return trading.balances(_compute_signals(spark, data_dir))


@job
def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the daily equity of each volume strategy, with its running peak and a buy-and-hold benchmark."""
    return trading.compute_daily_equity(_compute_signals(spark, data_dir))
