"""Price and volume indicators. Each is null during its warm-up period and never NaN."""

from wickline.functions.formulas import (
    Formulas,
    LastNonNull,
    RollingAggregate,
    CumulativeSum,
    mask_warmup,
    deviation_from_ema,
    rolling_mean,
    seeded_ema,
)
from wickline.functions.scalars import literal

_CHANGE = {"change": "close - close_lag1"}


def moving_average(period: int) -> Formulas:
    """Define ``ma<period>``, the simple moving average (SMA) of the close."""
    return rolling_mean(f"ma{period}", "close", period)


def volume_average(period: int = 20) -> Formulas:
    """Define ``volume_ma<period>``, the simple moving average of volume."""
    return rolling_mean(f"volume_ma{period}", "volume", period)


def bollinger_bands(period: int = 20, num_std: float = 2.0) -> Formulas:
    """Define ``middle_band`` (SMA) and ``upper_band``/``lower_band`` at ``num_std`` population standard deviations."""
    return moving_average(period) | {
        "close_deviation": RollingAggregate("stddev_pop", "close", period),
        "middle_band": mask_warmup(
            period - 1, f"IF(close_deviation = 0, close, ma{period})"
        ),
        "upper_band": f"middle_band + {literal(num_std)} * close_deviation",
        "lower_band": f"middle_band - {literal(num_std)} * close_deviation",
    }


def rsi(period: int = 14) -> Formulas:
    """Define ``rsi``, smoothed gains as a percentage of smoothed gains plus losses, or 0 if both are zero.

    The previous value is carried forward on an unchanged close, so rounding or a long flat run cannot cause drift.
    """
    rsi_expr = "coalesce(100 * try_divide(mean_gain, mean_gain + mean_loss), 0)"
    return _CHANGE | {
        "mean_gain": seeded_ema("greatest(change, 0)", 1 / period, 1, period),
        "mean_loss": seeded_ema("greatest(-change, 0)", 1 / period, 1, period),
        "rsi": LastNonNull(
            f"IF(bar_no = {period} OR bar_no > {period} AND change != 0, {rsi_expr}, NULL)",
            set_by_every_move=True,
        ),
    }


def atr(period: int = 14, mean_period: int = 20) -> Formulas:
    """Define ``true_range``, its smoothed average ``atr``, and ``mean_atr``, the rolling mean of ATR."""
    return rolling_mean("mean_atr", "atr", mean_period, first=period) | {
        "true_range": mask_warmup(
            1, "greatest(high - low, abs(high - close_lag1), abs(low - close_lag1))"
        ),
        "smoothed_range": seeded_ema("true_range", 1 / period, 1, period),
        "atr": mask_warmup(period, "smoothed_range"),
    }


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Formulas:
    """Define ``macd`` (fast minus slow EMA of the close), its EMA ``macd_signal``, and their difference ``macd_hist``.

    A difference below the price's floating-point precision is set to 0, so rounding cannot cause a false crossover.
    """
    macd_start = max(fast, slow) - 1
    signal_start = macd_start + signal - 1
    return _CHANGE | {
        "close_over_fast": deviation_from_ema(
            "change", fast, macd_start - fast + 1, macd_start
        ),
        "close_over_slow": deviation_from_ema(
            "change", slow, macd_start - slow + 1, macd_start
        ),
        "macd_line": "close_over_slow - close_over_fast",
        "smoothed_macd": seeded_ema(
            "macd_line", 2 / (signal + 1), macd_start, signal_start
        ),
        "macd": mask_warmup(signal_start, "macd_line"),
        "macd_signal": mask_warmup(
            signal_start,
            "IF(abs(macd - smoothed_macd) < 1e-14 * close, macd, smoothed_macd)",
        ),
        "macd_hist": "macd - macd_signal",
    }


def on_balance_volume() -> Formulas:
    """Define ``obv``, cumulative volume signed by the change in close. The first bar counts as an up move."""
    return _CHANGE | {
        "obv_step": "coalesce(sign(change), 1) * volume",
        "obv": CumulativeSum("obv_step"),
    }


def accumulation_distribution(fast: int = 3, slow: int = 10) -> Formulas:
    """Define ``ad``, cumulative volume weighted by close location value, and ``adosc``, the Chaikin oscillator."""
    return {
        "ad_step": "coalesce(try_divide((close - low) - (high - close), high - low) * volume, 0)",
        "ad": CumulativeSum("ad_step"),
        "ad_over_fast": deviation_from_ema("ad_step", fast, 0, 0),
        "ad_over_slow": deviation_from_ema("ad_step", slow, 0, 0),
        "adosc": mask_warmup(max(fast, slow) - 1, "ad_over_slow - ad_over_fast"),
    }


def money_flow_index(period: int = 14) -> Formulas:
    """Define ``mfi``, positive money flow as a percentage of total flow over the period, or 0 if the total is below 1.

    Flows are scaled by 3 to avoid a division whose rounding error could make equal values differ.
    """
    return {
        "typical_price": "(high + low + close) / 3",
        "inflow": RollingAggregate(
            "sum",
            "IF(typical_price > typical_price_lag1, (high + low + close) * volume, 0)",
            period,
        ),
        "outflow": RollingAggregate(
            "sum",
            "IF(typical_price < typical_price_lag1, (high + low + close) * volume, 0)",
            period,
        ),
        "mfi": mask_warmup(
            period,
            "IF(inflow + outflow < 3, 0, 100 * try_divide(inflow, inflow + outflow))",
        ),
    }


def balance_of_power(name: str = "bop", epsilon: float = 0.0) -> Formulas:
    """Define ``name`` as ``(close - open) / (high - low + epsilon)``, or 0 on a flat bar."""
    return {
        name: f"coalesce(try_divide(close - open, high - low + {literal(epsilon)}), 0)"
    }


# Epsilon that the models add to a bar's range before dividing by it.
MODEL_RANGE_PADDING = 1e-9

INDICATORS: Formulas = {
    **moving_average(5),
    **moving_average(20),
    **volume_average(),
    **bollinger_bands(),
    **rsi(),
    **atr(),
    **macd(),
    **on_balance_volume(),
    **accumulation_distribution(),
    **money_flow_index(),
    **balance_of_power(),
    **balance_of_power("bop_model", MODEL_RANGE_PADDING),
    "next_return": "(next_close - close) / close",
    "next_move": "int(sign(next_close - close))",
}
