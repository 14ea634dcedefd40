"""The five trading signals used in the volume study."""

from wickline.functions.formulas import Formulas, lagged

# The study's indicators, in tie-break order.
VOLUME_INDICATORS = ("OBV", "AD", "ADOSC", "MFI", "BOP")
# Money flow index quantiles used as thresholds: buy below the low one and sell above the high one.
MFI_QUANTILES = {"mfi_low": 0.2, "mfi_high": 0.8}
STRIDE = 3
STARTING_CASH = 10_000.0

MFI_SIGNAL = "CASE WHEN NOT on_stride THEN 0 WHEN mfi < mfi_low THEN 1 WHEN mfi > mfi_high THEN -1 ELSE 0 END"


def _net_change(delta_col: str, num_bars: int) -> str:
    """Sum ``delta_col`` over the last ``num_bars`` bars, giving exactly 0 if the deltas cancel up to rounding error."""
    lagged_cols = [lagged(delta_col, lag) for lag in range(num_bars)]
    net = " + ".join(lagged_cols)
    gross = " + ".join(f"abs({name})" for name in lagged_cols)
    return f"IF(abs({net}) <= 1e-15 * ({gross}), 0, {net})"


def volume_signal_formulas(stride: int = STRIDE) -> Formulas:
    """Define the four signals that need no thresholds (1 = buy, -1 = sell), emitted every ``stride`` bars."""
    signal_inputs = {
        "signal_obv": _net_change("obv_step", stride),
        "signal_ad": _net_change("ad_step", stride),
        "signal_adosc": "coalesce(adosc, 0)",
        "signal_bop": "close - open",
    }
    signals = {
        name: f"IF(on_stride, int(sign({expr})), 0)"
        for name, expr in signal_inputs.items()
    }
    return signals | {"on_stride": f"bar_no > 0 AND bar_no % {stride} = 0"}
