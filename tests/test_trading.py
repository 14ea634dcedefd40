"""Tests for trades, balances and rankings, using cases small enough to verify by hand."""

import pytest

from tests import made_up
from tests.brute_force.series import MINUTE_MICROS
from tests.support import create_bars_df
from wickline.operators import trading
from wickline.operators.series import measure


def test_long_or_flat_strategy_trades_and_balance(spark):
    closes = [90, 100, 110, 120, 100, 80, 100]
    signals = [1, 1, 1, -1, -1, 1, 0]
    bars_df = create_bars_df(
        spark,
        [
            made_up.bar("A", i * MINUTE_MICROS, *[close] * 5)
            for i, close in enumerate(closes)
        ],
    )
    custom_formulas = {"signal_own": f"array{tuple(signals)}[int(bar_no)]"}
    signals_df = measure(
        bars_df, ["bar_no", "bars_after", "close", "signal_own"], custom_formulas
    )

    trades_df = (
        trading.trades(signals_df, ["Own"])
        .orderBy("trade_no")
        .select("side", "price", "trade_return")
    )
    assert [tuple(row) for row in trades_df.collect()] == [
        ("buy", 100, None),
        ("sell", 120, 0.2),
        ("buy", 80, None),
    ]
    assert tuple(trading.balances(signals_df, ["Own"]).first()) == (
        "A",
        "Own",
        pytest.approx(15_000),
        2,
        1,
    )


def test_balances_tied_after_rounding_are_ranked_by_indicator_order(spark):
    balances = {
        "BOP": 20_000.000001,
        "MFI": 20_000.0,
        "ADOSC": 9.0,
        "AD": 20_001.0,
        "OBV": 19_999.999999,
    }
    rows = [("A", name, balance) for name, balance in balances.items()]
    summary_df = spark.createDataFrame(rows, ["symbol", "indicator", "final_balance"])
    assert [
        row.indicator
        for row in trading.get_top_balances(summary_df).orderBy("place").collect()
    ] == ["AD", "OBV", "MFI"]


def test_offsetting_volumes_produce_no_obv_signal(spark):
    close_volume_pairs = [(5, 1), (6, 0.3), (5, 0.2), (4, 0.1)]
    bars = [
        made_up.bar("A", i * MINUTE_MICROS, *[close] * 4, volume)
        for i, (close, volume) in enumerate(close_volume_pairs)
    ]
    assert (
        trading.compute_volume_signals(create_bars_df(spark, bars))
        .filter("on_stride")
        .first()
        .signal_obv
        == 0
    )
