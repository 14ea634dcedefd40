"""Formula tests using cases small enough to verify by hand."""

import math

import pandas as pd
import pytest

from tests import made_up
from tests.brute_force.series import MINUTE_MICROS
from tests.support import assert_same_rows, create_bars_df, table_to_dicts
from wickline.functions import indicators
from wickline.functions.formulas import mask_warmup, seeded_ema
from wickline.functions.rules import volume_surge
from wickline.functions.scalars import format_percent
from wickline.operators.bars import resample
from wickline.operators.scorecards import ACCURACY_TEXT
from wickline.operators.series import measure

FOUR_BARS = [
    (10, 12, 9, 11, 100),
    (11, 13, 11, 13, 200),
    (13, 13, 13, 13, 50),
    (13, 14, 10, 10, 300),
]


def create_series_df(spark, values, minutes=None):
    minutes = minutes or range(len(values))
    return create_bars_df(
        spark,
        [
            made_up.bar("A", minute * MINUTE_MICROS, *ohlcv)
            for minute, ohlcv in zip(minutes, values, strict=True)
        ],
    )


def columns(df):
    return df.toArrow().sort_by("ts").to_pydict()


def test_indicators_with_short_periods(spark):
    formulas = (
        indicators.rsi(2)
        | indicators.atr(2)
        | indicators.money_flow_index(2)
        | indicators.bollinger_bands(2)
    )
    formulas |= {
        "smoothed": seeded_ema("close", 0.5, 0, 2),
        "ema": mask_warmup(2, "smoothed"),
    }
    expected = {
        "obv": [100, 300, 300, 0],
        "ad": [100 / 3, 700 / 3, 700 / 3, -200 / 3],
        "bop": [1 / 3, 1, 0, -0.75],
        "rsi": [None, None, 100, 25],
        "atr": [None, None, 1, 2.5],
        "mfi": [None, None, 100, 100 * 650 / 4050],
        "ema": [None, None, 37 / 3, 67 / 6],
        "lower_band": [None, 10, 13, 8.5],
    }
    actual = columns(
        measure(create_series_df(spark, FOUR_BARS), list(expected), formulas)
    )
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values), name


def test_fast_and_slow_emas_computed_together_match_pandas(spark):
    bars = made_up.generate_random_walk("A", 9000)
    alphas = {"fast": 0.9, "middling": 0.1, "slow": 0.02}
    closes = pd.Series([bar["close"] for bar in bars])
    emas = pd.DataFrame(
        {
            name: closes.ewm(alpha=alpha, adjust=False).mean()
            for name, alpha in alphas.items()
        }
    )
    formulas = {
        name: seeded_ema("close", alpha, 0, 0) for name, alpha in alphas.items()
    }
    expected = [
        bar | row for bar, row in zip(bars, emas.to_dict("records"), strict=True)
    ]
    assert_same_rows(
        measure(create_bars_df(spark, bars), list(formulas), formulas), expected
    )


def test_constant_price_gives_exact_values_and_no_crossings(spark):
    zero_columns = [
        "rsi",
        "atr",
        "macd",
        "macd_hist",
        "adosc",
        "mfi",
        "macd_crossing",
        "band_crossing",
        "ma_crossing",
    ]
    actual = columns(
        measure(
            create_series_df(spark, [(0.1, 0.1, 0.1, 0.1, 3)] * 1100),
            [*zero_columns, "lower_band", "upper_band"],
        )
    )
    assert {value for name in zero_columns for value in actual[name][33:]} == {0}
    assert set(actual["lower_band"][19:] + actual["upper_band"][19:]) == {0.1}


def test_ema_lookback_is_limited_to_two_segments(spark):
    bars = made_up.generate_random_walk("A", 2100)
    made_up.set_flat_bars(bars, 100, 2000)
    actual = columns(measure(create_bars_df(spark, bars), ["atr"]))["atr"]
    assert 0 < actual[2047] < 1e-60 and set(actual[2048:]) == {0}


def test_ema_stays_finite_for_values_up_to_1e150(spark):
    bars = made_up.generate_random_walk("A", 40) + made_up.generate_random_walk("B", 40)
    for index, volume in ((0, 1e150), (40, 1e160)):
        bars[index].update(close=bars[index]["high"], volume=volume)
    # The last bar of a segment has the largest scale factor.
    overrides = {"bar_no": "position + 1023"}
    actual = measure(create_bars_df(spark, bars), ["adosc"], overrides).collect()
    assert {row.symbol for row in actual if not math.isfinite(row.adosc)} == {"B"}


def test_volume_surge_threshold_is_exclusive(spark):
    # The mean is 45, and as a double 1.4 * 45 is just under 63.
    bars = create_series_df(
        spark, [(1, 1, 1, 1, volume) for volume in [45] * 18 + [27, 63]]
    )
    actual = columns(
        measure(
            bars, ["on", "under"], {"on": volume_surge(140), "under": volume_surge(139)}
        )
    )
    assert (actual["on"][-1], actual["under"][-1]) == (False, True)


def test_resampling_skips_empty_buckets(spark):
    actual = table_to_dicts(
        resample(create_series_df(spark, FOUR_BARS, minutes=[0, 4, 5, 15]), 5)
        .drop("symbol")
        .orderBy("ts")
    )
    assert [tuple(row.values()) for row in actual] == [
        (0, 10, 13, 9, 13, 300, 2),
        (5 * MINUTE_MICROS, 13, 13, 13, 13, 50, 1),
        (15 * MINUTE_MICROS, 13, 14, 10, 10, 300, 1),
    ]


def test_percentages_round_half_to_even(spark):
    pairs = [(17, 32), (3, 32), (1, 160), (2, 3), (5, 5), (0, 4), (0, 0)]
    counts_df = spark.createDataFrame(pairs, ["hits", "signal_count"])
    actual = [row[0] for row in counts_df.selectExpr(ACCURACY_TEXT).collect()]
    assert actual == ["53.12%", "9.38%", "0.62%", "66.67%", "100.00%", "0.00%", "N/A"]
    assert spark.sql(f"SELECT {format_percent('0.0725D')}").first()[0] == "7.25%"


def test_invalid_formulas_and_intervals_raise_descriptive_errors(spark):
    bars = create_series_df(spark, FOUR_BARS)
    with pytest.raises(ValueError, match="neither a column nor a formula: rsl"):
        measure(bars, ["rsl"])
    with pytest.raises(ValueError, match="depends on itself"):
        measure(bars, ["loop"], {"loop": "loop_lag1 + 1"})
    with pytest.raises(ValueError, match="must divide a day"):
        resample(bars, 7)
